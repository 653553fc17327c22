"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes yields the same two tokens. Each prefix of a text therefore has a
unique last token. An Aho-Corasick automaton finds the candidates ending at each byte, the
compatibility check selects the valid one, and backtracking recovers the IDs. Merges are never
replayed on the text, so encoding runs in linear time (van Antwerpen and Neubeck, "So many tokens,
so little time", 2024).
"""

import json
import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.arrays import (
    Words,
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
)
from tillroll.llm.documents import sanitize_text
from tillroll.llm.vocabulary import (
    MEMO_SLICE_BYTES,
    WordMemo,
    broadcast_file,
    get_vocabulary_path,
)
from tillroll.llm.workers import map_slices, cache_per_worker

_DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_PAIR_CACHE_SIZE = 1 << 18

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and token `ids` (empty for null or empty text).

    The IDs match those from the `tokenizers` library. As in that library, special tokens that
    appear in the text are encoded as such, and no others are added.

    Args:
        tokenizer_path: Byte-level BPE file in `tokenizers` format. Defaults to `byte_bpe_50k.json`.
        with_decoded: Whether to add a `decoded` column with the text decoded from the IDs.
    """
    get_codec = _per_worker_codec(docs, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = get_codec().encode(batch["text"])
        decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(texts, encode_batch, schema, MEMO_SLICE_BYTES)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    get_codec = _per_worker_codec(encoded, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
        )

    id_lists = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_slices(id_lists, decode_batch, "doc_id long, text string")


class PrefixEncoder:
    """BPE encoder for a single pre-token in the byte-level alphabet (one character per byte)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        # Map each token to the rank of the merge that creates it. Single bytes rank first, at -1.
        self._birth = {
            token: -1 for text, token in vocabulary.items() if len(text) == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                pair[0] in self._birth
                and pair[1] in self._birth
                and self._compatible(*pair)
            ):
                self._birth[token], self._parts[token], self._merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )

        self._suffixes = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in self._birth:
                self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, pre_token: str) -> list[int]:
        """Return the token IDs for `pre_token`."""
        last_ids = []
        backpointers = []
        is_compatible = self._fits
        for end, (token, length) in self._suffixes.iter(pre_token):
            if end == len(last_ids) and (
                length > end or is_compatible(last_ids[end - length], token)
            ):
                last_ids.append(token)
                backpointers.append(end - length)
        ids, end = [], len(pre_token) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end = backpointers[end]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE would encode the pair's bytes as exactly these two tokens.

        Undoes merges at the boundary in reverse order, looking for an earlier merge across it.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._birth[left] > self._birth[right]:
                rank_limit = self._birth[left]
                left = self._parts[left][1]
            elif self._birth[right] >= 0:
                # When the same merge applies at two positions, the leftmost takes precedence.
                rank_limit = self._birth[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class _Codec:
    """Batch BPE encoder and decoder for Arrow arrays."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._encoder = PrefixEncoder(vocabulary, pairs)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        # Use the library's pre-tokenizer: other regex engines use different Unicode versions and
        # disagree on which characters are letters.
        self._pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordMemo(lambda words: map(self._encode_word, words))

        id_to_bytes = {token: text.encode() for text, token in self._special.items()}
        byte_decoder = _byte_alphabet()
        for text, token in vocabulary.items():
            if token not in id_to_bytes:
                id_to_bytes[token] = text.translate(byte_decoder).encode("latin-1")
        self._unknown = max(id_to_bytes) + 1
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._memo.encode(_split_with_leading_space(texts))
        return list_array(pa.array(ids), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = to_byte_buffer(self._spelling.take(lookup_ids))
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        byte_strings = binary_array(data, token_offsets[list_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._around_special(word):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pre_token, _ in self._pre_tokens(part):
                    ids += self._encoder.encode(pre_token)
        return ids


def _per_worker_codec(df: DataFrame, tokenizer_path: str | None):
    path = tokenizer_path or get_vocabulary_path(_DEFAULT_VOCABULARY)
    tokenizer_broadcast = broadcast_file(df.sparkSession, path)
    if not _is_plain_byte_level(json.loads(tokenizer_broadcast.value)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return cache_per_worker(lambda: _Codec(tokenizer_broadcast.value))


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported))
        and not any(
            re.search(r"\s", token["content"])
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in spec["added_tokens"]
        )
    )


def _split_with_leading_space(texts: pa.Array) -> Words:
    """Split texts where whitespace follows non-whitespace, a boundary that no pre-token spans."""
    data, offsets = to_byte_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_ends = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20))
    lead_offsets = word_ends.copy()
    for _ in range(3):
        lead_offsets -= data[lead_offsets] & 0xC0 == 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        word_ends[~np.isin(data[lead_offsets], _UNICODE_SPACE_LEAD_BYTES)] + 1
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from byte-level vocabulary code points to byte values.

    Space and non-printable bytes are represented by code points starting at U+0100. All other
    bytes represent themselves and need no entry.
    """
    remapped_bytes = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, start=0x100))
