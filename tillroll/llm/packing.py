"""Power-of-two sequence packing: training sequences with no padding or cross-document mixing.

Each document is split by the binary decomposition of its token count, longest chunk first. Every
chunk is a complete sequence, and sequences are bucketed by length for batch sampling
(Pouransari et al., "Dataset Decomposition", 2024). No shuffle is required.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft
from tokenizers import Tokenizer

from tillroll.llm.arrays import Words, binary_array, lengths_to_offsets
from tillroll.llm.documents import WHITESPACE, sanitize_text
from tillroll.llm.vocabulary import (
    MEMO_SLICE_BYTES,
    WordMemo,
    broadcast_file,
    get_vocabulary_path,
)
from tillroll.llm.workers import map_slices, cache_per_worker

_SEQUENCE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, bucket int, ids binary"
)

# Bit offset of the bucket in a sequence ID. The lower bits hold the partition ID and row number.
_BUCKET_BIT = 58


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into sequences, one per output row.

    A null or empty text yields one single-token sequence. Input rows are not deduplicated.

    Args:
        tokenizer_path: Path to a `tokenizers` file. Defaults to `word_bpe_49k.json`.
        max_length: Maximum sequence length. Must be a power of two.

    Returns:
        `doc_id`; `start`, the token offset within the document; `length`; `doc_tokens`;
        `bucket`, the base-2 logarithm of the length; `ids`, as little-endian unsigned 32-bit
        integers; and `sequence_id`, which is unique within one evaluation and sorts by bucket.
    """
    if not 0 < max_length < 2**31 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_file = broadcast_file(
        docs.sparkSession, tokenizer_path or get_vocabulary_path("word_bpe_49k.json")
    )
    get_encoder = cache_per_worker(lambda: _Encoder(tokenizer_file.value))

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_encoder().encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return _split_into_sequences(
            batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    bucket_start = shiftleft(col("bucket").cast("long"), _BUCKET_BIT)
    sequences = map_slices(texts, pack_batch, _SEQUENCE_SCHEMA, MEMO_SLICE_BYTES)
    return sequences.withColumn(
        "sequence_id", bucket_start + monotonically_increasing_id()
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by length bucket."""
    sequences.write.partitionBy("bucket").parquet(path)


class _Encoder:
    """Caches encodings per word if the tokenizer drops whitespace, else encodes whole texts."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordMemo(self._ids_of) if self._drops_white_space() else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo:
            return self._memo.encode(Words.of(texts))
        encoded = pa.array(self._ids_of(texts.to_pylist()), pa.list_(pa.int32()))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _drops_white_space(self) -> bool:
        words = ["It", "'s", "1", "2", "of", "the", ".", "."]
        probe_ids = self._ids_of(
            [space + space.join(words) + 2 * space for space in WHITESPACE]
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        has_whitespace_token = any(
            space in content for content in added_tokens for space in WHITESPACE
        )
        return not has_whitespace_token and all(
            ids == sum(self._ids_of(words), []) for ids in probe_ids
        )


def _split_into_sequences(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    buckets = np.arange(max_length.bit_length(), dtype=np.int32)[::-1]
    sequence_counts = doc_lengths[:, None] >> buckets
    sequence_counts[:, 1:] &= 1
    sequence_buckets = np.repeat(
        np.tile(buckets, len(doc_lengths)), sequence_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), sequence_counts.sum(axis=1))
    lengths = 1 << sequence_buckets.astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "bucket": sequence_buckets,
            "ids": binary_array(token_ids.astype("<u4").view(np.uint8), 4 * offsets),
        }
    )
