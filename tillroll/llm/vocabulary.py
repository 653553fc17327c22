"""Broadcast tokenizer files to executors and cache the token IDs of each word."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillroll.llm.arrays import Words, list_array, lengths_to_offsets

MEMO_BYTES = 96 << 20
MAX_VOCABULARY_BYTES = 64 << 20

# Each slice requires a full scan of the cache, so use larger slices than the default.
MEMO_SLICE_BYTES = 4 << 20

_WORDS_PER_CALL = 10_000


def get_vocabulary_path(name: str) -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a local tokenizer file so executors do not need their own copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class WordMemo:
    """Encodes texts word by word, calling `encode` only on cache misses.

    Words are cached in Arrow arrays, which use a quarter of the memory of a dict. When the cache
    exceeds `max_bytes`, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = MEMO_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        cache_indices = self._learn(words.distinct)
        encoded = self._ids.take(cache_indices).take(words.ids)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_all, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return cache_indices

    def _encode_all(self, words: pa.Array) -> pa.Array:
        encoded = list(self._encode(words.to_numpy(zero_copy_only=False).tolist()))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return list_array(pa.array(ids), lengths_to_offsets(list(map(len, encoded))))
