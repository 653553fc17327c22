"""A Bloom filter for separating out rows that cannot match a set of keys, without a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from tillroll.storage.workspace import materialize

_KEYS_PER_WORD = 6
_WORDS_PER_BLOCK = 32

# 64 MB, enough for 50 million keys. Exceeding that only raises the false positive rate.
_MAX_BLOCKS = 2**18


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of 64-bit key hashes, with no false negatives and about 2% false positives.

    Attributes:
        bits: One row per non-empty block, containing the block's 64-bit words.
    """

    bits: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, num_keys: int) -> "KeyFilter":
        """Build a filter on `key_hash` over `df`, sized for about `num_keys` distinct values."""
        num_blocks = min(
            math.ceil(num_keys / _KEYS_PER_WORD / _WORDS_PER_BLOCK) or 1, _MAX_BLOCKS
        )
        block, word, mask = _bloom_position(key_hash, num_blocks)
        masks_by_word = map_from_entries(collect_list(struct("word", "mask")))
        words = transform(
            sequence(lit(0), lit(_WORDS_PER_BLOCK - 1)),
            lambda index: coalesce(try_element_at("by_word", index), lit(0)),
        )
        bits = (
            df.groupBy(block.alias("_filter_block"), word.alias("word"))
            .agg(bit_or(mask).alias("mask"))
            .groupBy("_filter_block")
            .agg(masks_by_word.alias("by_word"))
            .select("_filter_block", words.alias("_filter_words"))
        )
        return cls(materialize(bits), num_blocks)

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches.

        Each output scans `df` separately, so `df` must be deterministic.
        """
        block, word, mask = _bloom_position(key_hash, self.blocks)
        has_bits = get("_filter_words", word).bitwiseAND(mask) == mask
        might_match = (col("_filter_block") == block) & has_bits
        bits = broadcast(self.bits)
        return df.join(bits, might_match, "left_semi"), df.join(
            bits, might_match, "left_anti"
        )


def keys_are_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that equal keys hash equally on both sides. Casts and collations can break this."""
    left_types, right_types = (
        [key.dataType for key in df.select(*keys).schema] for df in (left, right)
    )
    supported_types = (StringType(), IntegerType(), LongType())
    return left_types == right_types and all(
        dtype in supported_types for dtype in left_types
    )


def _bloom_position(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive the block index, word index and four mask bits from separate parts of the hash."""

    def extract_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, extract_index(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return extract_index(32, num_blocks), extract_index(24, _WORDS_PER_BLOCK), mask
