"""Shingle sets and PartEnum signatures. Similar sets are guaranteed to share a signature.

Sets are grouped into bands by size, and similar sets have a small Hamming distance. Each band
hash-partitions the shingle domain, with three parts per partition. A signature hashes a set's
elements in two of a partition's parts, and all three combinations are enumerated. One differing
element invalidates two of a partition's signatures, and a second is needed to invalidate the third
(Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

There are more signatures than can be invalidated, which allows prefix filtering. All sets rank
signatures the same way, by their number of rare shingles, and keep one more than can be
invalidated. Both sets therefore keep their top-ranked shared signature, while empty or
boilerplate-only signatures are rarely kept.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import HASH_MULTIPLIER, Words, mix64, run_offsets

# Must exceed 0.5, or the differing elements could invalidate every signature.
_PARTITIONS_PER_DIFFERENCE = 0.6

_SUBSETS = np.array([(0, 1), (0, 2), (1, 2)])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.ids]
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[length:])

    def get_shingles(start: int, end: int) -> np.ndarray:
        length = max(1, min(width, end - start))
        sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        return sorted_hashes[run_offsets(sorted_hashes)[:-1]]

    return [get_shingles(start, end) for start, end in pairwise(words.offsets.tolist())]


def compute_signatures(
    shingles: np.ndarray, is_rare: np.ndarray, percent: int
) -> np.ndarray:
    """Return signature hashes. Sets with Jaccard similarity >= `percent` share at least one.

    Args:
        shingles: A non-empty shingle set.
        is_rare: One flag per shingle. Any flags give exact results if consistent across all sets.
    """
    size = len(shingles)
    max_match_size = 100 * size // percent
    # A pair is matched in the band of its larger set. Band b covers sizes up to 2**b.
    bands = range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)
    hashes = mix64(shingles)
    # Common shingles get a tiny weight to break ties, so empty signatures rank last.
    weights = is_rare + 2.0**-24
    signatures = []
    for band in bands:
        max_band_distance = _max_hamming_distance(2**band, 2**band, percent)
        num_partitions = (
            math.ceil(_PARTITIONS_PER_DIFFERENCE * (max_band_distance + 1)) + 1
        )
        max_distance = _max_hamming_distance(
            size, min(max_match_size, 2**band), percent
        )
        max_invalidated = max_distance + min(max_distance, num_partitions)
        signatures.append(
            _ranked_signatures(hashes, weights, band, num_partitions)[
                : max_invalidated + 1
            ]
        )
    return np.concatenate(signatures)


def _max_hamming_distance(size: int, other_size: int, percent: int) -> int:
    return (100 - percent) * (size + other_size) // (100 + percent)


def _ranked_signatures(
    shingles: np.ndarray, weights: np.ndarray, band: int, num_partitions: int
) -> np.ndarray:
    def sum_by_subset(part_values: np.ndarray) -> np.ndarray:
        parts = part_values.reshape(num_partitions, 3)
        return (parts[:, _SUBSETS[:, 0]] + parts[:, _SUBSETS[:, 1]]).ravel()

    part_ids = (shingles % np.uint64(3 * num_partitions)).astype(np.intp)
    part_hashes = np.zeros(3 * num_partitions, np.uint64)
    np.add.at(part_hashes, part_ids, shingles)
    salts = (
        np.arange(3 * num_partitions, dtype=np.uint64) << np.uint64(6)
    ) + np.uint64(band)
    ranking = np.argsort(
        -sum_by_subset(np.bincount(part_ids, weights, 3 * num_partitions)),
        kind="stable",
    )
    return mix64(sum_by_subset(part_hashes) + salts * HASH_MULTIPLIER)[ranking]
