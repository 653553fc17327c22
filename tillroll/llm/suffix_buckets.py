"""Partition suffixes into buckets and sort them to a fixed depth by bucket-pointer refinement.

A window is the first `length` bytes of a suffix. Its bucket key is its minimizer: the smallest
hash among its q-grams. Equal windows share a bucket, so buckets can be sorted independently.
Adjacent windows usually share a bucket too, and are shuffled together as one text segment.
"""

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)

# Number of windows hashed per step. Keeps the arrays in CPU cache and bounds the segment length.
_WINDOWS_PER_STEP = 1 << 15

_WORD_BYTES = 8

_SEGMENT_FIELDS = {
    "row": int,
    "start": "int32",
    "size": "int32",
    "key": "uint64",
    "shared": bool,
}


def split_into_segments(
    strings: pa.Array, length: int, gram: int
) -> dict[str, np.ndarray]:
    """Split strings into overlapping segments so that each `length`-byte window is in exactly one.

    Returns:
        For each segment: its source `row`, its `start` and `size` in bytes, its bucket `key`,
        and `shared`, which is true if the segment may contain the same window twice.
    """
    data, offsets = to_byte_buffer(strings)
    segments = {name: [np.empty(0, dtype)] for name, dtype in _SEGMENT_FIELDS.items()}
    for row in np.flatnonzero(np.diff(offsets) >= length).tolist():
        string = data[offsets[row] : offsets[row + 1]]
        for chunk_start in range(0, len(string) - length + 1, _WINDOWS_PER_STEP):
            hashes = _gram_hashes(
                string[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1], gram
            )
            keys = _sliding_minimum(hashes, length - gram + 1)
            run_bounds = run_offsets(keys)
            # If the minimum is unchanged after its q-gram leaves the window, that q-gram repeats.
            minimizer_repeats = np.append((hashes[: len(keys) - 1] == keys[1:]), False)
            segments["row"].append(np.full(len(run_bounds) - 1, row))
            segments["start"].append(chunk_start + run_bounds[:-1])
            segments["size"].append(np.diff(run_bounds) + length - 1)
            segments["key"].append(keys[run_bounds[:-1]])
            segments["shared"].append(
                np.logical_or.reduceat(minimizer_repeats, run_bounds[:-1])
            )
    return {
        name: np.concatenate(segments[name], dtype=dtype)
        for name, dtype in _SEGMENT_FIELDS.items()
    }


def find_repeated_ranges(
    strings: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each run of windows that repeat within `strings`."""
    data, offsets = to_byte_buffer(strings)
    row_ids = offsets_to_segment_ids(offsets)
    windows = np.sort(
        _find_tied_suffixes(data, offsets[1:][row_ids] - np.arange(len(data)), length)
    )
    run_bounds = run_offsets(windows - np.arange(len(windows)) + row_ids[windows])
    first = windows[run_bounds[:-1]]
    last = windows[run_bounds[1:] - 1]
    rows = row_ids[first]
    return rows, first - offsets[rows], last - offsets[rows] + length


def _find_tied_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix array entries that share their first `depth` bytes with another suffix.

    Suffixes are initially bucketed by their leading q-gram. A suffix's pointer is the start index
    of its bucket. Each pass splits buckets by sorting on the pointers of the suffixes at a later
    offset. Because it reuses the pointers updated by the previous pass, the offset doubles
    (Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).

    Args:
        suffix_lengths: For each position, the number of bytes remaining in its string.
    """
    prefix_length = min(_WORD_BYTES, depth)
    suffixes = np.flatnonzero(suffix_lengths >= prefix_length)
    keys = _leading_bytes(data, prefix_length)[suffixes]
    while True:
        order = np.argsort(keys)
        bucket_sizes = np.diff(run_offsets(keys[order]))
        suffixes = suffixes[order][np.repeat(bucket_sizes > 1, bucket_sizes)]
        if prefix_length == depth:
            return suffixes
        bucket_sizes = bucket_sizes[bucket_sizes > 1]
        pointers = np.full(len(data), -1)
        pointers[suffixes] = np.repeat(
            lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes
        )

        offset = min(prefix_length, depth - prefix_length)
        prefix_length += offset
        current = pointers[:-offset]
        shifted = pointers[offset:]
        suffixes = np.flatnonzero(
            (current >= 0)
            & (shifted >= 0)
            & (suffix_lengths[:-offset] >= prefix_length)
        )
        keys = current[suffixes] * len(data) + shifted[suffixes]


def _leading_bytes(data: np.ndarray, count: int) -> np.ndarray:
    """Pack the `count` bytes (at most eight) starting at each position into one integer."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1)
    return words >> np.uint64(8 * (_WORD_BYTES - count))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    prefix_length = min(_WORD_BYTES, gram)
    hashes = (
        _leading_bytes(data, prefix_length)[: len(data) - prefix_length + 1]
        * HASH_MULTIPLIER
    )
    while prefix_length < gram:
        offset = min(prefix_length, gram - prefix_length)
        left = hashes[:-offset]
        hashes = (
            (left ^ (left >> np.uint64(29))) * HASH_MULTIPLIER + hashes[offset:]
        ) * HASH_MULTIPLIER
        prefix_length += offset
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        offset = min(current_width, width - current_width)
        values = np.minimum(values[:-offset], values[offset:])
        current_width += offset
    return values
