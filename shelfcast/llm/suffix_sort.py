"""Depth-limited suffix sorting of byte buffers, and anchor selection for partitioning suffixes.

A *window* is the first ``window`` bytes of a suffix. Its *anchor* is its minimizer (Roberts et al.,
2004): the short substring with the smallest hash, taking the leftmost on ties. The anchor depends
only on the window's bytes, so equal windows have the same anchor at the same offset, and adjacent
windows usually share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DIGIT_BYTES = 8
MAX_WINDOW_BYTES = 1 << 15

# Number of windows anchored per batch. Positions are packed into the low bits of the hashes.
_STRIDE = 1 << 15
_POSITIONS = np.arange(_STRIDE + MAX_WINDOW_BYTES, dtype=np.uint64)
_POSITION_BITS = _POSITIONS[-1]
# Fibonacci hashing multiplier (2**64 / golden ratio), which mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor, with window start positions in ``[starts, ends)``."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    anchor_hashes: np.ndarray


def get_anchor_length(window: int) -> int:
    """Return the largest power of two that is at most a quarter of the window size.

    Shorter anchors repeat by chance, and longer ones are shared by fewer adjacent windows.
    """
    return 1 << (window // 4).bit_length() - 1


def iter_anchored_runs(
    text: bytes, start: int, end: int, window: int
) -> Iterator[AnchoredRuns]:
    """Group the windows starting in ``range(start, end)`` into runs, one stride at a time."""
    anchor_length = get_anchor_length(window)
    num_candidates = window - anchor_length + 1
    for batch_start in range(start, end, _STRIDE):
        num_windows = min(_STRIDE, end - batch_start)
        hashes = _substring_hashes(
            text[batch_start : batch_start + num_windows + window - 1], anchor_length
        )
        minimizers = hashes & ~_POSITION_BITS | _POSITIONS[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        bounds = np.concatenate(([0], change_points, [num_windows]), dtype=np.int32)
        anchors = (minimizers[bounds[:-1]] & _POSITION_BITS).astype(np.int32)
        bounds += batch_start
        yield AnchoredRuns(
            bounds[:-1],
            bounds[1:],
            anchors + batch_start,
            hashes[anchors].view(np.int64),
        )


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted suffixes whose first ``depth`` bytes match another suffix in their group.

    Uses a most-significant-digit radix sort with eight-byte digits. Each pass sorts every group by
    its next digit and splits it where the digit changes. Singleton groups are fully sorted and get
    dropped, so the groups remaining after the last pass are the repeated windows.
    """
    digits = _radix_digits(data)
    order = np.argsort(groups, kind="stable")
    starts, is_group_start = _drop_singleton_groups(
        starts[order], np.diff(groups[order], prepend=-1) != 0
    )
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        digit = digits[offset:][starts].byteswap()
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if not len(splits):
            continue
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        order = indices[np.lexsort((digit[indices], group_ids[indices]))]
        starts[indices], digit[indices] = starts[order], digit[order]
        is_group_start[1:] |= digit[1:] != digit[:-1]
        starts, is_group_start = _drop_singleton_groups(starts, is_group_start)
    return starts


def _drop_singleton_groups(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    return starts[is_tied], is_group_start[is_tied]


def _radix_digits(data: np.ndarray | bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as little-endian integers."""
    return np.ndarray((len(data) - DIGIT_BYTES + 1,), "<u8", data, strides=(1,))


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of the given length, which must be a power of two."""
    hashed_length = min(length, DIGIT_BYTES)
    padding = DIGIT_BYTES - hashed_length
    hashes = _radix_digits(data + bytes(padding)) << np.uint64(8 * padding)
    while True:
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
        if hashed_length == length:
            return hashes
        hashes = hashes[:-hashed_length] * _HASH_MULTIPLIER + hashes[hashed_length:]
        hashed_length *= 2
