"""Partition suffixes by anchor and sort them by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazeline.llm.batches import run_starts
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_INITIAL_SORT_DEPTH = 8
_WINDOWS_AT_ONCE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows, from ``starts`` to ``ends``, that share an anchor.

    ``owners`` holds the index of the input range containing each run. In a ``periodic`` run the anchor occurs more
    than once, so the run may contain duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array, sorted on the first ``depth`` bytes.

    ``suffix_lengths`` measures each suffix to the end of its segment of ``data``. For suffixes of at least
    ``depth`` bytes, comparing pointers is equivalent to comparing the first ``depth`` bytes.

    Suffixes are first bucketed by q-gram. Each bucket of two or more is then sorted by the pointers of the
    suffixes at a fixed offset. Those pointers were refined in the previous round, so the offset doubles each round.
    """
    sorted_depth = min(_INITIAL_SORT_DEPTH, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    qgrams = np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    keys = qgrams.astype(np.uint64)[suffixes] >> 64 - 8 * sorted_depth
    pointers = np.zeros(len(data), np.int64)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts = run_starts(keys[order])
        sizes = np.diff(bucket_starts, append=len(suffixes))
        parents = pointers[suffixes[bucket_starts]]
        first_children = run_starts(parents)
        parent_starts = np.repeat(
            bucket_starts[first_children],
            np.diff(first_children, append=len(bucket_starts)),
        )
        pointers[suffixes] = np.repeat(parents + bucket_starts - parent_starts, sizes)
        if sorted_depth == depth:
            break
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        suffixes = suffixes[
            np.repeat(sizes > 1, sizes) & (suffix_lengths[suffixes] >= sorted_depth)
        ]
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
    return pointers


def find_anchor_runs(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_size: int,
    q: int | None = None,
) -> Iterator[AnchorRuns]:
    """Assign an anchor to every window of ``window_size`` bytes that starts in one of the sorted, disjoint ranges.

    The anchor is the window's minimizer, its smallest q-gram hash. By default, q is at most a third of the window
    size. Identical windows have the same anchor and adjacent windows usually do, so one row represents dozens.
    """
    q = q or 1 << max(0, (window_size // 3).bit_length() - 1)
    boundaries = np.concatenate([starts, ends])
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_AT_ONCE):
        hashes = _hash_qgrams(
            data[offset : offset + _WINDOWS_AT_ONCE + window_size - 1], q
        )
        positions = _sliding_argmin(hashes, window_size - q + 1)
        change_points = run_starts(positions)
        # In periodic text the anchor stays the same while its position advances; split such runs once per window length.
        splits = change_points[
            run_starts(
                hashes[positions[change_points]],
                positions[change_points] // window_size,
            )
        ]
        splits = np.sort(
            np.concatenate(
                [
                    splits,
                    (boundaries - offset).clip(0, len(positions)),
                    [len(positions)],
                ]
            )
        )
        lower, upper = splits[:-1], splits[1:]
        range_ids = np.searchsorted(starts, lower + offset, "right") - 1
        valid = (lower < upper) & (range_ids >= 0) & (lower + offset < ends[range_ids])
        lower, upper = lower[valid], upper[valid]
        periodic = positions[lower] != positions[upper - 1]
        yield AnchorRuns(
            range_ids[valid],
            lower + offset,
            upper + offset,
            hashes[positions[lower]].view(np.int64),
            periodic,
        )


def _hash_qgrams(data: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram by repeatedly combining the hash of a prefix with that of a gram at a later offset."""
    hashes = data.astype(np.uint64) * np.uint64(_HASH_BASE)
    width = 1
    while width < q:
        offset = min(width, q - width)
        hashes = (
            hashes[:-offset] * np.uint64(pow(_HASH_BASE, width, 2**64))
            + hashes[offset:]
        )
        width += offset
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)
