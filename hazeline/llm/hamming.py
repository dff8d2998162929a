"""Exact search within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

import numpy as np

from hazeline.llm.batches import concat_ranges, run_starts, prefix_sums
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# With at least this many codes, 16-bit substrings save enough comparisons to outweigh their extra probes.
_WIDE_THRESHOLD = 4096


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Hamming distances between binary codes stored as rows of 64-bit words."""
    word_indices = range(left.shape[-1])
    return sum(
        np.bitwise_count(left[..., i] ^ right[..., i]).astype(np.int32)
        for i in word_indices
    )


class HammingIndex:
    """Index that splits binary codes into ``m`` substrings, with one hash table per substring.

    Two codes within distance ``m * s + t`` differ by at most ``s`` bits in one of their first ``t + 1`` substrings,
    or by fewer than ``s`` bits in one of the rest. Probing only those buckets therefore gives no false negatives.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.substring = np.dtype(
            np.uint16 if len(codes) >= _WIDE_THRESHOLD else np.uint8
        )
        self.bits = 8 * self.substring.itemsize
        self.n_tables = 64 * codes.shape[1] // self.bits
        buckets = self._buckets(codes).ravel()
        self.members = np.argsort(buckets) // self.n_tables
        self.sizes = np.bincount(buckets, minlength=self.n_tables << self.bits).astype(
            np.int32
        )
        self.starts = prefix_sums(self.sizes)
        self.probes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query and code indices for all pairs within Hamming distance ``radius``."""
        tables, masks = self._probes(radius)
        buckets = (self._buckets(queries).take(tables, axis=1) ^ masks).ravel()
        nonempty = np.flatnonzero(self.sizes[buckets] > 0)
        buckets = buckets[nonempty]
        query_rows = np.repeat(nonempty // len(masks), self.sizes[buckets])
        code_rows = self.members[
            concat_ranges(self.starts[buckets], self.sizes[buckets])
        ]
        in_radius = (
            hamming_distances(
                queries.take(query_rows, axis=0), self.codes.take(code_rows, axis=0)
            )
            <= radius
        )
        pair_keys = np.sort(
            query_rows[in_radius] * len(self.codes) + code_rows[in_radius]
        )
        return np.divmod(pair_keys[run_starts(pair_keys)], len(self.codes))

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return np.arange(self.n_tables) << self.bits | np.ascontiguousarray(codes).view(
            self.substring
        )

    def _probes(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the table index and XOR mask of each probe, cached per radius."""
        if radius not in self.probes:
            sub_radius, remainder = divmod(radius, self.n_tables)
            popcounts = np.bitwise_count(np.arange(1 << self.bits)).astype(int)
            masks = [
                np.flatnonzero(popcounts <= sub_radius - (table > remainder))
                for table in range(self.n_tables)
            ]
            self.probes[radius] = np.repeat(
                np.arange(self.n_tables), list(map(len, masks))
            ), np.concatenate(masks)
        return self.probes[radius]
