"""Detect benchmark contamination in documents using SimHash over sliding windows.

For each distinct item length, a window of that length slides over the document one word at a time. Its SimHash is
looked up among items of the same length using multi-index hashing, which returns every fingerprint within a Hamming
radius. Candidates are then verified with the exact weighted Jaccard similarity of their shingles.

The index is broadcast, so the documents are neither shuffled nor copied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import as_text, chunked_arrow_udf, concat_ranges, prefix_sums
from hazeline.llm.characters import mix64, tokenize_words
from hazeline.llm.hamming import HammingIndex
from hazeline.operators.joins import sparse_left_join
from hazeline.storage import materialize, stored
from hazeline.tasks import broadcast_model, register_module_by_value

register_module_by_value(__name__)

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double>>"
_MAX_WORD_WEIGHT = 12
_WINDOWS_AT_ONCE = 1 << 13
_PROBE_BATCH_SIZE = 128


class MatchConfig(NamedTuple):
    """Shingle size and thresholds for matching a window to a benchmark item.

    Changing one word affects ``shingle_words`` shingles. With 3-word shingles, that reduces a 15-word item's
    similarity to about 0.6. The Hamming distance is then about 15 of 64 bits, and exceeds 24 in 1 of 300 cases.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 24


class ShingleBatch(NamedTuple):
    """Ordered shingles for a batch of texts. The shingles of text ``n`` span ``offsets[n]`` to ``offsets[n + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> ShingleBatch:
        """Build shingles of ``width`` words, weighted by word length so that short, common words count for less."""
        word_hashes, lengths, word_offsets = tokenize_words(texts)
        counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
        starts = concat_ranges(word_offsets[:-1], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + word_hashes[offset:][starts])
        weight_cumsum = prefix_sums(np.minimum(lengths, _MAX_WORD_WEIGHT))
        weights = weight_cumsum[starts + width] - weight_cumsum[starts]
        return cls(hashes, weights.astype(np.int32), prefix_sums(counts))

    def votes(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the SimHash votes of the selected shingles: +weight for each set hash bit, -weight otherwise."""
        bits = (
            np.unpackbits(self.hashes[indices].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        return (2 * bits - 1) * self.weights[indices, None]


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    max_index_bytes: int = 8 << 20,
    text_col: str = "text",
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and best ``similarity`` of each matched item, sorted by id.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column, and is deduplicated. Case, punctuation and
    whitespace are ignored. Documents are never truncated, and those shorter than an item are compared as is. An item
    with fewer words than a shingle is treated as a single shingle; only items with no words can never match.

    Each index is built from at most ``max_index_bytes`` of items, excluding its longest item. Larger benchmarks
    take multiple passes over the documents and give the same result. Each pass stores only its matches.
    """
    text = as_text(text_col)
    partitions = _partition_benchmark(benchmark, max_index_bytes)
    if len(partitions) < 2:
        return docs.withColumn(
            leaks_col,
            F.sort_array(
                _leaks(partitions[0], config, text)
                if partitions
                else _empty_leaks_array()
            ),
        )

    join_key = F.sha2(text, 256).alias("key")
    match_dfs = (
        docs.select(join_key, F.explode(_leaks(items, config, text)).alias("leak"))
        for items in partitions
    )
    leaks_df = (
        reduce(DataFrame.union, map(stored, match_dfs))
        .groupBy("key")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    joined_df = sparse_left_join(
        docs.select(join_key, F.struct("*").alias("row")),
        materialize(leaks_df),
        ["key"],
    )
    leaks = F.sort_array(F.coalesce("leaks", _empty_leaks_array()))
    return joined_df.select(
        F.col("row").withField(f"`{leaks_col}`", leaks).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`mark_leaks` finds a benchmark item, preserving the input columns."""
    temp_col = max(docs.columns, key=len) + "_leaks"
    marked_df = mark_leaks(
        docs, benchmark, config, text_col=text_col, leaks_col=temp_col
    )
    return marked_df.filter(F.size(temp_col) == 0).drop(temp_col)


class ItemIndex:
    """Index of benchmark items by shingle count and SimHash fingerprint."""

    def __init__(
        self, ids: Sequence[int | None], texts: Sequence[str], config: MatchConfig
    ):
        self.ids, self.matching = ids, config
        self.items = ShingleBatch.of(texts, config.shingle_words)
        fingerprints = _pack_fingerprints(
            [
                self.items.votes(slice(*span)).sum(axis=0)
                for span in pairwise(self.items.offsets)
            ]
        )
        sizes = np.diff(self.items.offsets)
        self.members = {
            size: np.flatnonzero(sizes == size)
            for size in np.unique(sizes[sizes > 0]).tolist()
        }
        self.indexes = {
            size: HammingIndex(fingerprints[members])
            for size, members in self.members.items()
        }
        self.shortest, self.longest = min(self.members, default=1), max(
            self.members, default=0
        )

        self.vocabulary = np.sort(self.items.hashes)
        self.shift = 60 - len(self.vocabulary).bit_length()
        self.maybe_known = np.zeros(1 << 64 - self.shift, bool)
        self.maybe_known[self.vocabulary >> self.shift] = True

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, float]]]:
        """Return the id and best similarity of every item matched in each text."""
        shingles = ShingleBatch.of(texts, self.matching.shingle_words)
        hash_cumsum = prefix_sums(shingles.hashes.view(np.int64))
        best_scores, score_cache = [{} for _ in texts], {}
        for text_indices, starts, ends, item_indices in self._candidates(shingles):
            candidates = np.column_stack(
                [
                    text_indices,
                    starts,
                    ends,
                    item_indices,
                    hash_cumsum[ends] - hash_cumsum[starts],
                ]
            )
            for text_idx, start, end, item_idx, window_hash in candidates.tolist():
                if (item_idx, window_hash) not in score_cache:
                    score_cache[item_idx, window_hash] = self._similarity(
                        shingles, slice(start, end), item_idx
                    )
                if score_cache[item_idx, window_hash] >= best_scores[text_idx].get(
                    item_idx, self.matching.min_similarity
                ):
                    best_scores[text_idx][item_idx] = score_cache[item_idx, window_hash]
        return [
            [
                (self.ids[item_idx], similarity)
                for item_idx, similarity in scores.items()
            ]
            for scores in best_scores
        ]

    def _candidates(
        self, shingles: ShingleBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, starts, ends and item indices for windows within the radius of a same-size item."""
        for size, text_indices, starts, ends, fingerprints in self._windows(shingles):
            for offset in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
                matched, members = self.indexes[size].within(
                    fingerprints[offset : offset + _PROBE_BATCH_SIZE],
                    self.matching.radius,
                )
                matched += offset
                yield text_indices[matched], starts[matched], ends[
                    matched
                ], self.members[size][members]

    def _windows(
        self, shingles: ShingleBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the size, text indices, starts, ends and fingerprints of windows, in batches of a few thousand.

        The fraction of a window's weight that appears anywhere in the benchmark is an upper bound on its similarity.
        Windows ruled out by this bound are pruned before fingerprinting, which saves time without affecting results.
        """
        weight_cumsum = prefix_sums(shingles.weights)
        known_cumsum = prefix_sums(shingles.weights * self._is_known(shingles.hashes))
        max_ends = np.minimum(
            np.arange(len(shingles.hashes)) + self.longest, len(shingles.hashes)
        )
        shingle_text_ends = np.repeat(shingles.offsets[1:], np.diff(shingles.offsets))
        min_weights = (
            weight_cumsum[
                np.minimum(np.arange(len(max_ends)) + self.shortest, shingle_text_ends)
            ]
            - weight_cumsum[:-1]
        )
        candidate_starts = np.flatnonzero(
            (known_cumsum[max_ends] - known_cumsum[:-1]) / min_weights
            >= self.matching.min_similarity
        )
        for offset in range(0, len(candidate_starts), _WINDOWS_AT_ONCE):
            starts = candidate_starts[offset : offset + _WINDOWS_AT_ONCE]
            text_indices = np.searchsorted(shingles.offsets, starts, "right") - 1
            is_text_start = starts == shingles.offsets[text_indices]
            text_ends = shingles.offsets[text_indices + 1]
            shingle_indices = concat_ranges(
                starts,
                np.minimum(np.diff(starts, append=len(shingles.hashes)), self.longest),
            )
            vote_cumsum = np.vstack(
                [np.zeros(64, np.int64), shingles.votes(shingle_indices)]
            ).cumsum(axis=0)
            for size in self.members:
                ends = np.minimum(starts + size, text_ends)
                upper_bound = (known_cumsum[ends] - known_cumsum[starts]) / (
                    weight_cumsum[ends] - weight_cumsum[starts]
                )
                selected = np.flatnonzero(
                    (upper_bound >= self.matching.min_similarity)
                    & (is_text_start | (ends - starts == size))
                )
                if len(selected):
                    vote_starts, vote_ends = np.searchsorted(
                        shingle_indices, [starts[selected], ends[selected]]
                    )
                    fingerprints = _pack_fingerprints(
                        vote_cumsum[vote_ends] - vote_cumsum[vote_starts]
                    )
                    yield size, text_indices[selected], starts[selected], ends[
                        selected
                    ], fingerprints

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        is_known = self.maybe_known[(hashes >> self.shift).view(np.int64)]
        candidates = hashes[is_known]
        is_known[is_known] = (
            self.vocabulary.take(
                np.searchsorted(self.vocabulary, candidates), mode="clip"
            )
            == candidates
        )
        return is_known

    def _similarity(
        self, shingles: ShingleBatch, window: slice, item_idx: int
    ) -> float:
        """Compute the weighted Jaccard similarity of a window and an item, counting every occurrence of a shingle."""
        item = slice(*self.items.offsets[item_idx : item_idx + 2])
        _, inverse = np.unique(
            np.concatenate([shingles.hashes[window], self.items.hashes[item]]),
            return_inverse=True,
        )
        signed_weights = np.concatenate(
            [shingles.weights[window], -self.items.weights[item]]
        )
        total = np.abs(signed_weights).sum()
        l1_distance = np.abs(np.bincount(inverse, signed_weights)).sum()
        return float((total - l1_distance) / (total + l1_distance))


def _pack_fingerprints(votes: np.ndarray | list[np.ndarray]) -> np.ndarray:
    return np.packbits(np.reshape(votes, (-1, 64)) > 0, axis=1).view(np.uint64)


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, doubling the partition count until each partition is within the size limit."""
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("long"), as_text("text").alias("text")
        ).distinct()
    )
    item_bytes = F.octet_length("text") + 64
    n_partitions = 1
    while True:
        partition_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
        partition_sizes = dict(
            items.groupBy(partition_key)
            .agg(F.sum(item_bytes) - F.max(item_bytes))
            .collect()
        )
        if max(partition_sizes.values(), default=0) <= max_bytes:
            return [
                items.filter(partition_key == partition_id)
                for partition_id in sorted(partition_sizes)
            ]
        n_partitions *= 2


def _leaks(items: DataFrame, config: MatchConfig, text: Column) -> Column:
    """Build a column of the items found in ``text``. Items shorter than a shingle get one index per word count."""
    item_table = items.toArrow()
    widths = np.diff(tokenize_words(item_table["text"].to_pylist()).offsets).clip(
        1, config.shingle_words
    )
    indexes_by_width = [
        ItemIndex(
            *item_table.filter(widths == width).to_pydict().values(),
            config._replace(shingle_words=width),
        )
        for width in np.unique(widths).tolist()
    ]
    indexes = broadcast_model(items.sparkSession, indexes_by_width)

    def search(texts: list[str]) -> list[list[tuple[int | None, float]]]:
        return [
            sum(matches, [])
            for matches in zip(
                *(index.search(texts) for index in indexes.value), strict=True
            )
        ]

    return chunked_arrow_udf(lambda texts: search(texts.to_pylist()), _LEAKS_SCHEMA)(
        text
    )


def _empty_leaks_array() -> Column:
    return F.array().cast(_LEAKS_SCHEMA)
