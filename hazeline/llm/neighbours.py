"""Approximate nearest neighbour search using multi-index hashing of learned binary codes.

Vectors are rotated to minimise quantisation error (iterative quantisation; Gong and Lazebnik, 2011) and encoded
as sign bits. Spark hash-partitions the rows by vector and id into blocks of bounded size, so a frequent vector
does not cause skew. A task encodes and indexes its block once, then streams the queries through the index. Each
query retrieves all codes within its Hamming radius, and these candidates are reranked by exact distance.

Neighbours are closer together in larger tables. The radius is therefore calibrated on the full table, and the
fraction of rows that each query has to rerank decreases as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.batches import run_starts
from hazeline.llm.hamming import HammingIndex, hamming_distances
from hazeline.llm.samples import bounded_sample
from hazeline.operators.frames import create_local_df
from hazeline.storage import stored
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_ROTATION_ITERATIONS = 30
_QUERY_KEYS = ["id", "hash"]
_BLOCK_SORT_KEYS = ["block", "asks"]


class BinaryEncoder(NamedTuple):
    """Encodes vectors as binary codes and estimates the local density around a code from a sample."""

    centre: np.ndarray
    rotation: np.ndarray
    sample_codes: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, k: int) -> BinaryEncoder:
        centre = np.median(sample, axis=0)
        normalized = _centre_and_normalize(sample, centre)
        components = np.linalg.svd(normalized, full_matrices=False).Vh[:n_bits].T
        projected = normalized @ components
        rotation = _nearest_orthonormal(
            np.random.default_rng(0).normal(size=(components.shape[1], n_bits))
        )
        for _ in range(_ROTATION_ITERATIONS):
            rotation = _nearest_orthonormal(projected.T @ np.sign(projected @ rotation))
        return cls(
            centre,
            components @ rotation,
            _pack_sign_bits(projected @ rotation),
            2 * (k + 1),
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _centre_and_normalize(vectors, self.centre) @ self.rotation
        )

    def radius(self, code: np.ndarray) -> int:
        """Return the smallest Hamming radius covering ``depth`` sample codes, which guarantees enough candidates."""
        if self.depth >= len(self.sample_codes):
            return 64 * len(code)
        return int(
            np.partition(hamming_distances(self.sample_codes, code), self.depth - 1)[
                self.depth - 1
            ]
        )


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    n_bits: int = 128,
    recall: float = 0.97,
    max_fit_rows: int = 4096,
    max_trials: int = 256,
    block_rows: int = 65_536,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact Euclidean distance in double precision, with ties broken by the smaller id. The rotation
    is fitted on at most ``max_fit_rows`` vectors, but every row is indexed. The radius is calibrated to reach the
    target ``recall`` against an exact search of all rows, using at most ``max_trials`` sampled rows as queries.
    Queries with fewer than ``k`` results are retried with a larger radius. A task holds about ``block_rows`` rows
    and one batch of queries.

    Rows are skipped if their integer id is null, or their vector is null, all zeros or has non-finite values.
    Vectors of different dimensions are not comparable, so each dimension is searched separately. Rows are
    deduplicated by id and vector, and a query never matches the row with the same id and vector.
    """
    if k < 1 or n_bits < 64 or n_bits % 64:
        raise ValueError("k must be positive and n_bits a positive multiple of 64")
    spark = rows.sparkSession
    valid_rows, valid_queries = (
        stored(_select_valid_vectors(df, id_col, vector_col)) for df in (rows, queries)
    )

    def search_dimension(dim: int, n_rows: int) -> DataFrame:
        index_df, query_df = (
            df.filter(F.col("length") == dim) for df in (valid_rows, valid_queries)
        )
        sample = _to_matrix(
            bounded_sample(index_df.select("vector"), max_fit_rows).toArrow()
        )
        n_blocks = max(
            math.ceil(n_rows / block_rows),
            min(spark.sparkContext.defaultParallelism, n_rows // 4096),
        )
        blocks = _PartitionedVectors(
            index_df,
            n_blocks,
            BinaryEncoder.fit(np.unique(sample, axis=0), n_bits, k),
            k,
        )

        margin = blocks.margin_for(recall, stored(bounded_sample(index_df, max_trials)))
        results = blocks.search(query_df, margin)
        if margin < 0:
            results = stored(results)
            retry_df = stored(
                query_df.join(
                    results.filter(F.col("rank") == k).select(*_QUERY_KEYS),
                    _QUERY_KEYS,
                    "left_anti",
                )
            )
            if retry_df.count():
                results = results.join(retry_df, _QUERY_KEYS, "left_anti").unionByName(
                    blocks.search(retry_df, 0)
                )
        return results.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")

    dim_counts = (
        valid_rows.groupBy("length")
        .count()
        .join(valid_queries.select("length").distinct(), "length")
        .collect()
    )
    empty_df = create_local_df(
        spark, [], "query_id long, rank int, vec_id long, score double"
    )
    return reduce(
        DataFrame.union,
        [search_dimension(*row) for row in sorted(dim_counts)],
        empty_df,
    )


class _PartitionedVectors(NamedTuple):
    """Vectors partitioned into ``n_blocks`` blocks. A search shuffles each row once, regardless of query count."""

    rows: DataFrame
    n_blocks: int
    coder: BinaryEncoder
    k: int

    def margin_for(self, recall: float, sample_queries: DataFrame) -> int:
        """Return the number of bits to add to the encoder's radius to reach ``recall`` on the sample queries."""
        excess_bits = [
            row.excess
            for row in self.search(sample_queries, None).select("excess").collect()
        ]
        return int(np.quantile(excess_bits or [0], recall, method="higher"))

    def search(self, queries: DataFrame, margin: int | None) -> DataFrame:
        """Return each query's top ``k`` rows within the encoder's radius plus ``margin`` bits.

        If ``margin`` is None, run an exact search over all rows.
        """
        encoder, k = self.coder, self.k
        rows = self.rows.selectExpr(
            "*", f"int(pmod(hash, {self.n_blocks})) AS block", "0 AS asks"
        )
        queries = queries.selectExpr(
            "*", f"explode(sequence(0, {self.n_blocks - 1})) AS block", "1 AS asks"
        )
        partitioned = (
            rows.unionByName(queries)
            .repartitionById(self.n_blocks, "block")
            .sortWithinPartitions(*_BLOCK_SORT_KEYS)
        )
        candidates = partitioned.mapInArrow(
            lambda batches: _search_blocks(batches, encoder, k, margin),
            "id long, hash long, vec_id long, score double, excess long",
        )
        rank = F.row_number().over(
            Window.partitionBy(*_QUERY_KEYS).orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(
            F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .distinct()
        .withColumns({"length": F.size("vector"), "hash": F.xxhash64("id", "vector")})
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: BinaryEncoder,
    k: int,
    margin: int | None,
) -> Iterator[pa.RecordBatch]:
    """Index each block's rows, then run the queries that follow them one batch at a time."""
    slices = (
        pa.table(batch[start:end])
        for batch in batches
        for start, end in pairwise(
            [
                *run_starts(*(batch[name].to_numpy() for name in _BLOCK_SORT_KEYS)),
                len(batch),
            ]
        )
    )
    indexed_block_id = block = None
    for (block_id, is_query), tables in groupby(
        slices, lambda table: [table[name][0].as_py() for name in _BLOCK_SORT_KEYS]
    ):
        if not is_query:
            indexed_block_id = block_id
            block = _IndexedBlock(pa.concat_tables(tables), encoder)
        elif block_id == indexed_block_id:
            for queries in tables:
                yield from block.search(queries, k, margin).to_batches()


class _IndexedBlock:
    def __init__(self, rows: pa.Table, encoder: BinaryEncoder):
        self.ids = rows["id"].to_numpy()
        self.hashes = rows["hash"].to_numpy()
        self.vectors = _to_matrix(rows)
        self.coder, self.index = encoder, HammingIndex(encoder.encode(self.vectors))

    def search(self, queries: pa.Table, k: int, margin: int | None) -> pa.Table:
        """Return the block's top ``k`` rows per query. ``excess`` is the Hamming distance minus the query's radius."""
        query_ids = queries["id"].to_numpy()
        query_hashes = queries["hash"].to_numpy()
        query_vectors = _to_matrix(queries)
        top_indices = np.full((len(queries), k), -1)
        all_indices = np.arange(len(self.ids))
        scores = np.zeros(top_indices.shape)
        excess_bits = np.zeros_like(top_indices)
        for i, code in enumerate(self.coder.encode(query_vectors)):
            radius = self.coder.radius(code)
            candidates = (
                all_indices
                if margin is None
                else self.index.within(code[None], max(0, radius + margin))[1]
            )
            candidates = candidates[
                (self.ids[candidates] != query_ids[i])
                | (self.hashes[candidates] != query_hashes[i])
            ]
            distances = _euclidean_distances(self.vectors[candidates], query_vectors[i])
            order = _top_k_indices(distances, self.ids[candidates], k)
            top_indices[i, : len(order)], scores[i, : len(order)] = (
                candidates[order],
                distances[order],
            )
            excess_bits[i, : len(order)] = (
                hamming_distances(self.index.codes[candidates[order]], code) - radius
            )
        has_match = top_indices >= 0
        query_idx, _ = np.nonzero(has_match)
        match_cols = [
            self.ids[top_indices[has_match]],
            scores[has_match],
            excess_bits[has_match],
        ]
        return pa.table(
            [query_ids[query_idx], query_hashes[query_idx], *match_cols],
            [*_QUERY_KEYS, "vec_id", "score", "excess"],
        )


def _top_k_indices(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances, nearest first, breaking ties by the smaller id."""
    threshold = np.partition(distances, k)[k] if len(distances) > k else np.inf
    candidates = np.flatnonzero(distances <= threshold)
    return candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _euclidean_distances(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - vector).sum(axis=1))


def _centre_and_normalize(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Centre and max-abs scale each vector, which preserves signs and stops outliers from dominating the fit."""
    offsets = vectors / 2 - centre / 2
    return offsets / np.maximum(
        np.abs(offsets).max(axis=1, keepdims=True), np.finfo(float).tiny
    )


def _nearest_orthonormal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _pack_sign_bits(values: np.ndarray) -> np.ndarray:
    return np.packbits(values > 0, axis=1).view(np.uint64)
