"""Detect near-duplicates with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks. Distinct
fingerprints are therefore bucketed by block, and distances are verified only within a bucket. Oversized buckets
are not truncated: they are split recursively on the remaining bits, by the same principle, until every bucket
is small enough. Texts are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    PART_BYTES,
    as_bytes,
    chunked_arrow_udf,
    run_starts,
    rebatch_by_group,
)
from hazeline.operators.components import find_component_roots, find_local_roots
from hazeline.operators.frames import content_hash
from hazeline.operators.joins import lookup_join, bloom_prefilter, sparse_left_join
from hazeline.storage import materialize
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

SEED = 42
_WHITE_SPACE_OR_END = re.compile(rb"\s|\Z")
_BUCKET_KEYS = ["mask", "block"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text shorter
    than one shingle is treated as a single shingle, and a text without words has fingerprint zero.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are null. ``max_bucket`` limits the number of
    fingerprints compared pairwise at once and does not affect the result. Texts are never truncated.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("id"), _compute_fingerprints(text_col, shingle_words)
        )
    )
    members = _with_component_roots(fingerprints, max_distance, max_bucket)
    components = (
        members.groupBy("root")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    joined = lookup_join(members, materialize(components), ["root"], "left")
    return joined.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`simhash_components`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hash, and identical
    rows are deduplicated. Texts are never truncated, and only those of candidate duplicates are shuffled.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("no_id"),
        F.col(id_col).alias("id"),
        content_hash(docs).alias("hash"),
    )
    fingerprints = materialize(
        docs.select(key.alias("key"), _compute_fingerprints(text_col, shingle_words))
    )
    members = _with_component_roots(fingerprints, max_distance, max_bucket)
    components = (
        members.groupBy("root")
        .agg(F.min("key").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    key_counts = (
        lookup_join(members, materialize(components), ["root"])
        .groupBy("key", "first")
        .count()
    )
    duplicates = materialize(
        key_counts.filter("key != first OR count > 1").selectExpr(
            "key", "key = first AS stays_once"
        )
    )

    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduped = sparse_left_join(rows, duplicates, ["key"]).filter("stays_once IS NULL")
    repeated = duplicates.filter("stays_once")
    if repeated.count():
        deduped = deduped.union(
            lookup_join(
                bloom_prefilter(rows, repeated, ["key"]), repeated, ["key"]
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Build edges from a ``node`` to a smaller ``parent`` that connect all fingerprints within ``max_distance``.

    Each bucket emits a spanning forest of its matching pairs, so it never produces more edges than it has members.
    """
    # A larger bucket has more than ``max_distance`` unmasked bits, so splitting it always makes progress.
    max_bucket = max(max_bucket, 2**max_distance)

    def extend_masks(masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(masks.to_numpy(), return_inverse=True)
        return pa.array(
            [_extend_mask(mask, max_distance + 1) for mask in unique_masks]
        ).take(inverse)

    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ).distinct()
    edges = []
    while True:
        members = pending.select(
            "fingerprint",
            F.explode(F.arrow_udf(extend_masks, "array<long>")("mask")).alias("mask"),
        )
        members = materialize(members).withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            members.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_bucket)
        )
        members = lookup_join(members, oversized, _BUCKET_KEYS, "left")
        buckets = (
            members.filter("count IS NULL")
            .drop("count")
            .repartition(*_BUCKET_KEYS)
            .sortWithinPartitions(*_BUCKET_KEYS)
        )
        edges.append(
            buckets.mapInArrow(
                lambda batches: _verify_candidate_pairs(batches, max_distance),
                "node long, parent long",
            )
        )
        if not oversized.count():
            return reduce(DataFrame.union, edges)
        pending = members.filter("count IS NOT NULL")


def _compute_fingerprints(text_col: str, shingle_words: int) -> Column:
    simhash_udf = chunked_arrow_udf(
        lambda texts: [fingerprint(text, shingle_words) for text in texts.to_pylist()],
        "long",
    )
    return simhash_udf(as_bytes(text_col)).alias("fingerprint")


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in chunks to avoid holding all the words of a very long text in memory."""
    overlap, start, n_words = [], 0, 0
    while start < len(text):
        end = _WHITE_SPACE_OR_END.search(text, start + PART_BYTES).end()
        words = overlap + text[start:end].lower().split()
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        n_words += len(words) - len(overlap)
        overlap = words[max(0, len(words) - width + 1) :]
        start = end
    if 0 < n_words < width:
        yield [b" ".join(overlap)]


def _with_component_roots(
    df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component."""
    roots = find_component_roots(
        build_hamming_edges(df, max_distance, max_bucket)
    ).withColumnRenamed("node", "fingerprint")
    joined = lookup_join(df, roots, ["fingerprint"], "left")
    return joined.select(*df.columns, F.coalesce("parent", "fingerprint").alias("root"))


def _extend_mask(mask: np.int64, n_blocks: int) -> np.ndarray:
    """Split the unmasked bits into ``n_blocks`` blocks and return one extended mask per block."""
    bits = 1 << np.arange(64)
    return np.array(
        [
            mask | block.sum()
            for block in np.array_split(bits[bits & mask == 0], n_blocks)
        ]
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances within each bucket, vectorized across buckets, and yield spanning forest edges."""
    for buckets in rebatch_by_group(batches, _BUCKET_KEYS):
        hashes = buckets["fingerprint"].to_numpy()
        starts = run_starts(*(buckets[name].to_numpy() for name in _BUCKET_KEYS))
        sizes = np.diff(starts, append=len(hashes))
        ends = np.repeat(starts + sizes, sizes)
        nodes, node_ids = np.unique(hashes, return_inverse=True)

        indices = np.arange(len(hashes))
        edges = [np.zeros((2, 0), int)]
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < ends[indices]]
            matches = indices[
                np.bitwise_count(
                    (hashes[indices] ^ hashes[indices + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            edges.append(np.stack([node_ids[matches], node_ids[matches + offset]]))
        parents = nodes[find_local_roots(len(nodes), *np.hstack(edges))]
        yield pa.record_batch(
            {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
        )
