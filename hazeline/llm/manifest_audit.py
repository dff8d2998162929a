"""Audit a later copy of a table against its stored manifest, trusting only the Merkle root.

Rows are hashed map-side. Only ids, digests and tree positions are shuffled, after partial aggregation in each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.manifest import compute_merkle_root, leaf_digest
from hazeline.operators.frames import observe_metrics
from hazeline.storage import stored

_DIGEST_CHARS = 64


class ManifestError(ValueError):
    """Raised when a manifest is incomplete or does not match the trusted root."""


def audit_copy(
    df: DataFrame,
    manifest: DataFrame,
    root: str | None,
    fields: Sequence[str],
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the ``listed``, ``found`` and ``matching`` row counts and a ``status`` for each id in either input.

    The status is ``intact`` if the id's rows match the manifest exactly, ``missing`` if some are absent, ``added`` if
    there are extra rows, and ``changed`` if both apply. Duplicate rows are counted individually, and null is treated
    as a regular id. ``fields`` are compared in full, with null distinct from empty; other columns are ignored.

    Raises :class:`ManifestError` if a manifest entry fails verification against ``root`` or if entries have been
    removed. The root of an empty table is None.
    """
    expected = verify_manifest_leaves(manifest, root, id_col).withColumn(
        "is_listed", F.lit(True)
    )
    actual = df.select(id_col, leaf_digest(*fields), F.lit(False))
    by_leaf = (
        expected.union(actual)
        .groupBy("id", "leaf")
        .agg(
            F.count_if("is_listed").alias("listed"),
            F.count_if(~F.col("is_listed")).alias("found"),
        )
    )
    by_id = by_leaf.withColumn("matching", F.least("listed", "found")).groupBy(
        F.col("id").alias(id_col)
    )
    has_missing = F.col("listed") > F.col("matching")
    has_extra = F.col("found") > F.col("matching")
    status = (
        F.when(has_missing & has_extra, "changed")
        .when(has_missing, "missing")
        .when(has_extra, "added")
        .otherwise("intact")
    )
    return by_id.agg(
        *[F.sum(name).alias(name) for name in ("listed", "found", "matching")]
    ).withColumn("status", status)


def verify_manifest_leaves(
    manifest: DataFrame, root: str | None, id_col: str = "doc_id"
) -> DataFrame:
    """Verify the manifest against ``root`` and return the ``id`` and ``leaf`` at each tree position, deduplicated."""
    is_verified = F.coalesce(compute_merkle_root("leaf") == F.lit(root), F.lit(False))
    entries = manifest.select(
        F.col(id_col).alias("id"),
        "leaf",
        F.transform("witness", lambda step: _count_digests(step["left"])).alias(
            "place"
        ),
        F.transform(
            "witness",
            lambda step: _count_digests(step["left"])
            + 1
            + _count_digests(step["right"]),
        ).alias("runs"),
        is_verified.alias("is_proven"),
    )
    entries, metrics = observe_metrics(
        entries, unproven=F.count_if(~F.col("is_proven"))
    )
    entries = stored(entries)
    if n_unverified := metrics.get["unproven"]:
        raise ManifestError(f"entries that do not lead to the root: {n_unverified}")
    if root is not None and (n_missing := _count_missing_nodes(entries)):
        raise ManifestError(
            f"leaves or whole subtrees that were taken out of the manifest: {n_missing}"
        )
    return entries.select("id", "leaf", "place").distinct().drop("place")


def _count_missing_nodes(entries: DataFrame) -> int:
    """Count the nodes that are referenced by a witness but have no manifest entry in their subtree.

    Nodes are identified by position. The root counts as one reference and every other node is referenced by its
    parent, so a complete tree has as many nodes as references.
    """
    children = F.posexplode(F.array_prepend("runs", 0)).alias("level", "children")
    nodes = (
        entries.select("place", children)
        .selectExpr("slice(place, level + 1, size(place))", "children")
        .distinct()
    )
    return 1 + (nodes.agg(F.sum(F.col("children") - 1)).first()[0] or 0)


def _count_digests(siblings: Column) -> Column:
    return (F.octet_length(siblings) / _DIGEST_CHARS).cast("int")
