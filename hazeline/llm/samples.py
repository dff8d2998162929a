"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int, by: str | None = None) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest hashes, per non-null value of ``by`` if given.

    ``by`` should be a low-cardinality column. The sample is deterministic: it depends only on row content, not on
    order or partitioning, and duplicates count once. A first scan estimates the distinct row counts so that the
    second can filter out nearly all rows before the shuffle.
    """
    hashed = df.select(
        (F.col(by) if by else F.lit(0)).alias("stratum"),
        F.shiftrightunsigned(F.xxhash64(*df.columns), 1).alias("lot"),
        F.struct(*df.columns).alias("row"),
    )
    counts = (
        hashed.dropna(subset="stratum")
        .groupBy("stratum")
        .agg(F.approx_count_distinct("lot"))
        .collect()
    )
    stratum_size = (
        F.create_map(*[F.lit(value) for pair in counts for value in pair])[
            F.col("stratum")
        ]
        if counts
        else F.lit(None)
    )
    candidates = hashed.filter(
        F.col("lot") / 2.0**63 * stratum_size <= 2 * max_rows + 32
    )
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("lot"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= max_rows)
        .select("row.*")
    )
