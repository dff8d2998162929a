"""Ordinal encoding, ranking and top-k selection."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.frames import create_local_df
from hazeline.storage import materialize

# ``monotonically_increasing_id`` stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def build_ordinal_codes(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Assign consecutive zero-based codes to the distinct values of ``key`` in code point order.

    To support high cardinality, values are sorted across partitions and each code is the value's offset in its
    partition plus the sizes of all preceding partitions. Only one row per partition is collected and broadcast.
    """
    sorted_keys = materialize(
        df.select(key)
        .distinct()
        .orderBy(key)
        .select(
            key,
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK).alias("place"),
        )
    )
    partition_sizes = dict(sorted(sorted_keys.groupBy("part").count().collect()))
    starts = accumulate(partition_sizes.values(), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        zip(partition_sizes, starts, strict=False),
        "part int, before long",
    )
    code = (F.col("before") + F.col("place")).cast("int")
    return sorted_keys.join(F.broadcast(offsets), "part").select(
        key, code.alias(output_col)
    )


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based ``rank_no``. This moves all rows to one partition, so use it only on bounded results."""
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows in the given order, with ``rank_no``. Each task emits only its local top ``k``."""
    return with_rank(df.orderBy(*order_by).limit(k), *order_by)


def category_counts(df: DataFrame, category_col: str, count_as: str) -> DataFrame:
    """Count rows for a bounded set of categories, excluding nulls, and rank by descending frequency."""
    counts = (
        df.filter(F.col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(F.count("*").alias(count_as))
    )
    return with_rank(counts, F.desc(count_as), category_col)
