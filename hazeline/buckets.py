"""Bucketed Parquet tables, which avoid a shuffle when grouping, joining or windowing on the bucket key.

Spark stores bucketing metadata in its catalog, which a later session may not share. This module stores it alongside
the data instead, and registers the table in the catalog only while writing or opening it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazeline.storage import join_path, qualify_path, read_json, write_json

BUCKET_METADATA_FILE = "_BUCKETS.json"


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], n_buckets: int
) -> None:
    """Overwrite ``path`` with one sorted file per bucket. Metadata is written last, once the data is complete."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*order)
    )
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", "overwrite", path=qualify_path(spark, path))
    write_json(
        spark,
        join_path(path, BUCKET_METADATA_FILE),
        {"keys": list(keys), "order": list(order), "buckets": n_buckets},
    )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_bucketed` has finished writing to ``path``."""
    return read_json(spark, join_path(path, BUCKET_METADATA_FILE)) is not None


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a table that :func:`write_bucketed` has finished writing."""
    bucket_spec = read_json(spark, join_path(path, BUCKET_METADATA_FILE))
    if bucket_spec is None:
        raise FileNotFoundError(f"{path} holds no complete bucketed table")
    return bucket_spec["buckets"]


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, preserving its bucketing if it was written by :func:`write_bucketed`."""
    bucket_spec = read_json(spark, join_path(path, BUCKET_METADATA_FILE))
    if bucket_spec is None:
        return spark.read.schema(schema).parquet(path)
    keys, order = (
        ", ".join(f"`{column}`" for column in bucket_spec[field])
        for field in ("keys", "order")
    )
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({order}) "
            f"INTO {bucket_spec['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing plans remain valid."""
    name = f"hazeline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
