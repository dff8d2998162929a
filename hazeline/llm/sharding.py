"""Shard rows using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Scaling from
``n`` to ``n + 1`` shards moves ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.operators.frames import content_hash
from hazeline.operators.joins import lookup_join
from hazeline.storage import join_path, materialize, read_json, write_json
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_MANIFEST = "_shards.json"


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key. Vectorized over keys, with about ``ln(n_shards)`` jumps each."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        # Multiplier of the linear congruential generator used in the paper.
        keys = keys * np.uint64(2862933555777941757) + 1
        targets = (shards[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def assign_shard(key: Column, n_shards: int) -> Column:
    """Return the key's zero-based shard. Keys are hashed as strings, so 7 and "7" share a shard; null is a valid key."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return F.arrow_udf(compute_shards, "int")(F.xxhash64(key.cast("string")))


def plan_shard_moves(
    df: DataFrame, n_shards: int, n_new_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``.

    Adding shards moves a proportional share of rows to them and none between existing shards. Removing the last
    shards moves only their rows. No shuffle is needed. Existing ``shard`` and ``new_shard`` columns are overwritten.
    """
    key = F.col(key_col)
    sharded = df.withColumns(
        {
            "shard": assign_shard(key, n_shards),
            "new_shard": assign_shard(key, n_new_shards),
        }
    )
    return sharded.filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet to the new directory ``path``, sorted by key across the files of each ``shard=<n>`` partition.

    Rows with the same key are ordered by content hash, and duplicates are preserved. Multiple tasks write each
    shard, and even identical rows can be split across tasks. Input columns ``shard`` and ``slot`` are dropped.
    Rows are stored in full regardless of text length.
    """
    df = df.drop("shard", "slot")
    sort_keys = [F.col("shard"), F.col(key_col), content_hash(df)]
    sharded = df.withColumn("shard", assign_shard(F.col(key_col), n_shards))
    sorted_df = sharded.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    sorted_df.write.partitionBy("shard").parquet(path)
    manifest = {
        "n_shards": n_shards,
        "key": key_col,
        "schema": sharded.schema.jsonValue(),
    }
    write_json(df.sparkSession, join_path(path, _MANIFEST), manifest)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_shards`, with ``shard`` and ``slot``, a contiguous zero-based index per shard.

    The slot is the row's index in its file plus the row count of the shard's earlier files, so only files are ranked.
    """
    manifest = read_json(spark, join_path(path, _MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete set of shards")
    df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    metadata = df.metadataColumn("_metadata")
    rows = df.select(
        F.struct("*").alias("row"),
        "shard",
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("place"),
    )

    file_sort_keys = [
        F.regexp_extract("file", pattern, 1).cast("long")
        for pattern in (r"^part-(\d+)", r"\.c(\d+)\.")
    ]
    end_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*file_sort_keys, "file")
    )
    offsets = (
        rows.groupBy("shard", "file")
        .count()
        .select("shard", "file", (end_offset - F.col("count")).alias("first"))
    )
    with_offsets = lookup_join(rows, materialize(offsets), ["shard", "file"])
    return with_offsets.select("row.*", (F.col("first") + F.col("place")).alias("slot"))
