"""List and open delivered files on executors. Files are stored loose in a directory tree or packed as table rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.frames import create_local_df
from hazeline.sources.tables import Tables
from hazeline.storage import join_path, materialize, qualify_path
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

RAW_FOLDER = "raw"


def load_delivered_files(tables: Tables, table_name: str) -> DataFrame:
    """Load ``file_path``, ``delivered_at`` and ``content`` from ``table_name``, falling back to the ``raw`` folder.

    ``delivered_at`` is null for packed files. ``content`` is null for loose files, as tasks read only what they need.
    """
    if tables.has(table_name):
        return tables.read(table_name).withColumn(
            "delivered_at", F.lit(None).cast("timestamp_ntz")
        )
    files_df = list_files_recursive(tables.spark, join_path(tables.folder, RAW_FOLDER))
    return files_df.withColumn("content", F.lit(None).cast("binary"))


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path`` and ``delivered_at`` for all non-hidden files under ``folder``, including empty files.

    Directories at each depth are listed in parallel, so the full listing is never collected on one machine.
    """
    folders_df = create_local_df(
        spark, [(qualify_path(spark, folder),)], "file_path string"
    )
    file_dfs = []
    while n_folders := folders_df.count():
        repartitioned_df = folders_df.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism), "file_path"
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(
                _list_directory_entries,
                "file_path string, seconds double, is_file boolean",
            )
        )
        file_dfs.append(entries_df.filter("is_file"))
        folders_df = entries_df.filter("NOT is_file")
    delivered_at = (
        F.timestamp_seconds("seconds").cast("timestamp_ntz").alias("delivered_at")
    )
    return reduce(DataFrame.union, file_dfs).select("file_path", delivered_at)


def open_file(file_path: str, content: bytes | None = None) -> pa.NativeFile:
    """Open a delivered file for random access."""
    if content is not None:
        return pa.BufferReader(content)
    filesystem, path = _resolve_filesystem(file_path)
    return filesystem.open_input_file(path)


def _list_directory_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        filesystem, path = _resolve_filesystem(folder)
        entries = [
            {
                "file_path": f"{folder}/{info.base_name}",
                "seconds": (info.mtime_ns or 0) / 1e9,
                "is_file": info.is_file,
            }
            for info in filesystem.get_file_info(FileSelector(path))
            if not info.base_name.startswith(("_", "."))
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _resolve_filesystem(file_path: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Arrow requires a percent-encoded URI and ``s3`` instead of Hadoop's ``s3a``."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", file_path), safe=":/@"))
