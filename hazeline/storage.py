"""Access to the cluster's shared storage: checkpoints, run folders and small JSON files."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access and that survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. It defaults to a folder in the session's warehouse;
    a ValueError is raised if that default is on local disk and Spark is not running in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = join_path(
            spark.conf.get("spark.sql.warehouse.dir"), "hazeline-scratch"
        )
        if folder.startswith(("file:", "/")) and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession) -> str:
    """Return a new, unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"hazeline-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder to avoid recomputation on reuse or executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression, size statistics and column pruning."""
    return _write_and_reload(df, new_run_folder(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stored` that writes to a temporary folder, which is deleted on exit."""
    folder = new_run_folder(spark)
    try:
        yield lambda df: _write_and_reload(df, join_path(folder, uuid.uuid4().hex))
    finally:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_path(folder: str, *parts: str) -> str:
    """Join parts of a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, including its file system scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(content, indent=1, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document. Return None if it is missing or malformed, e.g. after an interrupted write."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
