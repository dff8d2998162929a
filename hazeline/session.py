"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on tables that grow have no hints: adaptive query execution broadcasts a side if runtime statistics
    # show it is small, and splits skewed partitions otherwise.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Training runs thousands of short jobs, and each allocates a full block to broadcast its task binary.
    "spark.broadcast.blockSize": "512k",
    # A full job generates more classes than the default cache size of 100, and recompiled classes need JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes plans with dozens of measures slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets save about 20 ms per Python task. Local only: cluster temp paths may exceed the socket path limit.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"}
    if sys.platform == "linux"
    else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("hazeline").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
