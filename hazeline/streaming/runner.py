"""Run streaming queries and merge their micro-batches into output tables exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hazeline.operators.rollups import merge_total_aggs
from hazeline.schema import CITY_DAY_KEYS
from hazeline.sinks.outputs import Outputs, overwrite_writer
from hazeline.sinks.upserts import CombineFn, UpsertTable, week_partition
from hazeline.storage import join_path, materialize


def run_stream(
    writer: DataStreamWriter, out: Outputs, name: str, every: str | None
) -> None:
    """Process all available data and return or, if ``every`` is set, trigger at that interval until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", out.path("_streams", name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_batch(
    table: UpsertTable, batch_id: int, changes: DataFrame, combine: CombineFn
) -> None:
    """Merge a micro-batch idempotently, skipping a replayed batch that was merged but not committed to the checkpoint.

    The changes are materialized either way, since a stateful stream must fully consume every batch.
    """
    changes = materialize(changes)
    if table.progress is None or table.progress < batch_id:
        table.merge(changes, combine, progress=batch_id)
    elif table.progress > batch_id:
        raise RuntimeError(
            "the table is ahead of its stream's checkpoint; start over in a new output folder"
        )


def write_side_table(out: Outputs, name: str, batch_id: int, df: DataFrame) -> None:
    """Write a batch to a side table. A replayed batch overwrites its own partition."""
    overwrite_writer(df).parquet(
        join_path(out.claim(f"{name}.parquet"), f"batch={batch_id}")
    )


def daily_totals_table(
    out: Outputs, name: str, measures: Sequence[str], *extra_columns: str
) -> UpsertTable:
    """Return an upsert table of sums and counts per city-day.

    Storing totals in the table rather than in streaming state supports arbitrarily late readings without
    unbounded state growth. Each micro-batch rewrites only the weekly partitions it has readings for.
    """
    measure_ddl = [
        f"{measure}_sum double, {measure}_count long" for measure in measures
    ]
    schema = ", ".join(
        ["city string, obs_date date, readings long", *measure_ddl, *extra_columns]
    )
    return UpsertTable(
        out.spark, out.claim(name), schema, week_partition("obs_date"), layout="weeks"
    )


def make_totals_combiner(measures: Sequence[str], *extra_aggs: Column) -> CombineFn:
    """Build the ``combine`` function for a :func:`daily_totals_table`, using ``extra_aggs`` for its extra columns."""

    def combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
        unioned = stored.unionByName(changes, allowMissingColumns=True)
        return unioned.groupBy(*CITY_DAY_KEYS).agg(
            *merge_total_aggs(measures), *extra_aggs
        )

    return combine
