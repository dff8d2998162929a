from pathlib import Path
from types import SimpleNamespace

import pytest

from hazeline.sinks.csv_export import write_csv
from hazeline.sinks.outputs import MAX_REPORT_ROWS, Outputs
from hazeline.storage import scratch, get_shared_folder
from tests.compare import assert_same_rows
from tests.folders import report


def test_rerun_overwrites_all_table_partitions(spark, out_dir, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    months_df = spark.range(3).selectExpr("int(id) AS month_no", "id AS value")
    Outputs(spark, out_dir).table("months", months_df, partition_by=["month_no"])
    assert_same_rows(
        Outputs(spark, out_dir).table(
            "months", months_df.filter("value = 1"), ["month_no"]
        ),
        [(1, 1)],
    )


def test_does_not_overwrite_externally_created_files(spark, data):
    data.add("cities", [("A", 1, 2)])
    with pytest.raises(FileExistsError, match="cities.parquet"):
        Outputs(spark, data.path).table("cities", spark.range(1))
    assert_same_rows(
        spark.read.parquet(f"{data.path}/cities.parquet"), [("A", 1.0, 2.0)]
    )


def test_report_raises_when_row_limit_is_exceeded(spark, out_dir):
    with pytest.raises(ValueError, match="too large for a report"):
        Outputs(spark, out_dir).report("everything", spark.range(MAX_REPORT_ROWS + 1))


def test_csv_export_serializes_arrays_as_json(spark, out_dir):
    (csv_file,) = Path(
        write_csv(
            Outputs(spark, out_dir), "lists", spark.sql("SELECT array(3, 4) months")
        )
    ).glob("part-*")
    assert csv_file.read_text() == 'months\n"[3,4]"\n'


def test_outputs_default_to_the_shared_folder(spark):
    assert (
        Outputs(spark).folder.startswith(get_shared_folder(spark))
        and Outputs(spark).folder != Outputs(spark).folder
    )


@pytest.mark.parametrize(
    ("named", "expected"),
    [
        ({"spark.checkpoint.dir": "hdfs:/shared"}, "hdfs:/shared"),
        ({}, "hdfs:/warehouse/hazeline-scratch"),
    ],
)
def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse(named, expected):
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"} | named,
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == [expected]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_rejects_local_warehouse_on_cluster(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )


def test_scratch_tables_are_removed_even_after_an_error(spark):
    with pytest.raises(InterruptedError), scratch(spark) as materialize:
        scratch_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parents[1]
        assert scratch_dir.is_dir()
        raise InterruptedError
    assert not scratch_dir.exists() and scratch_dir.parent.is_dir()


@pytest.mark.parametrize(("rows", "nulls"), [(10, {"rows": 4, "nothing": 10}), (0, {})])
def test_profiled_table_counts_rows_and_nulls_without_an_extra_job(
    spark, out_dir, rows, nulls
):
    context = spark.sparkContext
    nullable_df = spark.range(rows).selectExpr(
        "id", "nullif(id % 3, 0) AS rows", "string(null) AS nothing"
    )
    context.setLocalProperty("spark.jobGroup.id", out_dir)
    Outputs(spark, out_dir).profiled_table("gappy", nullable_df)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(out_dir)) == 1
    assert report(out_dir, "gappy") == {
        "rows": rows,
        "nulls": sum(nulls.values()),
        "nulls_by_column": nulls,
    }
