"""Tests that each daily fire count is emitted once and that late detections are reported separately."""

from datetime import date

from hazeline.streaming.final_tables_sql import WATERMARKED_FIRE_COUNTS
from hazeline.streaming.fire_days import stream_watermarked_fire_counts
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import report
from tests.stops import get_file_mtimes


def march(day: int) -> date:
    return date(2024, 3, day)


def fires(*days: int | None) -> list[dict]:
    return [{"acq_date": day and march(day)} for day in days]


def test_emits_closed_days_once_and_counts_late_detections(spark, data, out_dir):
    def process_batch(*days):
        return stream_watermarked_fire_counts(
            spark, data.add("fire_detections", fires(*days)).path, out_dir
        )

    assert_same_rows(process_batch(2, 2, None, 3, 5), [(march(2), 2)])
    assert report(out_dir, "late_fire_counts") == {"days": 0, "detections": 0}
    mtimes_before = get_file_mtimes(f"{out_dir}/closed_fire_days.parquet")

    expected = [(march(2), 2), (march(3), 2), (march(5), 1)]
    assert_same_rows(process_batch(1, 2, 2, 2, 3, 8, 8), expected)
    assert_same_rows(
        stream_watermarked_fire_counts(spark, data.path, out_dir), expected
    )
    assert (
        mtimes_before.items()
        <= get_file_mtimes(f"{out_dir}/closed_fire_days.parquet").items()
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/late_fire_counts.parquet"),
        [(march(1), 1), (march(2), 3)],
    )
    assert report(out_dir, "late_fire_counts") == {"days": 2, "detections": 4}
    state_df = spark.read.load(
        f"{out_dir}/_streams/closed_fire_days", format="statestore"
    )
    assert_same_rows(state_df.select("value.count"), [(2,)])


def test_empty_or_undated_input_emits_no_days(spark, data, out_dir):
    for batch in ([], fires(None)):
        counts_df = stream_watermarked_fire_counts(
            spark, data.add("fire_detections", batch).path, out_dir
        )
        assert_matches_sql(counts_df, WATERMARKED_FIRE_COUNTS, data.path)
        assert report(out_dir, "late_fire_counts") == {"days": 0, "detections": 0}


def test_full_year_of_detections_matches_sql(spark, sample_dir):
    assert_matches_sql(
        stream_watermarked_fire_counts(spark, sample_dir),
        WATERMARKED_FIRE_COUNTS,
        sample_dir,
    )
