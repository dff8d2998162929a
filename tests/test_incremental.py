from datetime import date, datetime

from hazeline.plans import incremental, incremental_sql, monthly, monthly_sql
from hazeline.sinks import stages, upserts
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, DataFolder, make_reading, unit_grid
from tests.stops import get_file_mtimes, stopped_at_record


def test_upsert_counts_each_load_once_across_interruptions_reruns_and_late_data(
    spark, data, out_dir
):
    data.add(
        "station_readings",
        [make_reading("A", "2024-01-31", pm25=10)] * 3
        + [make_reading("A", None, pm25=99)],
    )
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-31", "2024-03-02", pm25=50),
            make_reading("B", "2024-03-01"),
        ],
    )
    with stopped_at_record(upserts, 2):
        incremental.daily_means_upsert(spark, data.path, out_dir)

    daily_df = incremental.daily_means_upsert(spark, data.path, out_dir)
    expected = [
        ("A", 4, 2, date(2024, 3, 2), 20.0),
        ("B", 1, 1, date(2024, 3, 1), None),
    ]
    assert_same_rows(
        daily_df.select("city", "readings", "loads", "last_delivered_on", "pm25"),
        expected,
    )

    march_mtimes = get_file_mtimes(f"{out_dir}/daily_totals/section=2024-03")
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-31", day, pm25=NAN)
            for day in ("2024-02-01", "2025-01-31")
        ],
    )
    for _ in range(2):
        daily_df = incremental.daily_means_upsert(spark, data.path, out_dir)
        assert_matches_sql(daily_df, incremental_sql.DAILY_MEANS_UPSERT, data.path)
    assert (
        march_mtimes
        and get_file_mtimes(f"{out_dir}/daily_totals/section=2024-03") == march_mtimes
    )


def test_upsert_replaces_load_when_its_size_changes(spark, data, out_dir, tmp_path):
    def run_upsert(folder):
        daily_df = incremental.daily_means_upsert(spark, folder.path, out_dir)
        return daily_df.select("obs_date", "readings", "loads", "pm25")

    data.add("station_readings", [make_reading("A", "2024-01-05", pm25=10)])
    assert_same_rows(run_upsert(data), [(date(2024, 1, 5), 1, 1, 10.0)])
    data.add(
        "station_readings",
        [
            make_reading("A", day, "2024-01-20", pm25=90)
            for day in ("2024-01-05", "2023-12-31")
        ],
    )
    expected = [(date(2024, 1, 5), 2, 1, 50.0), (date(2023, 12, 31), 1, 1, 90.0)]
    assert_same_rows(run_upsert(data), expected)
    mtimes_before = get_file_mtimes(f"{out_dir}/daily_totals")
    assert_same_rows(run_upsert(data), expected)
    assert get_file_mtimes(f"{out_dir}/daily_totals") == mtimes_before

    corrected_data = DataFolder(tmp_path / "corrected").add(
        "station_readings", [make_reading("A", "2024-01-05", pm25=7)] * 3
    )
    assert_same_rows(run_upsert(corrected_data), [(date(2024, 1, 5), 3, 1, 7.0)])


def test_stage_is_rebuilt_after_append_to_source_table(spark, data, out_dir):
    tables = Tables(spark, data.path)
    outputs = Outputs(spark, out_dir)
    for pm25, expected_mean in ((10, 10), (90, 50)):
        data.add("station_readings", [make_reading("A", "2024-01-05", pm25=pm25)])
        assert (
            monthly.run_daily_stage(tables, outputs).rows.first().pm25 == expected_mean
        )


def test_upsert_keeps_latest_raster_regardless_of_arrival_order(
    spark, data, out_dir, tmp_path
):
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 2, 1)
    data.add("raster_grids", [unit_grid("CO")])
    data.add(
        "raster_pixels",
        [("CO", 1, 0, col, NAN if col == 0 else 1) for col in range(4)]
        + [("N/A?", 2, 0, 0, 5)],
    )
    data.add("raster_strips", [("a/CO_2024_Month_1.tif", 0, 2, [7, 7], newer_ts)])
    data.add("raster_strips", [("b/CO_2024_Month_1.tif", 0, 3, [NAN], newer_ts)])
    with stopped_at_record(upserts, 2):
        incremental.raster_redelivery_upsert(spark, data.path, out_dir)
    assert (
        incremental.current_pixels(Outputs(spark, out_dir))
        .read()
        .filter("file_path IS NULL")
        .count()
        == 5
    )
    pixels_df = incremental.raster_redelivery_upsert(spark, data.path, out_dir)
    assert_matches_sql(pixels_df, incremental_sql.RASTER_REDELIVERY_UPSERT, data.path)

    late_data = DataFolder(tmp_path / "straggler").add(
        "raster_grids", [unit_grid("CO")]
    )
    late_data.add(
        "raster_strips", [("z/CO_2024_Month_1.tif", 0, 1, [-2] * 4, older_ts)]
    )
    pixels_df = incremental.raster_redelivery_upsert(
        spark, late_data.path, out_dir
    ).filter("pollutant = 'CO'")
    expected = [
        (0, None, None),
        (1, -2.0, "z"),
        (2, 7.0, "a"),
        (3, None, "b"),
        (4, -2.0, "z"),
    ]
    assert_same_rows(
        pixels_df.selectExpr("pixel_col", "density", "left(source_file, 1)"), expected
    )


def test_interrupted_monthly_build_resumes_without_rerunning_completed_stages(
    spark, sample_dir, out_dir
):
    with stopped_at_record(stages, 2):
        monthly.staged_monthly_database(spark, sample_dir, out_dir)
    completed_mtimes = get_file_mtimes(f"{out_dir}/station_daily_clean.parquet")
    incomplete_mtimes = get_file_mtimes(f"{out_dir}/satellite_database.parquet")

    monthly_df = monthly.staged_monthly_database(spark, sample_dir, out_dir)
    assert_matches_sql(monthly_df, monthly_sql.MONTHLY_DATABASE, sample_dir)
    all_mtimes = get_file_mtimes(out_dir)
    assert completed_mtimes and completed_mtimes.items() <= all_mtimes.items()
    assert incomplete_mtimes and not incomplete_mtimes.items() & all_mtimes.items()

    assert_same_rows(
        monthly.staged_monthly_database(spark, sample_dir, out_dir), monthly_df
    )
    assert get_file_mtimes(out_dir) == all_mtimes


def test_stage_is_rebuilt_when_inputs_change(spark, out_dir):
    outputs = Outputs(spark, out_dir)
    initial_stage = stages.run_stage(
        outputs, "numbers", ["january"], lambda: spark.range(1)
    )
    assert (
        stages.run_stage(outputs, "numbers", ["january"], lambda: spark.range(2)).token
        == initial_stage.token
    )
    rebuilt_stage = stages.run_stage(
        outputs, "numbers", ["february"], lambda: spark.range(3)
    )
    assert (
        rebuilt_stage.token != initial_stage.token and rebuilt_stage.rows.count() == 3
    )
