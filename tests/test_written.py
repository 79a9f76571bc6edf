"""Reports written by the jobs: folder names, and rows that come back as they were computed."""

import os

import pytest

from contrail.plans import jobs, written

FOLDERS = {
    "clean_opensky_flights": ["opensky_flights"],
    "clean_eurocontrol_flights": ["eurocontrol_flights"],
    "route_flight_counts": ["flight_count"],
    "monthly_flight_counts": ["flight_count_EHAM", "flight_count_EHEH", "flight_count_EHRD"],
    "lockdown_duration_comparison": ["avg_duration"],
    "delays_by_route": ["routescovid", "routesnocovid"],
}


@pytest.mark.parametrize("name", FOLDERS)
def test_written_reports(spark, sf0001, tmp_path, name):
    rows = getattr(written, name)(spark, sf0001, str(tmp_path)).collect()
    plain = getattr(jobs, name)(spark, sf0001).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, plain)) and rows
    assert sorted(os.listdir(tmp_path)) == FOLDERS[name]


def test_an_existing_report_is_not_overwritten(spark, sf0001, tmp_path):
    written.route_flight_counts(spark, sf0001, str(tmp_path))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        written.route_flight_counts(spark, sf0001, str(tmp_path))


def test_periods_that_end_before_they_start_hold_no_day(spark):
    from contrail.operators.periods import period_calendar

    rows = [("wrong way", "03/05/2020", "01/05/2020"), ("one day", "03/05/2020", "03/05/2020")]
    periods = spark.createDataFrame(rows, "lockdown_name string, start_date string, end_date string")
    assert {row._cal_name for row in period_calendar(periods).collect()} == {"one day"}


def test_a_trailing_newline_is_no_valid_time(spark):
    from contrail.functions.columns import parse_eurocontrol_time

    frame = spark.createDataFrame([("01-02-2020 03:04:05",), ("01-02-2020 03:04:05\n",)], "t string")
    assert [row[0] is None for row in frame.select(parse_eurocontrol_time("t")).collect()] == [False, True]


def test_appended_splits_stay_in_their_folder(spark, tmp_path):
    from contrail.sinks.csv import CSV_OPTIONS, write_split_by_name

    frame = spark.createDataFrame([("a", 1), ("b", 2)], "report string, n int")
    for _ in range(2):
        write_split_by_name(frame, str(tmp_path), "report", "append")
    assert spark.read.options(**CSV_OPTIONS).csv(f"{tmp_path}/a").count() == 2


def test_a_refused_split_changes_nothing(spark, tmp_path):
    from contrail.sinks.csv import write_split_by_name

    frame = spark.createDataFrame([("a", 1), ("b", 2)], "report string, n int")
    assert write_split_by_name(frame.where("report = 'b'"), str(tmp_path), "report") == ["b"]
    before = sorted(map(str, tmp_path.rglob("*")))
    with pytest.raises(FileExistsError):
        write_split_by_name(frame, str(tmp_path), "report")
    with pytest.raises(ValueError):
        write_split_by_name(frame, str(tmp_path), "report", "overwrite")
    assert sorted(map(str, tmp_path.rglob("*"))) == before


def test_a_month_rerun_without_flights_ends_up_empty(spark, tmp_path):
    from contrail.sinks.partitioned import replace_file_partitions

    frame = spark.createDataFrame([(1, "x"), (2, "y")], "n int, filename string")
    replace_file_partitions(frame, str(tmp_path))
    replace_file_partitions(frame.limit(0), str(tmp_path), value="x")
    assert [row.n for row in spark.read.schema(frame.schema).parquet(str(tmp_path)).collect()] == [2]
