"""Cleaning and traffic reports on hand-built flights with known answers."""

import datetime as dt

import pytest

from contrail.operators import cleaning, traffic
from tests import builders as b

KEPT = [
    # origin, destination, type, firstseen, lastseen
    ("EHAM", "LFPG", "B738", "2019-06-01 08:00:00", "2019-06-01 09:00:00"),   # before COVID
    ("EHAM", "LFPG", "B738", "2020-03-14 23:59:59", "2020-03-15 01:09:59"),   # a second before L1
    ("EHAM", "LFPG", "A320", "2020-03-15 00:00:00", "2020-03-15 00:50:00"),   # inclusive start
    ("EHAM", "LFPG", "A320", "2020-03-15 12:00:00", "2020-03-15 12:55:00"),   # second flight that day
    ("EHAM", "LFPG", "A320", "2020-03-20 06:00:00", "2020-03-21 00:00:00"),   # exactly 18 hours
    ("EHAM", "EGLL", "JS32", "2020-05-11 00:00:01", "2020-05-11 01:00:01"),   # 20 seats; after end bound
    ("EHEH", "EGLL", "E190", "2021-04-28 00:00:00", "2021-04-28 01:00:00"),   # shared boundary: two rows
    ("EHRD", "EHAM", "E190", "2022-05-30 00:00:01", "2022-05-30 00:20:01"),   # domestic; after COVID bound
    ("EHAM", "EGLL", "B738", None, None),                                     # NULL time is kept
]
DROPPED = [
    ("EDDF", "LFPG", "B738"),   # not a Dutch origin
    ("EHVK", "LFPG", "B738"),   # excluded airfield
    ("EHAM", "EHAM", "B738"),   # same airport
    ("EHAM", "KJFK", "B738"),   # destination outside the region
    ("EHAM", "LFPG", "B190"),   # 19 seats
    ("EHAM", "LFPG", "ZZZZ"),   # unknown type
    ("EHAM", None, "B738"),     # NULL destination
    ("eham", "LFPG", "B738"),   # case counts
    (" EHAM", "LFPG", "B738"),  # spaces count
]


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [b.opensky_row(*r) for r in KEPT]
    rows += [b.opensky_row(o, d, t, "2019-06-01 08:00:00", "2019-06-01 09:00:00") for o, d, t in DROPPED]
    prefixes, aircraft, periods = b.lookups(spark)
    raw = b.opensky(spark, rows)
    return raw, prefixes, aircraft, periods, cleaning.clean_opensky_flights(raw, prefixes, aircraft, periods)


def test_cleaning_keeps_ten_rows_with_tags(cleaned):
    *_, c = cleaned
    got = sorted(((r.origin, r.destination, r.time_difference, r.is_during_covid, r.lockdown_name, r.filename)
                  for r in c.collect()), key=_key)
    tag = "20200301_20200331"
    assert got == sorted([
        ("EHAM", "LFPG", 3600, False, "", tag),
        ("EHAM", "LFPG", 4200, True, "", tag),
        ("EHAM", "LFPG", 3000, True, "L1", tag),
        ("EHAM", "LFPG", 3300, True, "L1", tag),
        ("EHAM", "LFPG", 64800, True, "L1", tag),
        ("EHAM", "EGLL", 3600, True, "", tag),
        ("EHEH", "EGLL", 3600, True, "L3", tag),
        ("EHEH", "EGLL", 3600, True, "L4", tag),
        ("EHRD", "EHAM", 1200, False, "", tag),
        ("EHAM", "EGLL", None, False, "", tag),
    ], key=_key)


def test_latest_overlap_gives_one_row_per_flight(cleaned):
    raw, prefixes, aircraft, periods, _ = cleaned
    c = cleaning.clean_opensky_flights(raw, prefixes, aircraft, periods, overlap="latest")
    names = [r.lockdown_name for r in c.where("origin = 'EHEH'").collect()]
    assert names == ["L4"]
    assert c.count() == 9


def test_whole_end_day_admits_the_last_day(cleaned):
    raw, prefixes, aircraft, periods, _ = cleaned
    c = cleaning.clean_opensky_flights(raw, prefixes, aircraft, periods, whole_end_day=True)
    row = c.where("destination = 'EGLL' AND typecode = 'JS32'").collect()[0]
    assert row.lockdown_name == "L1"
    domestic = c.where("origin = 'EHRD'").collect()[0]
    assert domestic.is_during_covid is True


def test_route_and_month_counts(cleaned):
    *_, c = cleaned
    counts = {(r.origin, r.destination): r["count"] for r in traffic.route_flight_counts(c).collect()}
    assert counts == {("EHAM", "LFPG"): 5, ("EHAM", "EGLL"): 2, ("EHEH", "EGLL"): 2, ("EHRD", "EHAM"): 1}
    monthly = {(r.destination, r.year, r.month): r["count"]
               for r in traffic.monthly_flight_counts(c).where("origin = 'EHAM'").collect()}
    assert monthly == {("LFPG", 2019, 6): 1, ("LFPG", 2020, 3): 4, ("EGLL", 2020, 5): 1, ("EGLL", None, None): 1}


def test_duration_reports(cleaned):
    *_, c = cleaned
    avg = {(r.year, r.month): r.avg_time_difference
           for r in traffic.monthly_avg_duration(c).where("destination = 'LFPG'").collect()}
    assert avg == {(2019, 6): 3600.0, (2020, 3): 3500.0}
    rng = traffic.monthly_duration_range(c).where("destination = 'LFPG' AND month = 3").collect()[0]
    assert (rng.min_duration, rng.max_duration) == (3000, 64800)
    days = traffic.daily_flight_count_range(c).where("destination = 'LFPG' AND month = 3").collect()[0]
    assert (days.min_numflights, days.max_numflights) == (1, 2)


def test_lockdown_comparisons(cleaned):
    *_, c = cleaned
    dur = traffic.lockdown_duration_comparison(c).collect()
    assert [(r.origin, r.destination, r.avg_duration_lockdown, r.avg_duration_non_lockdown) for r in dur] == [
        ("EHAM", "LFPG", (3000 + 3300 + 64800) / 3, (3600 + 4200) / 2)]
    traffic_rows = traffic.lockdown_traffic_comparison(c).collect()
    assert [(r.destination, r.year, r.month, r.avg_flights_per_month_lockdown,
             r.avg_flights_per_month_non_lockdown) for r in traffic_rows] == [("LFPG", 2020, 3, 3.0, 1.0)]


def test_duration_series(cleaned):
    *_, c = cleaned
    series = traffic.monthly_duration_series(traffic.monthly_avg_duration(c)).where("destination = 'LFPG'").collect()
    assert [(r.date, r.avg_minutes) for r in series] == [(dt.date(2019, 6, 1), 60.0), (dt.date(2020, 3, 1), 3500 / 60)]


def test_duration_series_accepts_unaliased_calendar_columns(spark):
    df = spark.createDataFrame([("EHAM", "LFPG", 2020, 3, 3000.0)],
                               "origin string, destination string, `year(firstseen)` int, `month(firstseen)` int, "
                               "avg_time_difference double")
    row = traffic.monthly_duration_series(df).collect()[0]
    assert (row.date, row.avg_minutes) == (dt.date(2020, 3, 1), 50.0)


def test_malformed_period_date_is_an_error(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    prefixes, aircraft, _ = b.lookups(spark)
    bad = spark.createDataFrame([("X", "31/02/2020", "01/03/2020")], "lockdown_name string, start_date string, end_date string")
    raw = b.opensky(spark, [b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00")])
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        cleaning.clean_opensky_flights(raw, prefixes, aircraft, bad).collect()
    assert "malformed start_date" in str(err.value)


def test_time_parsing_rules(spark):
    from pyspark.sql import functions as F

    from contrail.functions.columns import parse_eurocontrol_time, parse_opensky_time

    # Made-up malformed values of the kinds the feeds deliver.
    texts = ["2020-05-02 08:00:00+00:00", "  2020-05-02 08:00:00+00:00", "2020-05-02 08:00:00",
             "2020-02-30 12:00:00+00:00", "2019-06-31 25:61:00+00:00", "2021/07/04 09:15", "NaT", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_opensky_time("t")).collect()]
    first = dt.datetime(2020, 5, 2, 8, 0)
    assert got == [first, first, first, None, None, None, None, None, None]
    texts = ["01-06-2020 10:00:00", "31-02-2020 10:00:00", "01-06-2020 24:10:00", "1/6/2019 7:05",
             "2020-06-01 10:00:00", "00-00-0000 00:00:00", " 01-06-2020 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_eurocontrol_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2020, 6, 1, 10, 0)] + [None] * 7
