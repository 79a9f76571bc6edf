"""Laws that hold between reports, on clean and on odd data."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.columns import parse_eurocontrol_time, parse_opensky_time
from contrail.operators import cleaning, traffic
from contrail.plans import jobs


def folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, f))] or ["sf0.01"]


@pytest.fixture(scope="module", params=folders())
def cleaned(request, spark, data_root):
    t = jobs.tables(spark, str(data_root / request.param))
    return t, jobs.cleaned_flights(t).cache()


def test_counts_add_up(cleaned):
    t, c = cleaned
    total = c.count()
    routes = traffic.route_flight_counts(c)
    assert routes.agg(F.sum("count")).first()[0] == total
    monthly = traffic.monthly_departures_all_origins(c).groupBy("origin", "destination").agg(F.sum("flights").alias("n"))
    joined = routes.join(monthly, ["origin", "destination"], "full")
    assert joined.where(F.col("count").isNull() | F.col("n").isNull() | (F.col("count") != F.col("n"))).count() == 0


def test_extremes_are_ordered(cleaned):
    _, c = cleaned
    assert traffic.monthly_duration_range(c).where("min_duration > max_duration").count() == 0
    assert traffic.daily_flight_count_range(c).where("min_numflights > max_numflights").count() == 0
    assert traffic.busiest_quietest_month(c).where("min_flights > max_flights").count() == 0
    shares = traffic.hub_share_by_month(c)
    assert shares.where("hub_share < 0 OR hub_share > 1").count() == 0


def test_repeated_lookup_rows_change_nothing(cleaned):
    t, c = cleaned
    doubled = cleaning.clean_opensky_flights(t.opensky, t.region_prefixes.unionAll(t.region_prefixes),
                                             t.aircraft_types.unionAll(t.aircraft_types), t.lockdown_periods)
    assert doubled.exceptAll(c).count() == 0 and c.exceptAll(doubled).count() == 0


def test_latest_overlap_keeps_one_row_per_kept_flight(cleaned):
    t, c = cleaned
    latest = cleaning.clean_opensky_flights(t.opensky, t.region_prefixes, t.aircraft_types, t.lockdown_periods,
                                            overlap="latest")
    kept = cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types)
    assert latest.count() == kept.count()
    assert c.count() >= latest.count()


def test_flagged_lockdown_rows_are_one_for_one(cleaned):
    _, c = cleaned
    flagged = traffic.flag_lockdown_flights(c)
    assert flagged.count() == c.count()
    assert flagged.where(F.col("lockdown_period") != (F.col("lockdown_name") != "")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                          st.integers(0, 61), st.integers(0, 61)), min_size=1, max_size=30))
def test_time_parsing_agrees_with_python(spark, parts):
    def python(y, mo, d, h, mi, s):
        try:
            return dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            return None

    opensky = [f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}+00:00" for y, mo, d, h, mi, s in parts]
    ectrl = [f"{d:02d}-{mo:02d}-{y:04d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in parts]
    df = spark.createDataFrame(list(zip(opensky, ectrl)), "a string, b string")
    got = df.select(parse_opensky_time("a"), parse_eurocontrol_time("b")).collect()
    want = [python(*p) for p in parts]
    assert [r[0] for r in got] == want
    assert [r[1] for r in got] == want


def test_reports_do_not_depend_on_the_session_time_zone(spark, sf001):
    from contrail.operators import delays

    t = jobs.tables(spark, sf001)

    def results():
        c = jobs.cleaned_flights(t)
        e = jobs.cleaned_delays(t)
        return [sorted(map(tuple, df.collect()), key=str) for df in (
            traffic.monthly_departures_all_origins(c), traffic.daily_flight_counts(c),
            traffic.lockdown_period_summary(c, t.lockdown_periods), traffic.route_traffic_drop_ranking(c),
            delays.delays_by_route(e), delays.monthly_delays_by_origin(e),
            c.groupBy("lockdown_name", "is_during_covid").count())]

    utc = results()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert far_east == utc
