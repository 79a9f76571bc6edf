"""Reports over a handful of made-up flights, with results worked out by hand."""

import datetime as dt

import pytest

from contrail.plans import jobs
from tests import builders as b
from tests.compare import rows_of

OBSERVED = [
    b.opensky_row("EHAM", "EGLL", "B738", "2019-03-10 10:00:00", "2019-03-10 11:00:00"),
    b.opensky_row("EHAM", "EGLL", "B738", "2019-03-11 10:00:00", "2019-03-11 12:00:00"),
    b.opensky_row("EHAM", "EGLL", "A320", "2020-03-05 10:00:00", "2020-03-05 12:00:00"),
    b.opensky_row("EHAM", "EGLL", "A320", "2020-03-20 10:00:00", "2020-03-20 11:00:00"),  # in L1
    b.opensky_row("EHRD", "LFPG", "E190", "2020-03-20 10:00:00", None),  # in L1
    b.opensky_row("EHRD", "LFPG", "E190", "2021-04-28 00:00:00", "2021-04-28 01:00:00"),  # in L3 and L4, so counted twice
    b.opensky_row("EHAM", "EGLL", "B738", None, "2020-03-01 10:00:00"),
    b.opensky_row("EHAM", "KJFK", "B738", "2020-03-01 10:00:00", None, source_file="/landing/extra.csv"),
    b.opensky_row("EHAM", "EGLL", "b738", "2020-03-01 10:00:00", None),
    b.opensky_row("EHAM", "EGLL", "XXXX", "2020-03-31 10:00:00", None),
]
FILED = [
    b.ectrl_row(1, "EHAM", "LFPG", "B738", "01-06-2019 10:00:00", "01-06-2019 11:00:00", "01-06-2019 10:10:00", "01-06-2019 11:05:00"),
    b.ectrl_row(2, "EHAM", "LFPG", "B738", "01-06-2020 10:00:00", "01-06-2020 11:00:00", "01-06-2020 10:20:00", "01-06-2020 11:10:00",
                segment="Lowcost", operator="TRA"),
    b.ectrl_row(3, "EHAM", "LFPG", "B738", "02-06-2020 10:00:00", "02-06-2020 11:00:00", "02-06-2020 10:00:00", None,
                segment="Lowcost", operator="TRA"),
    b.ectrl_row(4, "EHAM", "EGLL", "B738", "05-03-2020 10:00:00", "05-03-2020 12:00:00", "05-03-2020 10:10:00", "05-03-2020 12:05:00",
                segment=None, operator=None),
    b.ectrl_row(5, "EHAM", "EGLL", " B738", None, None, None, None),
]


def day(text):
    return dt.date.fromisoformat(text)


EXPECTED = {
    "lockdown_traffic_by_route": [("EHAM", "EGLL", 1.0, 1.5)],
    "busiest_quietest_month": [("EHAM", "EGLL", 2, "2019-03", 2, "2019-03"), ("EHRD", "LFPG", 1, "2020-03", 2, "2021-04")],
    "daily_flight_counts": [
        ("EHAM", day("2019-03-10"), 1, 1), ("EHAM", day("2019-03-11"), 1, 1), ("EHAM", day("2020-03-05"), 1, 1),
        ("EHAM", day("2020-03-20"), 1, 1), ("EHRD", day("2020-03-20"), 1, 1), ("EHRD", day("2021-04-28"), 2, 1)],
    "covid_cohort_traffic_by_origin": [
        ("EHAM", None, False, 1, 1), ("EHAM", 2019, False, 2, 1), ("EHAM", 2020, True, 2, 1), ("EHRD", 2020, True, 1, 1),
        ("EHRD", 2021, True, 2, 1)],
    "top_destinations_per_origin_year": [
        ("EHAM", 2019, "EGLL", 2, 1), ("EHAM", 2020, "EGLL", 2, 1), ("EHRD", 2020, "LFPG", 1, 1), ("EHRD", 2021, "LFPG", 2, 1)],
    "monthly_traffic_vs_2019": [
        ("EHAM", "EGLL", 2020, 3, 2, 2, 1.0), ("EHRD", "LFPG", 2020, 3, 1, 0, None), ("EHRD", "LFPG", 2021, 4, 2, 0, None)],
    "lockdown_period_summary": [
        ("L1", day("2020-03-15"), day("2020-05-11"), 58, 2, 2 / 58, 3600.0),
        ("L2", day("2020-10-13"), day("2020-11-19"), 38, 0, 0.0, None),
        ("L3", day("2020-12-15"), day("2021-04-28"), 135, 1, 1 / 135, 3600.0),
        ("L4", day("2021-04-28"), day("2021-06-26"), 60, 1, 1 / 60, 3600.0),
        ("L5", day("2021-12-14"), day("2022-01-26"), 44, 0, 0.0, None)],
    "route_traffic_drop_ranking": [("EHAM", "EGLL", 2, 2, 2 / 381, 2 / 865, 1 - 381 / 865, 1)],
    "hub_share_by_month": [(2019, 3, 2, 2, 1.0), (2020, 3, 2, 3, 2 / 3), (2021, 4, 0, 2, 0.0)],
    "monthly_seat_capacity": [
        ("EHAM", "EGLL", 2019, 3, 2, 378), ("EHAM", "EGLL", 2020, 3, 2, 330), ("EHRD", "LFPG", 2020, 3, 1, 114),
        ("EHRD", "LFPG", 2021, 4, 2, 228)],
    "delays_by_market_segment": [
        (None, 2020, True, 1, 600.0, 300.0, 900.0), ("Lowcost", 2020, True, 2, 600.0, 600.0, 1800.0),
        ("Mainline", 2019, False, 1, 600.0, 300.0, 900.0)],
    "delays_by_operator": [
        (None, 2020, True, 1, 600.0, 300.0, 900.0), ("KLM", 2019, False, 1, 600.0, 300.0, 900.0),
        ("TRA", 2020, True, 2, 600.0, 600.0, 1800.0)],
    "delay_change_vs_2019": [("EHAM", "LFPG", 2020, 600.0, 600.0, 0.0, 300.0)],
    "monthly_delays_by_origin": [("EHAM", 2019, 6, 1, 600.0, 300.0), ("EHAM", 2020, 3, 1, 600.0, 300.0), ("EHAM", 2020, 6, 2, 600.0, 600.0)],
    "observed_vs_filed_duration": [("EHAM", "EGLL", 2020, 3, 2, 5400.0, 1, 7200.0, 6900.0)],
    "late_rows_by_file": [
        ("/landing/extra.csv", "", 1, 0, None), ("/landing/flightlist_20200301_20200331/part-0.csv.gz", "20200301_20200331", 9, 1, 3)],
    "unknown_aircraft_types": [("eurocontrol", " B738", 1, True), ("opensky", "XXXX", 1, False), ("opensky", "b738", 1, True)],
    "unlisted_destination_prefixes": [("KJ", 1, 1)],
}


@pytest.fixture(scope="module")
def tables(spark):
    prefixes, aircraft, periods = b.lookups(spark)
    return jobs.StudyTables(b.opensky(spark, OBSERVED), b.ectrl(spark, FILED), prefixes, aircraft, periods)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, monkeypatch, name):
    monkeypatch.setattr(jobs, "tables", lambda *_: tables)
    got = sorted(rows_of(getattr(jobs, name)(spark, "").toPandas()), key=repr)
    want = sorted(EXPECTED[name], key=repr)
    # Unequal rows show up whole; floats are compared to nine digits.
    assert got == [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in want]


def test_preview_starts_with_missing_values(spark, tables, monkeypatch):
    monkeypatch.setattr(jobs, "tables", lambda *_: tables)
    rows = jobs.preview_cleaned_flights(spark, "").collect()
    assert len(rows) == 8
    assert [(r.origin, r.time_difference) for r in rows] == [
        ("EHAM", None), *[("EHAM", 3600)] * 2, *[("EHAM", 7200)] * 2, ("EHRD", None), *[("EHRD", 3600)] * 2]
