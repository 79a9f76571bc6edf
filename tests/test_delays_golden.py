"""Delay cleaning and reports on hand-built flights with known answers."""

import pytest

from contrail.operators import cleaning, delays
from contrail.plans import jobs
from tests import builders as b
from tests.compare import rows_of

ROWS = [
    # filed off-block, filed arrival, actual off-block, actual arrival
    ("01-06-2020 10:00:00", "01-06-2020 11:00:00", "01-06-2020 10:10:00", "01-06-2020 11:05:00"),
    ("02-06-2020 10:00:00", "02-06-2020 11:00:00", "02-06-2020 09:55:00", "02-06-2020 10:50:00"),
    ("03-06-2020 10:00:00", "03-06-2020 11:00:00", "03-06-2020 10:20:00", None),
    ("16-01-2020 23:50:00", "17-01-2020 00:50:00", "16-01-2020 23:59:59", "17-01-2020 01:00:00"),
]


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


@pytest.fixture(scope="module")
def cleaned(spark):
    prefixes, aircraft, _ = b.lookups(spark)
    raw = b.ectrl(spark, [b.ectrl_row(i, "EHAM", "LFPG", "B738", *r) for i, r in enumerate(ROWS)]
                  + [b.ectrl_row(9, "EHAM", "ZZZZ", "B738", *ROWS[0])])
    return cleaning.clean_eurocontrol_flights(raw, prefixes, aircraft)


def test_delays_per_row(cleaned):
    got = sorted((r.delay_departure, r.delay_arrival, r.filed_time_difference, r.is_during_covid, r.filename)
                 for r in cleaned.collect() if r.delay_arrival is not None)
    assert got == sorted([(600, 300, 3600, True, "2020_06"), (-300, -600, 3600, True, "2020_06"),
                          (599, 600, 3600, False, "2020_06")])
    assert cleaned.count() == 4


def test_route_means_by_cohort(cleaned):
    got = {r.is_during_covid: (r.avg_delay_departure, r.avg_delay_destination, r.avg_total_delay,
                               r.avg_filed_duration, r.avg_actual_duration)
           for r in delays.delays_by_route(cleaned).collect()}
    assert got == {True: (500.0, -150.0, 0.0, 3600.0, 3600.0), False: (599.0, 600.0, 1199.0, 3600.0, 4799.0)}


def test_elapsed_duration_corrects_the_source_formula(cleaned):
    got = {r.is_during_covid: r.avg_elapsed_duration for r in delays.elapsed_duration_by_route(cleaned).collect()}
    assert got == {True: 3300.0, False: 3601.0}


def test_delay_report_equals_separate_reports(spark, sf001):
    e = jobs.cleaned_delays(jobs.tables(spark, sf001))
    report = delays.delay_report(e).cache()
    separate = {"departure": delays.delays_by_departure, "destination": delays.delays_by_destination,
                "routes": delays.delays_by_route, "aircraft": delays.delays_by_aircraft}
    for name, op in separate.items():
        one = delays.split_delay_report(report, name).toPandas()
        want = op(e).toPandas()
        assert list(one.columns) == list(want.columns)
        assert sorted(rows_of(one), key=_key) == sorted(rows_of(want), key=_key), name
    report.unpersist()
