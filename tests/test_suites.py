"""The report suites write exactly the rows of the individual reports."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import delays, totals, traffic
from contrail.plans import jobs, reports
from tests.compare import rows_of


def _sorted(df):
    return sorted(rows_of(df.toPandas()), key=str)


def _read(spark, path, like):
    return spark.read.schema(like.schema).options(header="true", escape='"').csv(path)


def test_traffic_and_delay_suites_match_their_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "study")
    manifest = {r.report: (r.path, r.rows) for r in reports.run_full_study(spark, sf0001, out).collect()}
    c = jobs.clean_opensky_flights(spark, sf0001)
    e = jobs.clean_eurocontrol_flights(spark, sf0001)

    expected = {
        "flight_count": traffic.route_flight_counts(c),
        "flight_count_EHEH": traffic.monthly_flight_counts(c).where(F.col("origin") == "EHEH"),
        "avg_timedif_EHAM_LFPG": traffic.monthly_avg_duration(c).where(F.col("destination") == "LFPG"),
        "min_max_duration": traffic.monthly_duration_range(c),
        "min_max_numflights": traffic.daily_flight_count_range(c),
        "avg_duration": traffic.lockdown_duration_comparison(c),
        "avg_flights_per_month": traffic.lockdown_traffic_comparison(c),
        "routescovid": delays.delays_by_route(e).where("is_during_covid"),
        "aircraftnocovid": delays.delays_by_aircraft(e).where("NOT is_during_covid"),
        "departurecovid": delays.delays_by_departure(e).where("is_during_covid"),
    }
    for name, want in expected.items():
        path, rows = manifest[name]
        got = _read(spark, path, want)
        assert _sorted(got) == _sorted(want), name
        assert rows == want.count(), name
        compacted = manifest[f"{name}.csv"][0]
        assert os.path.isfile(compacted.replace("file:", ""))
        assert _sorted(_read(spark, compacted, want)) == _sorted(want), name
    for name, (path, _) in manifest.items():
        if name.endswith("covid"):
            assert len([f for f in os.listdir(path.replace("file:", "")) if f.startswith("part-")]) == 1, name
    assert manifest["cleaned_opensky_flights"][1] == c.count()


def test_traffic_report_writes_the_eighteen_reports(spark, sf0001, tmp_path):
    from contrail.config import DEFAULT_CONFIG as cfg

    out = tmp_path / "traffic"
    manifest = {r.report: r.rows for r in reports.traffic_report(spark, sf0001, str(out)).collect()}
    expected = ({"flight_count", "min_max_duration", "min_max_numflights", "avg_duration", "avg_flights_per_month"}
                | {f"flight_count_{o}" for o in cfg.reported_origins}
                | {f"avg_timedif_{o}_{d}" for o, d in cfg.reported_routes})
    assert set(manifest) == expected and len(expected) == 18
    assert sorted(f for f in os.listdir(out / "stats") if not f.startswith(".")) == sorted(expected)
    c = jobs.clean_opensky_flights(spark, sf0001)
    monthly = traffic.monthly_flight_counts(c)
    for origin in cfg.reported_origins:
        assert manifest[f"flight_count_{origin}"] == monthly.where(F.col("origin") == origin).count()
    assert manifest["flight_count"] == traffic.route_flight_counts(c).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_daily_totals_equal_those_from_flights(spark, data_root, folder):
    cleaned = jobs.clean_opensky_flights(spark, str(data_root / folder))
    found = totals.traffic_reports(totals.daily_route_totals(cleaned))
    assert len(found) == 7
    for name, report in found.items():
        plain = getattr(traffic, name)(cleaned)
        assert report.schema.simpleString() == plain.schema.simpleString(), name
        assert _sorted(report) == _sorted(plain) != [], name
