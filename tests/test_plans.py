"""Physical plans keep the properties the jobs rely on at scale."""

import inspect
import re

import pytest

from contrail.plans import jobs


# Jobs that hand Python short series or networks, aggregated by Spark before.
SMALL_PYTHON_STEPS = {"traffic_change_points", "airport_importance_by_month"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.clean_opensky_flights, jobs.clean_eurocontrol_flights])
def test_cleaning_never_shuffles_flights(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "Exchange hashpartitioning" not in text and "Exchange RoundRobin" not in text
    assert "BroadcastHashJoin" in text


def test_origin_filters_reach_the_scan(spark, sf001):
    text = plan(jobs.clean_opensky_flights(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(origin,EH\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*Not\(In\(origin,", text)
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*opensky_flights", text).group(1)
    assert "callsign" not in scan and "latitude_1" not in scan


def test_no_plan_runs_python_or_pairs_rows(spark, sf001):
    helpers = {"tables", "cleaned_flights", "cleaned_delays", "validate_opensky_rows", "validate_eurocontrol_rows"}
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name in helpers or name.startswith("_") or job.__module__ != jobs.__name__:
            continue
        text = plan(job(spark, sf001))
        if name in SMALL_PYTHON_STEPS:
            assert "HashAggregate" in text.split("InPandas")[-1], name
            continue
        assert "EvalPython" not in text and "PythonUDF" not in text, name
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, name


def test_delay_report_scans_its_input_once(spark, sf001):
    text = plan(jobs.delay_report(spark, sf001))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\][^\n]*ectrl_flights", text)) == 1
    assert "Expand" in text


@pytest.mark.parametrize("name", ["route_direction_balance", "route_recovery_month", "expected_traffic_without_lockdown",
                                  "busiest_airborne_minute", "traffic_change_points"])
def test_reports_scan_the_flights_once(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\][^\n]*opensky_flights", text)) <= 1


def test_lookups_are_broadcast_only_while_small(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    assert plan(jobs.clean_opensky_flights(spark, sf001)).count("BroadcastHashJoin") == 3
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "100")
        assert "BroadcastHashJoin" not in plan(jobs.clean_opensky_flights(spark, sf001))
    finally:
        spark.conf.set(limit, before)
