"""Reports written as CSV folders, each returned as read back from its folder.

Every job computes one result, writes it under ``out_dir`` (by default a new folder in the shared
checkpoint folder) and fails if its folder exists. The plain results, without writing, are in
:mod:`contrail.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG
from contrail.operators.delays import COHORT
from contrail.plans import jobs
from contrail.session import scratch_path, stored
from contrail.sinks.csv import CSV_OPTIONS, write_csv, write_single_csv, write_split_by_name
from contrail.sources.csv import read_cleaned_delays, read_cleaned_flights


def _read_back(df: DataFrame, *paths: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(list(paths))


def _folder(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as one CSV folder."""
    path = f"{out_dir or scratch_path(df.sparkSession, 'reports')}/{name}"
    write_csv(df, path)
    return _read_back(df, path)


def _folders(df: DataFrame, out_dir: str | None, name: Column, expected: list[str]) -> DataFrame:
    """Write ``df`` as the ``expected`` CSV folders, ``name`` giving each row's; one without rows has a header only."""
    out = out_dir or scratch_path(df.sparkSession, "reports")
    filled = write_split_by_name(df.withColumn("_report", name), out, "_report")
    for empty in set(expected) - set(filled):
        write_csv(df.limit(0), f"{out}/{empty}")
    return _read_back(df, *(f"{out}/{report}" for report in expected))


def _cohorts(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write one folder with a single file for the COVID cohort and one for the other.

    The report is computed once and kept in the shared checkpoint folder, from which both are written.
    """
    out = out_dir or scratch_path(df.sparkSession, "reports")
    df = stored(df, "delays")
    paths = {f"{out}/{name}covid": F.col(COHORT), f"{out}/{name}nocovid": ~F.col(COHORT)}
    for path, cohort in paths.items():
        write_single_csv(df.where(cohort), path)
    return _read_back(df, *paths)


def _cleaned(df: DataFrame, out_dir: str | None, name: str, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    path = f"{out_dir or scratch_path(df.sparkSession, 'cleaned')}/{name}"
    write_csv(df, path)
    return read(df.sparkSession, path)


def clean_opensky_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eligible observed flights, written as ``opensky_flights``."""
    return _cleaned(jobs.clean_opensky_flights(spark, data_dir), out_dir, "opensky_flights", read_cleaned_flights)


def clean_eurocontrol_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eligible filed and flown flights, written as ``eurocontrol_flights``."""
    return _cleaned(jobs.clean_eurocontrol_flights(spark, data_dir), out_dir, "eurocontrol_flights", read_cleaned_delays)


def monthly_flight_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly flights of the reported origins, written as ``flight_count_<origin>``."""
    names = [f"flight_count_{origin}" for origin in DEFAULT_CONFIG.reported_origins]
    return _folders(jobs.monthly_flight_counts(spark, data_dir), out_dir, F.concat(F.lit("flight_count_"), "origin"), names)


def monthly_avg_duration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly mean flight time of the reported routes, written as ``avg_timedif_<origin>_<destination>``."""
    names = [f"avg_timedif_{origin}_{destination}" for origin, destination in DEFAULT_CONFIG.reported_routes]
    name = F.concat(F.lit("avg_timedif_"), "origin", F.lit("_"), "destination")
    return _folders(jobs.monthly_avg_duration(spark, data_dir), out_dir, name, names)


def monthly_departures_all_origins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly flights of all origins, written as ``monthly_departures``."""
    return _folder(jobs.monthly_departures_all_origins(spark, data_dir), out_dir, "monthly_departures")


def route_flight_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flights per route, written as ``flight_count``."""
    return _folder(jobs.route_flight_counts(spark, data_dir), out_dir, "flight_count")


def monthly_duration_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shortest and longest flight time per route and month, written as ``min_max_duration``."""
    return _folder(jobs.monthly_duration_range(spark, data_dir), out_dir, "min_max_duration")


def daily_flight_count_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quietest and busiest day per route and month, written as ``min_max_numflights``."""
    return _folder(jobs.daily_flight_count_range(spark, data_dir), out_dir, "min_max_numflights")


def lockdown_duration_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean flight time inside and outside lockdowns, written as ``avg_duration``."""
    return _folder(jobs.lockdown_duration_comparison(spark, data_dir), out_dir, "avg_duration")


def lockdown_traffic_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly flights inside and outside lockdowns, written as ``avg_flights_per_month``."""
    return _folder(jobs.lockdown_traffic_comparison(spark, data_dir), out_dir, "avg_flights_per_month")


def delays_by_departure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly mean delays, written as ``departurecovid`` and ``departurenocovid``."""
    return _cohorts(jobs.delays_by_departure(spark, data_dir), out_dir, "departure")


def delays_by_destination(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly mean delays, written as ``destinationcovid`` and ``destinationnocovid``."""
    return _cohorts(jobs.delays_by_destination(spark, data_dir), out_dir, "destination")


def delays_by_route(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly mean delays, written as ``routescovid`` and ``routesnocovid``."""
    return _cohorts(jobs.delays_by_route(spark, data_dir), out_dir, "routes")


def delays_by_aircraft(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly mean delays, written as ``aircraftcovid`` and ``aircraftnocovid``."""
    return _cohorts(jobs.delays_by_aircraft(spark, data_dir), out_dir, "aircraft")


def unify_flight_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every flight of both fleet feeds once, written as the Parquet table ``flights``."""
    flights = jobs.unify_flight_feeds(spark, data_dir)
    path = f"{out_dir or scratch_path(spark, 'unified')}/flights"
    flights.write.parquet(path)
    return spark.read.schema(flights.schema).parquet(path)
