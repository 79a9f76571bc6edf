"""Report suites: the study's outputs written as CSV folders.

Cleaned flights are written once (which also cuts the lineage back to the raw
feeds, so a lost executor recomputes from that table, not from the raw
files), then every report is an aggregation over the compact cleaned table.
Each suite returns a manifest DataFrame: ``report``, ``path``, ``rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators import delays, totals, traffic
from contrail.plans import jobs
from contrail.schemas import CLEANED_FLIGHTS
from contrail.session import scratch_path, side_by_side, stored
from contrail.sinks.csv import compact_folders, write_csv, write_single_csv, write_split_by_name
from contrail.sources.csv import read_cleaned_delays, read_cleaned_flights

MANIFEST_SCHEMA = "report string, path string, rows bigint"

# Reports that are one folder each, with the operator that gives their rows.
WHOLE_REPORTS = {
    "flight_count": "route_flight_counts", "min_max_duration": "monthly_duration_range",
    "min_max_numflights": "daily_flight_count_range", "avg_duration": "lockdown_duration_comparison",
    "avg_flights_per_month": "lockdown_traffic_comparison",
}


def _write_all(reports: dict[str, DataFrame], out_dir: str, mode: str, single_file: bool = False) -> list[tuple]:
    """Write each report once; its rows are counted on the way."""

    def write(name: str) -> tuple:
        path, counted = f"{out_dir}/{name}", Observation()
        df = reports[name].observe(counted, F.count(F.lit(1)).alias("rows"))
        (write_single_csv if single_file else write_csv)(df, path, mode)
        return name, path, counted.get["rows"]

    return side_by_side(write, reports)


def _write_split(df: DataFrame, names: Column, expected: list[str], out_dir: str, mode: str) -> list[tuple]:
    """Write several reports held in one DataFrame (``names`` gives each row's report) in one job."""
    counted = Observation()
    tagged = df.withColumn("_report", names).observe(counted, *[F.count_if(F.col("_report") == n).alias(n) for n in expected])
    filled = write_split_by_name(tagged, out_dir, "_report", mode)
    # A report with no rows still gets its folder, with a header only.
    side_by_side(lambda name: write_csv(df.limit(0), f"{out_dir}/{name}", mode), set(expected) - set(filled))
    return [(name, f"{out_dir}/{name}", counted.get[name]) for name in expected]


def traffic_suite(cleaned: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The 18 traffic reports by output name: route counts, monthly counts per reported origin, monthly mean
    flight time per reported route, ranges and lockdown comparisons.

    The flights are read once, for daily totals in the shared checkpoint folder that all reports start from.
    """
    found = totals.traffic_reports(stored(totals.daily_route_totals(cleaned, cfg), "totals"), cfg)
    reports = {name: found[operator] for name, operator in WHOLE_REPORTS.items()}
    for origin in cfg.reported_origins:
        reports[f"flight_count_{origin}"] = found["monthly_flight_counts"].where(F.col("origin") == origin)
    for origin, destination in cfg.reported_routes:
        reports[f"avg_timedif_{origin}_{destination}"] = found["monthly_avg_duration"].where(
            (F.col("origin") == origin) & (F.col("destination") == destination))
    return reports


def delay_suite(cleaned_delays: DataFrame) -> dict[str, DataFrame]:
    """The eight delay reports by output name (``<report>covid`` / ``<report>nocovid``), from one scan."""
    combined = stored(delays.delay_report(cleaned_delays), "delays")
    reports = {}
    for name, _, _ in delays.DELAY_REPORTS:
        one = delays.split_delay_report(combined, name)
        reports[f"{name}covid"] = traffic.select_cohort(one, delays.COHORT, True)
        reports[f"{name}nocovid"] = traffic.select_cohort(one, delays.COHORT, False)
    return reports


def write_traffic_suite(cleaned: DataFrame, out_dir: str, cfg: StudyConfig = DEFAULT_CONFIG,
                        mode: str = "errorifexists") -> list[tuple]:
    """Write the reports of :func:`traffic_suite`; those per origin and per route are written in one job each."""
    found = totals.traffic_reports(stored(totals.daily_route_totals(cleaned, cfg), "totals"), cfg)
    origins = [f"flight_count_{o}" for o in cfg.reported_origins]
    routes = [f"avg_timedif_{o}_{d}" for o, d in cfg.reported_routes]
    manifest = _write_all({name: found[operator] for name, operator in WHOLE_REPORTS.items()}, out_dir, mode)
    manifest += _write_split(found["monthly_flight_counts"], F.concat(F.lit("flight_count_"), "origin"), origins, out_dir, mode)
    manifest += _write_split(found["monthly_avg_duration"], F.concat(F.lit("avg_timedif_"), "origin", F.lit("_"), "destination"),
                             routes, out_dir, mode)
    return manifest


def write_delay_suite(cleaned_delays: DataFrame, out_dir: str, mode: str = "errorifexists") -> list[tuple]:
    return _write_all(delay_suite(cleaned_delays), out_dir, mode, single_file=True)


def traffic_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean the observed flights, then write the whole traffic suite under ``out_dir``.

    Returns the manifest of written reports.
    """
    out = out_dir or scratch_path(spark, "traffic-report")
    jobs.cleaned_flights(jobs.tables(spark, data_dir), cfg).write.parquet(f"{out}/cleaned_flights")
    cleaned = spark.read.schema(CLEANED_FLIGHTS).parquet(f"{out}/cleaned_flights")
    manifest = write_traffic_suite(cleaned, f"{out}/stats", cfg)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def run_full_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole study: clean both feeds to CSV, write the traffic and delay suites, the
    duration series, and one compacted CSV file per report.

    Layout under ``out_dir``: ``cleaned/``, ``stats/<report>/``, ``series/duration_series/``,
    ``res_stats/<report>.csv``. Returns the manifest of everything written.
    """
    out = out_dir or scratch_path(spark, "study")
    t = jobs.tables(spark, data_dir)
    write_csv(jobs.cleaned_flights(t, cfg), f"{out}/cleaned/opensky_flights")
    write_csv(jobs.cleaned_delays(t, cfg), f"{out}/cleaned/eurocontrol_flights")
    cleaned = read_cleaned_flights(spark, f"{out}/cleaned/opensky_flights")
    cleaned_e = read_cleaned_delays(spark, f"{out}/cleaned/eurocontrol_flights")

    manifest = write_traffic_suite(cleaned, f"{out}/stats", cfg)
    manifest += write_delay_suite(cleaned_e, f"{out}/stats")
    series = traffic.monthly_duration_series(traffic.monthly_avg_duration(cleaned, cfg))
    manifest += _write_all({"duration_series": series}, f"{out}/series", "errorifexists", single_file=True)

    compact_folders(spark, {path: f"{out}/res_stats/{name}.csv" for name, path, _ in manifest})
    compacted = [(f"{name}.csv", f"{out}/res_stats/{name}.csv", rows) for name, _, rows in manifest]
    cleaned_rows = [("cleaned_opensky_flights", f"{out}/cleaned/opensky_flights", cleaned.count()),
                    ("cleaned_eurocontrol_flights", f"{out}/cleaned/eurocontrol_flights", cleaned_e.count())]
    return spark.createDataFrame(cleaned_rows + manifest + compacted, MANIFEST_SCHEMA)
