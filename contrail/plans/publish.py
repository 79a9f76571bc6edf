"""Tables for readers outside the study: one flight table from mixed deliveries, a dashboard's tables, corrected delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import seconds_between
from contrail.operators import cleaning, corrections, sketches
from contrail.operators.periods import lockdown_flag, tag_periods, utc_date
from contrail.operators.series import with_days
from contrail.plans import jobs
from contrail.session import scratch_path, use_utc
from contrail.sinks.partitioned import replace_file_partitions
from contrail.sources import csv as readers

FACT_KEYS = ["origin", "destination", "typecode", "day", "during_covid", "during_lockdown"]


def common_flights(opensky: DataFrame, eurocontrol: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible flights of both raw feeds in one layout; ``feed`` tells where each row is from."""
    seen = cleaning.opensky_with_times(opensky, prefixes, aircraft, cfg)
    filed = cleaning.eurocontrol_with_delays(eurocontrol, prefixes, aircraft, cfg)
    rows = {"opensky": seen.withColumn("departure", F.col("firstseen")).withColumn("duration", F.col("time_difference")),
            "eurocontrol": filed.withColumn("departure", F.col("actual_departure")).withColumn(
                "duration", seconds_between("actual_off_block", "actual_arrival"))}
    one, other = (df.select(F.lit(feed).alias("feed"), "origin", "destination", "typecode", "departure", "duration", "filename",
                            "is_during_covid") for feed, df in rows.items())
    return one.unionByName(other)


def clean_deliveries(spark: SparkSession, opensky_paths: str | list[str], eurocontrol_paths: str | list[str],
                     prefixes: DataFrame, aircraft: DataFrame, out_path: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean delivered CSV files of both feeds into one Parquet table at ``out_path``; returns it.

    The files may order their columns differently and hold further ones. A file without a column that the
    cleaning needs is an error, and nothing is written then.
    """
    use_utc(spark)
    flights = common_flights(readers.read_opensky_raw_csv(spark, opensky_paths),
                             readers.read_eurocontrol_raw_csv(spark, eurocontrol_paths), prefixes, aircraft, cfg)
    flights.write.parquet(out_path)
    return spark.read.schema(flights.schema).parquet(out_path)


def daily_flight_facts(flights: DataFrame, periods_raw: DataFrame) -> DataFrame:
    """Flights and flight time per route, type and UTC day, inside and outside the COVID window and lockdowns.

    ``flights`` are eligible observed flights, each once. Flights without a time are in the NULL day.
    """
    named = periods_raw.withColumn("lockdown_name", F.lit("lockdown"))
    flagged = tag_periods(flights, named, overlap="latest").withColumns({
        "day": utc_date("firstseen"), "during_covid": F.col("is_during_covid"), "during_lockdown": lockdown_flag()})
    return flagged.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("flights"), F.count("time_difference").alias("timed_flights"),
        F.sum("time_difference").alias("total_duration"))


def calendar_days(facts: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every day of the study and every other day with flights, with its calendar fields."""
    study = facts.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(cfg.baseline_start).cast("date"), F.lit(cfg.study_end).cast("date"))).alias("day"))
    days = study.union(facts.select("day").where("day IS NOT NULL")).distinct()
    return days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), (F.weekday("day") + 1).alias("weekday"))


def airports(facts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every airport with flights and its country, by the first two letters of its code."""
    codes = facts.select(F.col("origin").alias("airport")).union(facts.select("destination")).distinct()
    countries = prefixes.groupBy(F.col("ICAO").alias("prefix")).agg(F.min("Country").alias("country"))
    return (codes.join(countries, F.substring("airport", 1, 2) == F.col("prefix"), "left").select("airport", "country"))


def aircraft_models(aircraft: DataFrame) -> DataFrame:
    """Every aircraft type once, with the model of its largest version."""
    largest = F.max(F.struct(F.col("Passengers").alias("seats"), F.col("Model").alias("model"))).alias("type")
    return aircraft.groupBy(F.col("Code").alias("typecode")).agg(largest).select("typecode", "type.model", "type.seats")


def build_dashboard_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the Parquet tables ``facts``, ``calendar``, ``airports`` and ``aircraft``; returns the facts.

    Each fact finds exactly one row in the other three, so a dashboard can join them freely.
    """
    out = out_dir or scratch_path(spark, "dashboard")
    t = jobs.tables(spark, data_dir)
    flights = cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg)
    computed = daily_flight_facts(flights, t.lockdown_periods)
    computed.write.parquet(f"{out}/facts")
    facts = spark.read.schema(computed.schema).parquet(f"{out}/facts")
    calendar_days(facts, cfg).write.parquet(f"{out}/calendar")
    airports(facts, t.region_prefixes).write.parquet(f"{out}/airports")
    aircraft_models(t.aircraft_types).write.parquet(f"{out}/aircraft")
    return facts


def republish_corrected_delays(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish monthly delays from the original records, then again with the resubmitted ones.

    ``delays`` under ``out_dir`` holds the report, split by month; only months with replaced flights are
    written again. ``log`` keeps the old and new figures of every month and origin, and is returned.
    """
    out = out_dir or scratch_path(spark, "republished")
    t = jobs.tables(spark, data_dir)
    compared = corrections.compare_editions(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg)
    compared.write.parquet(f"{out}/log")
    log = spark.read.schema(compared.schema).parquet(f"{out}/log")
    replace_file_partitions(corrections.edition(log, "before"), f"{out}/delays", "published_month")
    months = corrections.edition(log, "after", with_empty=True)
    changed = log.where("replaced_flights > 0").select(corrections.published_month()).distinct()
    again = months.join(changed, "published_month", "left_semi")
    replace_file_partitions(again.where("flights > 0"), f"{out}/delays", "published_month")
    # Months that lost all their flights leave no row to write; there are few, if any.
    gone = again.groupBy("published_month").agg(F.max("flights").alias("flights")).where("flights = 0")
    for row in gone.toLocalIterator():
        replace_file_partitions(again.limit(0), f"{out}/delays", "published_month", row.published_month)
    return log


def delay_quantiles_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store daily delay summaries as ``summaries`` under ``out_dir`` and answer all named periods from them."""
    path = f"{out_dir or scratch_path(spark, 'delay-summaries')}/summaries"
    t = jobs.tables(spark, data_dir)
    summaries = sketches.daily_delay_summaries(jobs.cleaned_delays(t, cfg))
    summaries.write.parquet(path)
    covid = spark.createDataFrame([("COVID period", cfg.covid_start, cfg.covid_end)], "lockdown_name string, first string, last string")
    days = F.explode(F.sequence(F.col("first").cast("date"), F.col("last").cast("date"))).alias("day")
    periods = with_days(t.lockdown_periods).unionByName(covid.select("lockdown_name", days))
    return sketches.delay_quantiles(spark.read.schema(summaries.schema).parquet(path), periods.withColumnRenamed("lockdown_name", "period"))
