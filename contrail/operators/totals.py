"""The traffic suite from one pass over the cleaned flights.

The flights are summed once per route, UTC day and lockdown flag. Every report of the suite follows from
these totals, which grow with routes and days, not with flights. The results equal those of
:mod:`contrail.operators.traffic`, which work on the flights themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators.periods import lockdown_flag, utc_date
from contrail.operators.traffic import ROUTE, YM


def daily_route_totals(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights, and sums and bounds of their flight times, per route, ``day`` and ``in_lockdown``.

    ``capped`` columns leave out flight times at or over the cap. Flights without a time are in the NULL day.
    """
    duration = F.col("time_difference")
    capped = F.when(duration < cfg.max_duration_seconds, duration)
    return c.groupBy(*ROUTE, utc_date("firstseen").alias("day"), lockdown_flag().alias("in_lockdown")).agg(
        F.count(F.lit(1)).alias("flights"), F.count(duration).alias("timed"), F.sum(duration).alias("duration"),
        F.count(capped).alias("capped"), F.sum(capped).alias("capped_duration"),
        F.min(duration).alias("shortest"), F.max(duration).alias("longest"))


def traffic_reports(totals: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The suite's reports by the name of the operator that gives the same rows from flights."""
    dated = totals.withColumns({"year": F.year("day"), "month": F.month("day")})
    by_month = dated.groupBy(*ROUTE, *YM)
    reported = dated.where(F.col("origin").isin(*cfg.reported_origins))
    hub = dated.where((F.col("origin") == cfg.hub) & F.col("destination").isin(*cfg.reported_destinations))
    days = dated.where(F.col("day").isNotNull()).groupBy(*ROUTE, *YM, "day").agg(F.sum("flights").alias("flights"))
    inside = F.col("in_lockdown")

    def mean_where(cohort: Column) -> Column:
        return F.try_divide(F.sum(F.when(cohort, F.col("duration"))), F.sum(F.when(cohort, F.col("timed"))))

    def flights_where(cohort: Column) -> Column:
        return F.sum(F.when(cohort, F.col("flights")))

    return {
        "route_flight_counts": totals.groupBy(*ROUTE).agg(F.sum("flights").alias("count")),
        "monthly_flight_counts": reported.groupBy(*ROUTE, *YM).agg(F.sum("flights").alias("count")),
        "monthly_avg_duration": hub.where("capped > 0").groupBy(*ROUTE, *YM).agg(
            (F.sum("capped_duration") / F.sum("capped")).alias("avg_time_difference")),
        "monthly_duration_range": by_month.agg(F.min("shortest").alias("min_duration"), F.max("longest").alias("max_duration")),
        "daily_flight_count_range": days.groupBy(*ROUTE, *YM).agg(
            F.min("flights").alias("min_numflights"), F.max("flights").alias("max_numflights")),
        "lockdown_duration_comparison": totals.groupBy(*ROUTE).agg(
            mean_where(inside).alias("avg_duration_lockdown"), mean_where(~inside).alias("avg_duration_non_lockdown"),
            flights_where(inside).alias("_in"), flights_where(~inside).alias("_out"))
        .where("_in > 0 AND _out > 0").drop("_in", "_out"),
        "lockdown_traffic_comparison": dated.where(F.col("day").isNotNull()).groupBy(*ROUTE, *YM).agg(
            flights_where(inside).cast("double").alias("avg_flights_per_month_lockdown"),
            flights_where(~inside).cast("double").alias("avg_flights_per_month_non_lockdown"))
        .where("avg_flights_per_month_lockdown IS NOT NULL AND avg_flights_per_month_non_lockdown IS NOT NULL"),
    }
