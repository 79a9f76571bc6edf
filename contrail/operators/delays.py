"""Delay reports over cleaned filed/flown flights.

Input ``E`` is the output of :func:`contrail.operators.cleaning.clean_eurocontrol_flights`
(or :func:`~contrail.operators.cleaning.eurocontrol_with_delays` where a report
needs a raw attribute such as the operator). ``year`` is the UTC year of the
actual departure; NULL gives NULL. Delays are in seconds and negative when
early. Every mean skips NULLs on its own, so the mean total delay need not
equal the sum of the mean delays.

The four yearly reports of the study (by departure airport, destination
airport, route and aircraft type) are also produced together by
:func:`delay_report`, which aggregates them in one scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators.periods import tag_periods, utc_date

COHORT = "is_during_covid"


def with_year(e: DataFrame, ts: str = "actual_departure") -> DataFrame:
    return e.withColumn("year", F.year(utc_date(ts)))


def total_delay() -> Column:
    """Departure plus arrival delay; NULL if either is NULL."""
    return F.col("delay_departure") + F.col("delay_arrival")


def source_actual_duration() -> Column:
    """Filed duration plus both delays, as the study defines its 'actual duration'.

    This is not the elapsed time; see :func:`elapsed_duration`.
    """
    return F.col("filed_time_difference") + F.col("delay_departure") + F.col("delay_arrival")


def elapsed_duration() -> Column:
    """Actual arrival minus actual off-block: filed duration + arrival delay - departure delay."""
    return F.col("filed_time_difference") + F.col("delay_arrival") - F.col("delay_departure")


def _delay_means() -> list[Column]:
    return [F.avg("delay_departure").alias("avg_delay_departure"),
            F.avg("delay_arrival").alias("avg_delay_destination"),
            F.avg(total_delay()).alias("avg_total_delay")]


def _duration_means() -> list[Column]:
    return [F.avg("filed_time_difference").alias("avg_filed_duration"),
            F.avg(source_actual_duration()).alias("avg_actual_duration")]


def delays_by_departure(e: DataFrame) -> DataFrame:
    return with_year(e).groupBy("origin", "year", COHORT).agg(*_delay_means())


def delays_by_destination(e: DataFrame) -> DataFrame:
    return with_year(e).groupBy("destination", "year", COHORT).agg(*_delay_means())


def delays_by_route(e: DataFrame) -> DataFrame:
    return with_year(e).groupBy("origin", "destination", "year", COHORT).agg(*_delay_means(), *_duration_means())


def delays_by_aircraft(e: DataFrame) -> DataFrame:
    return with_year(e).groupBy("typecode", "year", COHORT).agg(*_delay_means(), *_duration_means())


# The study's four yearly delay reports: name, grouping keys, whether durations are reported.
DELAY_REPORTS = (
    ("departure", ("origin",), False),
    ("destination", ("destination",), False),
    ("routes", ("origin", "destination"), True),
    ("aircraft", ("typecode",), True),
)


def delay_report(e: DataFrame) -> DataFrame:
    """All four yearly delay reports in one aggregation over one scan.

    Grouping sets compute the four groupings together; ``report`` names the
    grouping (from ``grouping_id()``, never from which keys are NULL, since
    NULL is also a real key value). Rows hold every key column (NULL where
    the report does not use it) and all five means.
    """
    keys = ["origin", "destination", "typecode", "year", COHORT]
    sets = [[*k, "year", COHORT] for _, k, _ in DELAY_REPORTS]
    agg = (with_year(e)
           .groupingSets(sets, *keys)
           .agg(*_delay_means(), *_duration_means(), F.grouping_id().alias("_gid")))
    # grouping_id bit i (most significant first) is 1 when keys[i] is not grouped.
    case = None
    for name, k, _ in DELAY_REPORTS:
        grouped = {*k, "year", COHORT}
        gid = sum(1 << (len(keys) - 1 - i) for i, col in enumerate(keys) if col not in grouped)
        case = (F.when(F.col("_gid") == gid, F.lit(name)) if case is None
                else case.when(F.col("_gid") == gid, F.lit(name)))
    return agg.withColumn("report", case).drop("_gid")


def split_delay_report(report: DataFrame, name: str) -> DataFrame:
    """One report of :func:`delay_report`, with that report's own columns."""
    for n, k, durations in DELAY_REPORTS:
        if n == name:
            cols = [*k, "year", COHORT, "avg_delay_departure", "avg_delay_destination", "avg_total_delay"]
            if durations:
                cols += ["avg_filed_duration", "avg_actual_duration"]
            return report.where(F.col("report") == name).select(*cols)
    raise ValueError(f"unknown delay report {name!r}")


def elapsed_duration_by_route(e: DataFrame) -> DataFrame:
    """Flights, mean true gate-to-gate time and mean filed duration per route, year and cohort."""
    return (with_year(e).groupBy("origin", "destination", "year", COHORT)
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(elapsed_duration()).alias("avg_elapsed_duration"),
                 F.avg("filed_time_difference").alias("avg_filed_duration")))


def _delays_by_attribute(rows: DataFrame, attribute: str, name: str) -> DataFrame:
    return (with_year(rows).groupBy(F.col(attribute).alias(name), "year", COHORT)
            .agg(F.count(F.lit(1)).alias("flights"), *_delay_means()))


def delays_by_market_segment(rows: DataFrame) -> DataFrame:
    """Flights and mean delays per market segment, year and cohort (rows of ``eurocontrol_with_delays``)."""
    return _delays_by_attribute(rows, "statfor_market_segment", "segment")


def delays_by_operator(rows: DataFrame) -> DataFrame:
    """Flights and mean delays per aircraft operator, year and cohort (rows of ``eurocontrol_with_delays``)."""
    return _delays_by_attribute(rows, "ac_operator", "operator")


def delay_change_vs_2019(e: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean delays per route and year after the baseline, and their change against the baseline year."""
    per_year = (with_year(e).groupBy("origin", "destination", "year")
                .agg(F.count(F.lit(1)).alias("_n"), F.avg("delay_departure").alias("avg_delay_departure"),
                     F.avg("delay_arrival").alias("avg_delay_arrival")))
    w = Window.partitionBy("origin", "destination")
    is_base = F.col("year") == cfg.baseline_year
    return (per_year
            .withColumns({"_has_base": F.max(is_base).over(w),
                          "_base_dep": F.max(F.when(is_base, F.col("avg_delay_departure"))).over(w),
                          "_base_arr": F.max(F.when(is_base, F.col("avg_delay_arrival"))).over(w)})
            .where((F.col("year") > cfg.baseline_year) & F.col("_has_base"))
            .select("origin", "destination", "year", "avg_delay_departure", "avg_delay_arrival",
                    (F.col("avg_delay_departure") - F.col("_base_dep")).alias("change_departure"),
                    (F.col("avg_delay_arrival") - F.col("_base_arr")).alias("change_arrival")))


def monthly_delays_by_origin(e: DataFrame) -> DataFrame:
    """Flights and mean delays per departure airport and month of actual departure."""
    day = utc_date("actual_departure")
    return (e.where(F.col("actual_departure").isNotNull())
             .groupBy("origin", F.year(day).alias("year"), F.month(day).alias("month"))
             .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay_departure").alias("avg_delay_departure"),
                  F.avg("delay_arrival").alias("avg_delay_arrival")))


def delay_quantiles_by_route_year(e: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of both delays per route, year and cohort."""
    qd = F.percentile_approx("delay_departure", [0.5, 0.9], accuracy)
    qa = F.percentile_approx("delay_arrival", [0.5, 0.9], accuracy)
    return (with_year(e).groupBy("origin", "destination", "year", COHORT)
            .agg(qd.alias("_d"), qa.alias("_a"))
            .select("origin", "destination", "year", COHORT,
                    F.col("_d")[0].alias("p50_delay_departure"), F.col("_d")[1].alias("p90_delay_departure"),
                    F.col("_a")[0].alias("p50_delay_arrival"), F.col("_a")[1].alias("p90_delay_arrival")))


def observed_vs_filed_duration(c: DataFrame, e: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per route and month flown in both feeds: observed airborne time against filed and elapsed time.

    Each feed is aggregated to route-months first; only the two small
    aggregates are joined.
    """
    obs_day = utc_date("firstseen")
    observed = (c.where(F.col("time_difference") < cfg.max_duration_seconds)
                 .groupBy("origin", "destination", F.year(obs_day).alias("year"), F.month(obs_day).alias("month"))
                 .agg(F.count(F.lit(1)).alias("observed_flights"),
                      F.avg("time_difference").alias("avg_observed_duration")))
    dep_day = utc_date("actual_departure")
    filed = (e.groupBy("origin", "destination", F.year(dep_day).alias("year"), F.month(dep_day).alias("month"))
              .agg(F.count(F.lit(1)).alias("filed_flights"), F.avg("filed_time_difference").alias("avg_filed_duration"),
                   F.avg(elapsed_duration()).alias("avg_elapsed_duration")))
    keys = ["origin", "destination", "year", "month"]
    return observed.join(filed, keys, "inner").select(
        *keys, "observed_flights", "avg_observed_duration", "filed_flights", "avg_filed_duration",
        "avg_elapsed_duration")


def lockdown_delay_comparison(e: DataFrame, periods_raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per route flown both inside and outside lockdowns: flights and mean delays in each.

    A flight is inside when its actual departure falls in at least one period
    (00:00 UTC bounds, as in the cleaning); a flight in two overlapping periods
    counts once. Flights without an actual departure are outside.
    """
    tagged = tag_periods(e, periods_raw, "actual_departure", "_period", overlap="latest")
    inside = F.col("_period") != ""

    def mean(col: str, cond: Column) -> Column:
        return F.avg(F.when(cond, F.col(col)))

    return (tagged.groupBy("origin", "destination")
            .agg(F.count_if(inside).alias("flights_lockdown"), F.count_if(~inside).alias("flights_other"),
                 mean("delay_departure", inside).alias("avg_delay_departure_lockdown"),
                 mean("delay_departure", ~inside).alias("avg_delay_departure_other"),
                 mean("delay_arrival", inside).alias("avg_delay_arrival_lockdown"),
                 mean("delay_arrival", ~inside).alias("avg_delay_arrival_other"))
            .where((F.col("flights_lockdown") > 0) & (F.col("flights_other") > 0)))


def operator_route_share(rows: DataFrame) -> DataFrame:
    """Each operator's flights and share of its route's eligible flights per year and cohort.

    ``rows`` are rows of ``eurocontrol_with_delays``; flights without an actual
    departure (no year) are left out. The share window runs over the per-operator
    aggregate, one small partition per route and year.
    """
    per_operator = (with_year(rows).where(F.col("year").isNotNull())
                    .groupBy("origin", "destination", "year", COHORT, F.col("ac_operator").alias("operator"))
                    .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("origin", "destination", "year", COHORT)
    return (per_operator.withColumn("route_flights", F.sum("flights").over(w))
            .withColumn("share", F.col("flights") / F.col("route_flights")))


# Departure delay bands in seconds: early, within 15 minutes, 15 to 60 minutes, over an hour.
DELAY_BANDS = (("early", None, 0), ("within_15", 0, 900), ("from_15_to_60", 900, 3600), ("over_60", 3600, None))


def delay_distribution_by_lockdown(e: DataFrame, periods_raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Departure delays per route in bands, inside versus outside lockdown periods.

    Cohorts as in :func:`lockdown_delay_comparison` (a flight counts once);
    ``unknown`` counts flights without a departure delay.
    """
    tagged = tag_periods(e, periods_raw, "actual_departure", "_period", overlap="latest")
    d = F.col("delay_departure")
    bands = []
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d < hi)
        bands.append(F.count_if(d.isNotNull() & cond).alias(name))
    return (tagged.groupBy("origin", "destination", (F.col("_period") != "").alias("in_lockdown"))
            .agg(F.count(F.lit(1)).alias("flights"), *bands, F.count_if(d.isNull()).alias("unknown")))


def unflown_filings_by_route_month(rows: DataFrame) -> DataFrame:
    """Filed flights per route and month of filed off-block time, and those with no actual time at all.

    ``rows`` are rows of ``eurocontrol_with_delays``; a filing delivered with
    neither an actual off-block nor an actual arrival time is a proxy for a
    cancellation. Rows without a readable filed off-block time are left out.
    """
    day = utc_date("filed_off_block")
    unflown = F.col("actual_off_block_time").isNull() & F.col("actual_arrival_time").isNull()
    return (rows.where(F.col("filed_off_block").isNotNull())
            .groupBy("origin", "destination", F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(F.count(F.lit(1)).alias("filed"), F.count_if(unflown).alias("unflown"))
            .withColumn("unflown_share", F.col("unflown") / F.col("filed")))


def segment_traffic_vs_2019(rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly eligible flights per market segment after the baseline year, against the same month of it.

    ``rows`` are rows of ``eurocontrol_with_delays``, dated by actual departure
    (rows without one are left out); a NULL segment is its own group. The
    baseline lookup is a window over the per-segment monthly aggregate.
    """
    day = utc_date("actual_departure")
    monthly = (rows.where(F.col("actual_departure").isNotNull())
               .groupBy(F.col("statfor_market_segment").alias("segment"), F.year(day).alias("year"),
                        F.month(day).alias("month"))
               .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("segment", "month")
    base = F.coalesce(F.max(F.when(F.col("year") == cfg.baseline_year, F.col("flights"))).over(w), F.lit(0))
    return (monthly.withColumn("flights_2019", base.cast("long"))
            .where(F.col("year") > cfg.baseline_year)
            .withColumn("ratio", F.when(F.col("flights_2019") != 0, F.col("flights") / F.col("flights_2019"))))
