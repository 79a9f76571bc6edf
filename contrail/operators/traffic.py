"""Traffic and flight-time reports over cleaned observed flights.

Input ``C`` is the output of :func:`contrail.operators.cleaning.clean_opensky_flights`
(a flight inside two overlapping periods is there twice, as the study counts
it). ``year`` and ``month`` are the UTC calendar fields of ``firstseen``; a NULL
``firstseen`` gives NULL ones, which form their own group unless a report says
otherwise.

Every report is one grouped aggregation, which Spark runs as a map-side
partial aggregate followed by a shuffle of the (small) partial results, so a
hub airport holding a large share of the rows does not skew any task. Reports
that compare cohorts use conditional aggregation in one pass instead of joining
two aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import month_start, parse_opensky_time, utc_midnight
from contrail.operators.eligibility import keep_eligible, origin_in_country
from contrail.operators.periods import lockdown_flag, parse_periods, utc_date

ROUTE = ["origin", "destination"]
YM = ["year", "month"]


def with_year_month(c: DataFrame, ts: str = "firstseen") -> DataFrame:
    """Add ``year`` and ``month`` (int) of ``ts`` in UTC."""
    day = utc_date(ts)
    return c.withColumns({"year": F.year(day), "month": F.month(day)})


def _count_per(c: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return c.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def route_flight_counts(c: DataFrame) -> DataFrame:
    """Rows per route over the whole span: origin, destination, count."""
    return _count_per(c, ROUTE)


def monthly_route_counts(c: DataFrame, name: str = "count") -> DataFrame:
    """Rows per route, year and month; months without flights are absent."""
    return _count_per(with_year_month(c), ROUTE + YM, name)


def select_routes(c: DataFrame, origins: list[str] | tuple[str, ...],
                  destinations: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Rows leaving one of ``origins`` (and, if given, landing at one of ``destinations``)."""
    cond = F.col("origin").isin(list(origins))
    if destinations is not None:
        cond = cond & F.col("destination").isin(list(destinations))
    return c.where(cond)


def select_cohort(c: DataFrame, flag: str | Column, value: bool) -> DataFrame:
    """Rows whose cohort flag (COVID or lockdown) has ``value``; NULL flags match neither."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return c.where(col == F.lit(value))


def monthly_flight_counts(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per route and month for the reported origins."""
    return monthly_route_counts(select_routes(c, cfg.reported_origins))


def monthly_departures_all_origins(c: DataFrame) -> DataFrame:
    """Rows per route and month for every origin, as ``flights``."""
    return monthly_route_counts(c, "flights")


def _reported_routes(c: DataFrame, cfg: StudyConfig) -> DataFrame:
    return select_routes(c, [cfg.hub], cfg.reported_destinations)


def under_cap(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose ``time_difference`` is below the cap; NULL dropped, zero and negative kept."""
    return c.where(F.col("time_difference") < cfg.max_duration_seconds)


def monthly_avg_duration(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean flight time below the cap per reported hub route and month."""
    rows = with_year_month(under_cap(_reported_routes(c, cfg), cfg))
    return rows.groupBy(*ROUTE, *YM).agg(F.avg("time_difference").alias("avg_time_difference"))


def monthly_duration_range(c: DataFrame) -> DataFrame:
    """Least and greatest flight time per route and month, without a cap."""
    return (with_year_month(c).groupBy(*ROUTE, *YM)
            .agg(F.min("time_difference").alias("min_duration"), F.max("time_difference").alias("max_duration")))


def daily_flight_count_range(c: DataFrame) -> DataFrame:
    """Quietest and busiest day per route and month, over days with at least one flight."""
    days = (c.where(F.col("firstseen").isNotNull())
             .withColumn("_day", utc_date("firstseen"))
             .groupBy(*ROUTE, "_day").agg(F.count(F.lit(1)).alias("_n")))
    return (days.withColumns({"year": F.year("_day"), "month": F.month("_day")})
                .groupBy(*ROUTE, *YM)
                .agg(F.min("_n").alias("min_numflights"), F.max("_n").alias("max_numflights")))


def flag_lockdown_flights(c: DataFrame, name: str = "lockdown_name") -> DataFrame:
    """Cleaned rows plus ``lockdown_period``: True when the row carries a period name."""
    return c.withColumn("lockdown_period", lockdown_flag(name))


def lockdown_duration_comparison(c: DataFrame) -> DataFrame:
    """Mean flight time inside versus outside lockdowns, for routes with rows in both cohorts."""
    inside = lockdown_flag()
    return (c.groupBy(*ROUTE)
             .agg(F.count_if(inside).alias("_n_in"), F.count_if(~inside).alias("_n_out"),
                  F.avg(F.when(inside, F.col("time_difference"))).alias("avg_duration_lockdown"),
                  F.avg(F.when(~inside, F.col("time_difference"))).alias("avg_duration_non_lockdown"))
             .where((F.col("_n_in") > 0) & (F.col("_n_out") > 0))
             .drop("_n_in", "_n_out"))


def _cohort_month_counts(c: DataFrame) -> DataFrame:
    """Rows per route, month and lockdown cohort; rows without a month left out."""
    return (with_year_month(c).where(F.col("month").isNotNull())
            .groupBy(*ROUTE, *YM, lockdown_flag().alias("_inside"))
            .agg(F.count(F.lit(1)).alias("_n")))


def lockdown_traffic_comparison(c: DataFrame) -> DataFrame:
    """Flights inside versus outside lockdowns per route and month, for months holding both."""
    n = _cohort_month_counts(c)
    return (n.groupBy(*ROUTE, *YM)
             .agg(F.max(F.when(F.col("_inside"), F.col("_n"))).cast("double").alias("avg_flights_per_month_lockdown"),
                  F.max(F.when(~F.col("_inside"), F.col("_n"))).cast("double").alias("avg_flights_per_month_non_lockdown"))
             .where(F.col("avg_flights_per_month_lockdown").isNotNull()
                    & F.col("avg_flights_per_month_non_lockdown").isNotNull()))


def lockdown_traffic_by_route(c: DataFrame) -> DataFrame:
    """Mean monthly flights per route inside versus outside lockdowns, over each cohort's months."""
    n = _cohort_month_counts(c)
    return (n.groupBy(*ROUTE)
             .agg(F.avg(F.when(F.col("_inside"), F.col("_n"))).alias("avg_flights_per_month_lockdown"),
                  F.avg(F.when(~F.col("_inside"), F.col("_n"))).alias("avg_flights_per_month_non_lockdown"))
             .where(F.col("avg_flights_per_month_lockdown").isNotNull()
                    & F.col("avg_flights_per_month_non_lockdown").isNotNull()))


def busiest_quietest_month(c: DataFrame) -> DataFrame:
    """Per route, the quietest and busiest month by flights; the earliest month wins ties.

    Each month is encoded as one long (count, then month) so plain min/max hash
    aggregates pick both the extreme count and its earliest month.
    """
    scale = 1_000_000
    months = (with_year_month(c).where(F.col("month").isNotNull())
              .groupBy(*ROUTE, *YM).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_ym", (F.col("year") * 100 + F.col("month")).cast("long")))
    per_route = months.groupBy(*ROUTE).agg(
        F.min(F.col("_n") * scale + F.col("_ym")).alias("_lo"),
        F.max(F.col("_n") * scale + (scale - 1 - F.col("_ym"))).alias("_hi"))

    def label(ym: Column) -> Column:
        return F.format_string("%04d-%02d", (ym / 100).cast("int"), (ym % 100).cast("int"))

    lo_ym = F.col("_lo") % scale
    hi_ym = scale - 1 - F.col("_hi") % scale
    return per_route.select(
        *ROUTE,
        (F.col("_lo") / scale).cast("long").alias("min_flights"), label(lo_ym).alias("min_month"),
        (F.col("_hi") / scale).cast("long").alias("max_flights"), label(hi_ym).alias("max_month"))


def daily_flight_counts(c: DataFrame) -> DataFrame:
    """Flights and distinct destinations per origin and UTC day."""
    return (c.where(F.col("firstseen").isNotNull())
             .groupBy("origin", utc_date("firstseen").alias("day"))
             .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("destination").alias("destinations")))


def covid_cohort_traffic_by_origin(c: DataFrame) -> DataFrame:
    """Flights and distinct destinations per origin, year and COVID cohort."""
    return (with_year_month(c).groupBy("origin", "year", "is_during_covid")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("destination").alias("destinations")))


def top_destinations_per_origin_year(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest destinations of each origin and year (rank <= n, ties kept)."""
    counts = (with_year_month(c).where(F.col("year").isNotNull())
              .groupBy("origin", "year", "destination").agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("origin", "year").orderBy(F.col("flights").desc())
    return (counts.withColumn("rank", F.rank().over(w))
                  .where(F.col("rank") <= cfg.top_destinations)
                  .select("origin", "year", "destination", "flights", "rank"))


def monthly_traffic_vs_2019(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly flights per route from the year after the baseline on, against the baseline month."""
    n = monthly_route_counts(c, "flights").where(F.col("month").isNotNull())
    w = Window.partitionBy(*ROUTE, "month")
    base = F.coalesce(F.max(F.when(F.col("year") == cfg.baseline_year, F.col("flights"))).over(w), F.lit(0))
    return (n.withColumn("flights_2019", base)
             .where(F.col("year") > cfg.baseline_year)
             .withColumn("ratio", F.when(F.col("flights_2019") != 0, F.col("flights") / F.col("flights_2019")))
             .select(*ROUTE, *YM, "flights", "flights_2019", "ratio"))


def route_recovery_month(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, share: float = 0.9) -> DataFrame:
    """Per route, the first month after the COVID window whose flights reach ``share`` of the same
    month of the baseline year (months with baseline flights only); routes that never do are absent."""
    after = F.add_months(F.trunc(F.lit(cfg.covid_end).cast("date"), "month"), 1)
    months = (monthly_traffic_vs_2019(c, cfg)
              .where((F.col("flights_2019") > 0) & (F.col("flights") >= F.col("flights_2019") * share)
                     & (month_start("year", "month") >= after)))
    label = F.format_string("%04d-%02d", "year", "month").alias("recovery_month")
    return (months.groupBy(*ROUTE).agg(F.min_by(F.struct(label, "flights", "flights_2019"), F.struct(*YM)).alias("_first"))
            .select(*ROUTE, "_first.*"))


def weekday_profile_by_lockdown(c_once: DataFrame) -> DataFrame:
    """Flights per route, ISO weekday (Monday = 1) and lockdown cohort, with their share of the
    route's flights in that cohort.

    ``c_once`` holds cleaned flights with one row per flight (the ``overlap='latest'``
    cleaning), so a flight in two overlapping periods counts once; rows without a
    time are left out. The share window runs over the per-weekday aggregate.
    """
    day = utc_date("firstseen")
    per_day = (c_once.where(F.col("firstseen").isNotNull())
               .groupBy(*ROUTE, lockdown_flag().alias("in_lockdown"),
                        ((F.dayofweek(day) + 5) % 7 + 1).alias("weekday"))
               .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy(*ROUTE, "in_lockdown")
    return per_day.withColumn("share", F.col("flights") / F.sum("flights").over(w))


def lockdown_period_summary(c: DataFrame, periods_raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per period: its days, flights, flights per day and mean flight time (no cap)."""
    per_name = (c.where(F.col("lockdown_name") != "")
                 .groupBy("lockdown_name")
                 .agg(F.count(F.lit(1)).alias("flights"), F.avg("time_difference").alias("avg_time_difference")))
    periods = parse_periods(periods_raw).withColumn(
        "days", F.greatest(F.lit(0), F.datediff("end_date", "start_date") + 1).cast("int"))
    # Both sides are small, but one is computed from the flights: its size is measured at run time
    # by adaptive execution (which broadcasts it then) instead of computing it twice to check it.
    joined = periods.join(per_name, "lockdown_name", "left")
    flights = F.coalesce(F.col("flights"), F.lit(0)).cast("long")
    return joined.select("lockdown_name", "start_date", "end_date", "days", flights.alias("flights"),
                         F.try_divide(flights, F.col("days")).alias("flights_per_day"), "avg_time_difference")


def route_traffic_drop_ranking(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Routes ranked by how far daily traffic fell during COVID against the time before it.

    The ranking window runs over one row per route (the aggregate), not over flights.
    """
    ts = F.col("firstseen")
    before = (ts >= utc_midnight(cfg.baseline_start)) & (ts < utc_midnight(cfg.covid_start))
    days_before = F.datediff(F.lit(cfg.covid_start).cast("date"), F.lit(cfg.baseline_start).cast("date"))
    days_covid = F.datediff(F.lit(cfg.covid_end).cast("date"), F.lit(cfg.covid_start).cast("date")) + 1
    per_route = (c.groupBy(*ROUTE)
                  .agg(F.count_if(F.coalesce(before, F.lit(False))).alias("flights_before"),
                       F.count_if(F.col("is_during_covid")).alias("flights_covid"))
                  .where(F.col("flights_before") > 0)
                  .withColumns({"rate_before": F.col("flights_before") / days_before,
                                "rate_covid": F.col("flights_covid") / days_covid}))
    ranked = per_route.withColumn("drop", 1 - F.col("rate_covid") / F.col("rate_before"))
    w = Window.orderBy(F.col("drop").desc(), F.col("origin").asc(), F.col("destination").asc())
    return ranked.withColumn("rank", F.row_number().over(w)).select(
        *ROUTE, "flights_before", "flights_covid", "rate_before", "rate_covid", "drop", "rank")


def hub_share_by_month(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of the month's cleaned departures leaving from the hub."""
    return (with_year_month(c).where(F.col("month").isNotNull())
            .groupBy(*YM)
            .agg(F.count_if(F.col("origin") == cfg.hub).alias("hub_flights"), F.count(F.lit(1)).alias("all_flights"))
            .withColumn("hub_share", F.col("hub_flights") / F.col("all_flights"))
            .select(*YM, "hub_flights", "all_flights", "hub_share"))


def seats_per_type(aircraft: DataFrame) -> DataFrame:
    """Seats of each type code: the greatest listed capacity (repeated rows count once)."""
    return aircraft.groupBy(F.col("Code").alias("typecode")).agg(F.max("Passengers").alias("_seats"))


def monthly_seat_capacity(c: DataFrame, aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights and offered seats per route and month.

    Flights are first counted per type, so the seat lookup joins the small
    aggregate rather than every flight.
    """
    per_type = (with_year_month(c).where(F.col("month").isNotNull())
                .groupBy(*ROUTE, *YM, "typecode").agg(F.count(F.lit(1)).alias("_n")))
    return (per_type.join(seats_per_type(aircraft), "typecode", "left")
                    .groupBy(*ROUTE, *YM)
                    .agg(F.sum("_n").alias("flights"), F.sum(F.col("_n") * F.col("_seats")).cast("long").alias("seats")))


def monthly_seat_capacity_vs_2019(c: DataFrame, aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Offered seats per route and month after the baseline year, against the same month of it."""
    seats = monthly_seat_capacity(c, aircraft, cfg)
    w = Window.partitionBy(*ROUTE, "month")
    base = F.coalesce(F.max(F.when(F.col("year") == cfg.baseline_year, F.col("seats"))).over(w), F.lit(0))
    return (seats.withColumn("seats_2019", base.cast("long"))
            .where(F.col("year") > cfg.baseline_year)
            .withColumn("ratio", F.when(F.col("seats_2019") != 0, F.col("seats") / F.col("seats_2019")))
            .select(*ROUTE, *YM, "seats", "seats_2019", "ratio"))


def distinct_aircraft_by_route_month(kept: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct airframes (``icao24``) per route and month, as ``aircraft_estimate``.

    ``kept`` holds eligible raw rows once each (no period duplication). By
    default the count is exact: Spark plans it as two aggregations, the first
    removing repeat flights of an airframe map-side, so only distinct
    (route, month, airframe) triples are shuffled and no route skews a task. At
    this grain that is cheaper than a sketch precise enough for a few percent on
    every row (HyperLogLog++ keeps 16K registers per group at ``rsd=0.01``).
    ``rsd`` switches to HyperLogLog++ for coarser grains with many more airframes.
    """
    estimate = F.count_distinct("icao24") if rsd is None else F.approx_count_distinct("icao24", rsd)
    return (with_year_month(kept).where(F.col("month").isNotNull())
            .groupBy(*ROUTE, *YM)
            .agg(estimate.cast("double").alias("aircraft_estimate")))


def airframe_utilisation_by_month(kept: DataFrame) -> DataFrame:
    """Flights, distinct airframes and flights per airframe per origin and month.

    ``kept`` holds eligible raw rows once each, so a flight inside two periods
    counts once; rows without a month are left out. Separates fewer aircraft
    from fewer rotations per aircraft.
    """
    return (with_year_month(kept).where(F.col("month").isNotNull())
            .groupBy("origin", *YM)
            .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("icao24").alias("airframes"))
            .withColumn("flights_per_airframe", F.col("flights") / F.col("airframes")))


def route_direction_balance(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights out of and back into each Dutch airport per partner airport and month.

    Outbound flights follow the eligibility rules; inbound ones follow the same
    rules with origin and destination swapped (from a listed region into a Dutch
    airport that is not excluded). A domestic flight counts out for one airport
    and in for the other. Rows without a readable first time are left out;
    ``balance`` = out - in.
    """
    # Each flight once as seen from its origin and once from its destination, in one scan.
    ends = [F.struct(F.col(one).alias("airport"), F.col(other).alias("partner"), F.lit(one == "origin").alias("_out"))
            for one, other in (("origin", "destination"), ("destination", "origin"))]
    domestic = origin_in_country(F.col("origin"), cfg) | origin_in_country(F.col("destination"), cfg)
    seen = raw.where(domestic).select("typecode", "firstseen", F.explode(F.array(*ends)).alias("_end")).select("*", "_end.*")
    kept = keep_eligible(seen, prefixes, aircraft, cfg, origin="airport", destination="partner")
    both = with_year_month(kept.withColumn("firstseen", parse_opensky_time("firstseen")))
    return (both.where(F.col("month").isNotNull())
            .groupBy("airport", "partner", *YM)
            .agg(F.count_if(F.col("_out")).alias("flights_out"), F.count_if(~F.col("_out")).alias("flights_in"))
            .withColumn("balance", F.col("flights_out") - F.col("flights_in")))


def duration_quantiles_by_route_year(c: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of flight time below the cap, per route and year.

    Rank error is at most 1/``accuracy``; the sketches merge map-side.
    """
    rows = with_year_month(under_cap(c, cfg))
    q = F.percentile_approx("time_difference", [0.5, 0.9], accuracy)
    return (rows.groupBy(*ROUTE, "year").agg(q.alias("_q"))
                .select(*ROUTE, "year", F.col("_q")[0].alias("p50_duration"), F.col("_q")[1].alias("p90_duration")))


def preview(c: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns, NULLs first."""
    return c.orderBy(*[F.col(x).asc_nulls_first() for x in c.columns]).limit(n)


def monthly_duration_series(avg_duration: DataFrame) -> DataFrame:
    """Dated series for charting: month start and mean flight time in minutes, ordered.

    Accepts calendar columns named ``year``/``month`` or, as in reports written
    without aliases, ``year(firstseen)``/``month(firstseen)``.
    """
    for name in ("year", "month"):
        unaliased = f"{name}(firstseen)"
        if name not in avg_duration.columns and unaliased in avg_duration.columns:
            avg_duration = avg_duration.withColumnRenamed(unaliased, name)
    return (avg_duration.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .select(*ROUTE, month_start("year", "month").alias("date"),
                    (F.col("avg_time_difference") / 60).alias("avg_minutes"))
            .orderBy(*ROUTE, "date"))
