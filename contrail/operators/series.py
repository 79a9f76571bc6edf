"""Traffic over time: what to expect without lockdowns, lasting changes of level, and the busiest minute."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import epoch_seconds, month_start, parse_opensky_time
from contrail.operators.periods import parse_periods, utc_date
from contrail.operators.traffic import ROUTE, YM, with_year_month
from contrail.session import stored

# Last month before the first lockdown, and the months a forecast is asked for.
LEARNED_UNTIL = "2020-02"
# A level holds for at least so many months; each change of level must explain this share of the variation.
SHORTEST_LEVEL = 3
CHANGE_COST = 0.2
# Differences between costs below this share of the variation are rounding.
ROUNDING = 1e-9


def months_between(first: str, last: str) -> list[tuple[int, int]]:
    """(year, month) from ``first`` to ``last``, given as 'yyyy-MM...'."""
    start, end = (int(day[:4]) * 12 + int(day[5:7]) - 1 for day in (first, last))
    return [(k // 12, k % 12 + 1) for k in range(start, end + 1)]


def season(month: int) -> tuple[float, float, float]:
    """What a month's traffic is made of: a level and a yearly wave."""
    angle = 2 * math.pi * month / 12
    return 1.0, math.cos(angle), math.sin(angle)


def expected_traffic_without_lockdown(flights: DataFrame, periods_raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights per route and month after the first lockdown began, against a forecast from the months before.

    ``flights`` are eligible flights, one row each. Every route gets a yearly wave fitted by least squares. All
    routes are seen in the same months, so the fit needs only three sums per route, which one grouped
    aggregation over the monthly counts gives.
    """
    learned = months_between(cfg.baseline_start, LEARNED_UNTIL)
    asked = [month for month in months_between(cfg.baseline_start, cfg.study_end) if month not in learned]
    design = np.array([season(month) for _, month in learned])
    inverse = np.linalg.inv(design.T @ design)

    monthly = with_year_month(flights.where(F.col("firstseen").isNotNull())).groupBy(*ROUTE, *YM).agg(F.count(F.lit(1)).alias("flights"))
    in_past = F.struct(*YM) <= F.struct(*(F.lit(k) for k in learned[-1]))
    in_past &= F.struct(*YM) >= F.struct(*(F.lit(k) for k in learned[0]))
    angle = F.col("month") * (2 * math.pi / 12)
    parts = [F.lit(1.0), F.cos(angle), F.sin(angle)]
    sums = [F.sum(F.when(in_past, F.col("flights") * part)).alias(f"sum_{k}") for k, part in enumerate(parts)]
    # A route has a month at most once, so this map stays within the study's months.
    by_month = F.map_from_entries(F.collect_list(F.struct(F.struct(*YM), "flights"))).alias("by_month")
    routes = monthly.groupBy(*ROUTE).agg(*sums, by_month).where(F.col("sum_0").isNotNull())
    fitted = [sum((F.col(f"sum_{j}") * float(inverse[k, j]) for j in range(3)), F.lit(0.0)) for k in range(3)]

    calendar = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in asked]))
    months = routes.select(*ROUTE, "by_month", *[c.alias(f"part_{k}") for k, c in enumerate(fitted)], calendar.alias("at")).select("*", "at.*")
    forecast = F.greatest(F.col("part_0") + F.col("part_1") * parts[1] + F.col("part_2") * parts[2], F.lit(0.0))
    flown = F.coalesce(F.try_element_at("by_month", F.struct(*YM)), F.lit(0))
    locked = with_days(periods_raw).select("day").distinct().groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("lockdown_days"))
    return (months.select(*ROUTE, *YM, flown.alias("flights"), F.round(forecast, 6).alias("expected_flights"),
                          F.round(forecast - flown, 6).alias("lost_flights"))
            .join(locked, YM, "left").fillna(0, ["lockdown_days"])
            .select(*ROUTE, *YM, "flights", "expected_flights", "lost_flights", "lockdown_days"))


def with_days(periods_raw: DataFrame) -> DataFrame:
    """One row per period and day in it, first and last day included."""
    return parse_periods(periods_raw).where("start_date <= end_date").select(
        "lockdown_name", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def level_changes(counts: np.ndarray) -> list[int]:
    """Where new levels begin in a series, by the cheapest split into levels of :data:`SHORTEST_LEVEL` or more.

    A split costs the squared distances from the levels' means, and :data:`CHANGE_COST` of the whole
    variation for each change. Of equally cheap splits the one with fewer, then earlier changes counts.
    """
    size = len(counts)
    total, squares = (np.concatenate([[0.0], np.cumsum(counts.astype(float) ** power)]) for power in (1, 2))
    start, end = np.arange(size + 1)[:, None], np.arange(size + 1)[None, :]
    length = np.maximum(end - start, 1)
    spread = np.where(end - start >= SHORTEST_LEVEL, squares[end] - squares[start] - (total[end] - total[start]) ** 2 / length, np.inf)
    variation = max(0.0, spread[0, size])
    if variation <= ROUNDING * max(1.0, squares[-1]):
        return []
    # rest[k][i]: the cheapest split of counts[i:] with k changes. More changes than this cost more than none.
    rest = [spread[:, size]]
    for _ in range(int(1 / CHANGE_COST)):
        rest.append((spread + rest[-1][None, :]).min(axis=1))
    costs = [rest[k][0] + k * CHANGE_COST * variation for k in range(len(rest))]
    allowed = min(costs) + ROUNDING * variation
    changes = next(k for k, cost in enumerate(costs) if cost <= allowed)
    found, paid = [0], changes * CHANGE_COST * variation
    for left in range(changes - 1, -1, -1):
        ways = paid + spread[found[-1]] + rest[left]
        following = int(np.flatnonzero(ways <= allowed)[0])
        paid += spread[found[-1], following]
        found.append(following)
    return found[1:]


def traffic_change_points(flights: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Months in which a route's monthly flights moved to a new lasting level, with the mean before and after.

    ``flights`` are eligible flights, one row each. Spark counts them per route and month; only these short
    series, one per route, are searched in Python.
    """
    first, months = cfg.baseline_start, months_between(cfg.baseline_start, cfg.study_end)
    day = utc_date("firstseen")
    place = (F.year(day) - int(first[:4])) * 12 + F.month(day) - int(first[5:7])
    monthly = (flights.select(*ROUTE, place.alias("place")).where(F.col("place").between(0, len(months) - 1))
               .groupBy(*ROUTE, "place").agg(F.count(F.lit(1)).alias("flights")))
    series = monthly.groupBy(*ROUTE).agg(F.collect_list("place").alias("places"), F.collect_list("flights").alias("flights"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for origin, destination, places, counts in batch.itertuples(index=False):
                full = np.zeros(len(months), np.int64)
                full[places] = counts
                edges = [0, *level_changes(full), len(months)]
                means = [full[a:b].mean() for a, b in zip(edges, edges[1:])]
                rows += [(origin, destination, *months[at], *pair) for at, *pair in zip(edges[1:], means, means[1:])]
            yield pd.DataFrame(rows, columns=["origin", "destination", "year", "month", "mean_before", "mean_after"])

    changes = series.mapInPandas(search, "origin string, destination string, year int, month int, mean_before double, mean_after double")
    return changes.select(*ROUTE, month_start("year", "month").alias("month"), "mean_before", "mean_after")


def busiest_airborne_minute(opensky: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day the most flights in the air in one minute, and the first such minute.

    Each flight adds one when it appears and takes it away after its last minute. These steps are summed
    per minute before any ordering, so the running sums go over minutes and days, not over flights.
    """
    flights = (opensky.select("icao24", parse_opensky_time("firstseen").alias("firstseen"), parse_opensky_time("lastseen").alias("lastseen"))
               .where((F.col("firstseen") <= F.col("lastseen"))
                      & (epoch_seconds("lastseen") - epoch_seconds("firstseen") < cfg.max_duration_seconds)).distinct())

    def step(minute: Column, change: int) -> Column:
        return F.struct(minute.cast("long").alias("minute"), F.lit(change).alias("change"))

    up, down = F.floor(epoch_seconds("firstseen") / 60), F.floor(epoch_seconds("lastseen") / 60)
    midnight = down - F.pmod(down, F.lit(1440))
    # The step of 0 at midnight lets a day begin with the flights of the night before.
    steps = flights.select(F.explode(F.array(step(up, 1), step(down + 1, -1), step(midnight, 0))).alias("step")).select("step.*")
    minutes = stored(steps.groupBy("minute").agg(F.sum("change").alias("change"))
                     .withColumn("day", F.floor(F.col("minute") / 1440)), "minutes")
    # One row per day of the feed: few enough for one task.
    nights = minutes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", (F.sum("change").over(Window.orderBy("day")) - F.col("change")).alias("before"))
    aloft = F.sum("change").over(Window.partitionBy("day").orderBy("minute")) + F.col("before")
    return (minutes.join(nights, "day").withColumn("flights", aloft).groupBy("day")
            .agg(F.max("flights").alias("flights"), F.max_by("minute", F.struct("flights", -F.col("minute"))).alias("minute"))
            .where("flights > 0")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                    F.timestamp_seconds(F.col("minute") * 60).alias("busiest_minute"), "flights"))
