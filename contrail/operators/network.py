"""How lockdowns changed the network: connections lost, aircraft used, time on the ground, detours and sensor gaps."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import epoch_seconds, parse_opensky_time, seconds_between
from contrail.operators.eligibility import keep_eligible, origin_in_country, origin_not_excluded, passenger_codes
from contrail.operators.periods import lockdown_flag, utc_date
from contrail.operators.sequences import last_before, month_number
from contrail.operators.traffic import ROUTE, YM, with_year_month
from contrail.session import stored

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852
# Share of an airport's importance that its flights hand on; the rest is spread over all airports.
HANDED_ON = 0.85


def turnaround_time_by_airport(fleet: DataFrame, aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Turnarounds and their median ground time per airport of the country and month of departure.

    A turnaround is a passenger flight that leaves from where the airframe's flight just before
    it landed, at or after that landing. Repeated rows count once.
    """
    flights = (fleet.select("icao24", parse_opensky_time("firstseen").alias("firstseen"),
                            parse_opensky_time("lastseen").alias("lastseen"), *ROUTE, "typecode")
               .where(F.col("firstseen").isNotNull()).distinct())
    flights = last_before(flights.withColumn("chunk", month_number("firstseen")), "icao24", "chunk",
                          ["firstseen", "lastseen", *ROUTE, "typecode"], F.struct("firstseen", "lastseen", "destination"), "inbound")
    turnarounds = flights.where(
        (F.col("inbound.destination") == F.col("origin"))
        & (F.col("inbound.firstseen") <= F.col("inbound.lastseen")) & (F.col("inbound.lastseen") <= F.col("firstseen"))
        & origin_in_country(F.col("origin"), cfg) & origin_not_excluded(F.col("origin"), cfg))
    codes = passenger_codes(aircraft, cfg)
    return (with_year_month(turnarounds.join(codes, F.col("typecode") == codes["_code"], "left_semi"))
            .groupBy(F.col("origin").alias("airport"), *YM)
            .agg(F.count(F.lit(1)).alias("turnarounds"),
                 F.median(seconds_between("inbound.lastseen", "firstseen")).alias("median_ground_seconds")))


def aircraft_mix_by_lockdown(flights: DataFrame, body_classes: DataFrame) -> DataFrame:
    """Flights per route and body class inside and outside lockdowns, with each class's share of the route.

    ``flights`` are cleaned flights, one row each; only routes flown both inside and outside count.
    A type without a class is in the NULL class.
    """
    inside = lockdown_flag()
    per_type = flights.groupBy(*ROUTE, "typecode").agg(
        F.count_if(inside).alias("flights_lockdown"), F.count_if(~inside).alias("flights_other"))
    classes = body_classes.select(F.col("Code").alias("typecode"), F.col("Body_class").alias("body_class"))
    route = Window.partitionBy(*ROUTE)
    return (per_type.join(classes, "typecode", "left").groupBy(*ROUTE, "body_class")
            .agg(F.sum("flights_lockdown").alias("flights_lockdown"), F.sum("flights_other").alias("flights_other"))
            .withColumns({"_inside": F.sum("flights_lockdown").over(route), "_outside": F.sum("flights_other").over(route)})
            .where("_inside > 0 AND _outside > 0")
            .select(*ROUTE, "body_class", "flights_lockdown", "flights_other",
                    (F.col("flights_lockdown") / F.col("_inside")).alias("share_lockdown"),
                    (F.col("flights_other") / F.col("_outside")).alias("share_other")))


def in_study_span(day: Column, cfg: StudyConfig) -> Column:
    return day.between(F.lit(cfg.baseline_start).cast("date"), F.lit(cfg.study_end).cast("date"))


def sensor_coverage_by_route_month(flown: DataFrame, opensky: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flown flights per route and month, and how many of them the sensors saw in the air.

    ``flown`` are rows of ``eurocontrol_with_delays``, one per flight. A flight was seen if the same
    registration has a sighting between its off-block and arrival times.
    """
    in_span = flown.where(in_study_span(utc_date("actual_off_block"), cfg))
    return sensor_coverage(in_span.withColumn("airframe", F.col("ac_registration")),
                           opensky.select(F.col("registration").alias("airframe"), parse_opensky_time("firstseen").alias("at")))


def sensor_coverage(flown: DataFrame, sightings: DataFrame) -> DataFrame:
    """Flights per route and month of off-block, and how many have a sighting ``at`` some time until arrival.

    Both sides name the ``airframe``. For each flight only the first sighting after off-block matters, which
    one pass over an airframe's events in time order finds. Flights without an airframe or time are left out.
    """
    day = utc_date("actual_off_block")
    flights = flown.select("airframe", F.col("actual_off_block").alias("at"), "actual_arrival", *ROUTE,
                           F.year(day).alias("year"), F.month(day).alias("month")).dropna(subset=["airframe", "at", "actual_arrival"])
    seen = sightings.select("airframe", "at").dropna().distinct().withColumn("sighted", F.col("at"))
    # Latest first; of equal times the sighting first, so that the flight finds it.
    events = flights.unionByName(seen, allowMissingColumns=True).withColumns({
        "chunk": -month_number("at"), "back": -epoch_seconds("at"), "is_flight": F.col("sighted").isNull()})
    return (last_before(events, "airframe", "chunk", ["back", "is_flight"], F.col("sighted"), "next_sighting")
            .where("is_flight")
            .groupBy(*ROUTE, *YM)
            .agg(F.count(F.lit(1)).alias("flown_flights"),
                 F.count_if(F.col("next_sighting") <= F.col("actual_arrival")).alias("seen_flights"))
            .withColumn("coverage", F.col("seen_flights") / F.col("flown_flights")))


def longest_route_suspension(flights: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per route its longest run of days without a flight, the earliest on ties.

    A run starts after a flight day and ends before the next one, or with the study's last day,
    in which case ``resumed_day`` is NULL. Routes flown every day until then have no row.
    """
    days = (flights.select(*ROUTE, utc_date("firstseen").alias("last_flight_day"))
            .where(in_study_span(F.col("last_flight_day"), cfg)).distinct())
    resumed = F.lead("last_flight_day").over(Window.partitionBy(*ROUTE).orderBy("last_flight_day"))
    after = F.coalesce("resumed_day", F.date_add(F.lit(cfg.study_end).cast("date"), 1))
    breaks = (days.withColumn("resumed_day", resumed)
              .withColumn("days_without_flights", F.date_diff(after, "last_flight_day") - 1)
              .where("days_without_flights > 0"))
    longest = F.min_by(F.struct("last_flight_day", "resumed_day", "days_without_flights"),
                       F.struct(-F.col("days_without_flights"), F.col("last_flight_day")))
    return breaks.groupBy(*ROUTE).agg(longest.alias("b")).select(*ROUTE, "b.*")


def one_stop_reach_by_month(opensky: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Airports each of the country's airports reaches directly, and further ones with one change in the same month."""
    anywhere = replace(cfg, origin_prefix="", excluded_origins=())
    timed = keep_eligible(opensky, prefixes, aircraft, anywhere).withColumn("firstseen", parse_opensky_time("firstseen"))
    # Used four times below; far fewer rows than flights.
    legs = stored(with_year_month(timed.where(F.col("firstseen").isNotNull())).select(*ROUTE, *YM).distinct(), "legs")
    direct = legs.where(origin_in_country(F.col("origin"), cfg) & origin_not_excluded(F.col("origin"), cfg))
    onward = legs.select(F.col("origin").alias("destination"), *YM, F.col("destination").alias("reached"))
    further = (direct.join(onward, ["destination", *YM]).where("reached <> origin")
               .select("origin", *YM, F.col("reached").alias("destination")).distinct()
               .join(direct, [*ROUTE, *YM], "left_anti")
               .groupBy("origin", *YM).agg(F.count(F.lit(1)).alias("one_stop_airports")))
    return (direct.groupBy("origin", *YM).agg(F.count(F.lit(1)).alias("direct_airports"))
            .join(further, ["origin", *YM], "left").fillna(0, ["one_stop_airports"]))


def great_circle_nm(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in nautical miles between positions in degrees (haversine formula)."""
    a, b = F.radians(lat1), F.radians(lat2)
    across = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM / KM_PER_NAUTICAL_MILE * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def route_detour_by_year(flown: DataFrame) -> DataFrame:
    """Mean distance flown against the direct line per route, year of departure and cohort.

    ``flown`` are rows of ``eurocontrol_with_delays``; rows without a finite distance and positions are left out.
    """
    places = ["adep_latitude", "adep_longitude", "ades_latitude", "ades_longitude"]
    known = F.lit(True)
    for name in ["actual_distance_flown_nm", *places]:
        known = known & (F.abs(name) < float("inf"))  # NaN is greater than every number
    return (flown.where(known)
            .groupBy(*ROUTE, F.year(utc_date("actual_departure")).alias("year"), "is_during_covid")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("actual_distance_flown_nm").alias("avg_flown_nm"),
                 F.avg(great_circle_nm(*places)).alias("avg_direct_nm"))
            .withColumn("detour_ratio", F.try_divide("avg_flown_nm", "avg_direct_nm")))


def importance(origins: np.ndarray, destinations: np.ndarray, flights: np.ndarray, airports: int) -> np.ndarray:
    """Scores that each airport hands on along its flights, summing to 1; those without departures hand on to all."""
    departures = np.bincount(origins, flights, airports)
    shares = HANDED_ON * flights / departures[origins]
    scores = np.full(airports, 1 / airports)
    change = 1.0
    # No score is below this bound, so the error left is far below a thousandth of each.
    while change > 1e-6 * (1 - HANDED_ON) / airports:
        spread = (1 - HANDED_ON + HANDED_ON * scores[departures == 0].sum()) / airports
        new = spread + np.bincount(destinations, scores[origins] * shares, airports)
        change, scores = np.abs(new - scores).sum(), new
    return scores


def airport_importance_by_month(opensky: DataFrame, aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each airport's score per month: high where many flights arrive from airports with a high score.

    Spark counts the distinct passenger flights per pair of airports and month. A month's network then has as
    many rows as pairs of airports, however many flights there are, and is solved in one task.
    """
    codes = passenger_codes(aircraft, cfg)
    flights = (opensky.where("origin <> destination").join(codes, F.col("typecode") == codes["_code"], "left_semi")
               .select("icao24", parse_opensky_time("firstseen").alias("firstseen"), *ROUTE)
               .where(F.col("firstseen").isNotNull()).distinct())
    edges = with_year_month(flights).groupBy(*ROUTE, *YM).agg(F.count(F.lit(1)).alias("flights"))

    def solve(month: pd.DataFrame) -> pd.DataFrame:
        ends, airports = pd.factorize(pd.concat([month["origin"], month["destination"]]))
        scores = importance(ends[: len(month)], ends[len(month):], month["flights"].to_numpy(), len(airports))
        return pd.DataFrame({"airport": airports, "year": month["year"].iat[0], "month": month["month"].iat[0], "score": scores})

    return edges.groupBy(*YM).applyInPandas(solve, "airport string, year int, month int, score double")
