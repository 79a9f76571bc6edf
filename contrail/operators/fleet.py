"""Flights followed airframe by airframe: the same flight in both feeds, and delays handed on from flight to flight.

Filed flights come from the air traffic management provider, sensor flights from the sensor network. They have
no common id; an airframe's transponder address and the times tell which belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import epoch_seconds, parse_eurocontrol_time, parse_opensky_time, seconds_between
from contrail.operators.sequences import last_before, month_number, numbered
from contrail.session import stored

SENSOR_FLIGHT = ["icao24", "firstseen", "lastseen", "origin", "destination", "typecode"]
UNKNOWN_AIRPORT = "ZZZZ"
# A filed flight and a sensor flight are the same one only if they start within this time.
MATCH_SECONDS = 3600
# The shortest time an aircraft stands between two flights.
SHORTEST_STOP_SECONDS = 1800


def latest_filings(filings: DataFrame) -> DataFrame:
    """One row per flight id: the version from the greatest ``source_file``; repeated rows collapse before the shuffle."""
    others = [F.col(c) for c in filings.columns if c != "ectrl_id"]
    return (filings.groupBy("ectrl_id").agg(F.max_by(F.struct(*others), "source_file").alias("_row"))
            .select("ectrl_id", "_row.*").select(*filings.columns))


def filed_flights(filings: DataFrame) -> DataFrame:
    """The current version of each filed flight with its four times parsed and its address in lower case."""
    return latest_filings(filings).select(
        "ectrl_id", "adep", "ades", "ac_type", F.lower("ac_address").alias("address"),
        parse_eurocontrol_time("filed_off_block_time").alias("filed_off_block"),
        parse_eurocontrol_time("filed_arrival_time").alias("filed_arrival"),
        parse_eurocontrol_time("actual_off_block_time").alias("off_block"),
        parse_eurocontrol_time("actual_arrival_time").alias("in_block"))


def sensor_flights(fleet: DataFrame) -> DataFrame:
    """The distinct flights that the sensors saw, with parsed times."""
    times = {"firstseen": parse_opensky_time("firstseen"), "lastseen": parse_opensky_time("lastseen")}
    return fleet.withColumns(times).select(*SENSOR_FLIGHT).distinct()


def possible_pairs(filed: DataFrame, sensor: DataFrame) -> DataFrame:
    """Filed and sensor flights of one address that start within :data:`MATCH_SECONDS`, as ``ectrl_id`` and ``rank``.

    ``rank`` orders pairs from the best to the worst and holds both flights. The join is on the address
    and the time slot, so flights under one placeholder address spread over all slots.
    """
    slot = F.floor(epoch_seconds("off_block") / MATCH_SECONDS)
    departures = filed.where(F.col("off_block").isNotNull()).select("ectrl_id", "address", "off_block", slot.alias("slot"))
    seen_slot = F.floor(epoch_seconds("firstseen") / MATCH_SECONDS)
    near = F.explode(F.sequence(seen_slot - 1, seen_slot + 1))
    sightings = sensor.where(F.col("firstseen").isNotNull()).select(
        *SENSOR_FLIGHT, F.lower("icao24").alias("address"), near.alias("slot"))
    gap = seconds_between("off_block", "firstseen")
    return (departures.join(sightings, ["address", "slot"]).where(F.abs(gap) <= MATCH_SECONDS)
            .select("ectrl_id", F.struct(F.abs(gap).alias("distance"), "ectrl_id", "firstseen", "lastseen", "origin",
                                         "destination", "typecode", "icao24", gap.alias("gap_seconds")).alias("rank")))


def best_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs none of whose flights belongs to a better pair, as ``rank`` structs; each flight is in one at most.

    In every round the pairs that are the best for both their flights are taken, and all others of
    these flights fall away. Each round is written to the shared checkpoint folder; most flights have one
    possible partner, so few pairs are left after the first.
    """
    sensor = F.struct(*[F.col(f"rank.{c}") for c in SENSOR_FLIGHT])
    left = stored(pairs.withColumn("sensor", sensor), "pairs")
    taken = left.select("rank").limit(0)
    while not left.isEmpty():
        of_filed = left.groupBy("ectrl_id").agg(F.min("rank").alias("rank"))
        of_sensor = left.groupBy("sensor").agg(F.min("rank").alias("rank"))
        now = stored(of_filed.join(of_sensor, "rank").select("ectrl_id", "sensor", "rank"), "taken")
        taken = taken.unionByName(now.select("rank"))
        left = stored(left.join(now.select("ectrl_id"), "ectrl_id", "left_anti")
                      .join(now.select("sensor"), "sensor", "left_anti"), "pairs")
    return taken


def match_flights_across_feeds(filings: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row per filed flight with the sensor flight that is the same one, if any.

    ``gap_seconds`` is how long after leaving the gate the sensors first saw the aircraft.
    """
    filed = filed_flights(filings)
    pairs = best_pairs(possible_pairs(filed, sensor_flights(fleet))).select("rank.*")
    return (filed.select("ectrl_id").join(pairs, "ectrl_id", "left")
            .select("ectrl_id", "icao24", "firstseen", "lastseen", "gap_seconds"))


def unify_flight_feeds(filings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Every flight of both feeds once, with gate times from the filings and airborne times from the sensors.

    ``feeds`` tells where a flight is from: 'both', 'filed' or 'sensor'. Airports and type are those filed;
    the sensors' fill in where they are unknown.
    """
    filed, sensor = filed_flights(filings), sensor_flights(fleet)
    pairs = stored(best_pairs(possible_pairs(filed, sensor)).select("rank.*"), "pairs")
    seen = [F.col(c).alias(f"seen_{c}") for c in SENSOR_FLIGHT]
    with_plan = filed.join(pairs.select("ectrl_id", *seen), "ectrl_id", "left")
    # Counting repeated rows finds the sensor flights without a pair, also where a column is NULL.
    alone = (sensor.withColumn("paired", F.lit(False))
             .unionByName(pairs.select(*SENSOR_FLIGHT, F.lit(True).alias("paired")))
             .groupBy(*SENSOR_FLIGHT).agg(F.max("paired").alias("paired")).where(~F.col("paired")).select(*seen))
    flights = with_plan.unionByName(alone, allowMissingColumns=True)

    def known(name: str, filed_name: str):
        return F.coalesce(F.when(F.col(filed_name) != UNKNOWN_AIRPORT, F.col(filed_name)), F.col(f"seen_{name}")).alias(name)

    feeds = F.when(F.col("ectrl_id").isNull(), "sensor").when(F.col("seen_icao24").isNull(), "filed").otherwise("both")
    return flights.select(
        feeds.alias("feeds"), "ectrl_id", F.coalesce("seen_icao24", "address").alias("icao24"),
        known("origin", "adep"), known("destination", "ades"), known("typecode", "ac_type"),
        "off_block", F.col("seen_firstseen").alias("takeoff"), F.col("seen_lastseen").alias("landing"), "in_block")


def delay_propagation_by_airframe(filings: DataFrame) -> DataFrame:
    """How much of each filed flight's departure delay comes from the late arrival of its aircraft.

    A flight continues the airframe's flight before it if it leaves from where that one landed. Its delay
    is inherited as far as the aircraft could not be ready earlier. ``root_id`` is the flight that started
    the chain of inherited delays, ``chain_length`` the number of flights since then.
    """
    order = ["off_block", "ectrl_id"]
    flights = (filed_flights(filings).dropna(subset=["address", "filed_off_block", "filed_arrival", "off_block", "in_block"])
               .select("address", "adep", "ades", "filed_off_block", "in_block", *order,
                       month_number("off_block").alias("month")))
    flights = numbered(stored(flights, "flights"), "address", "month", order, "number")
    flights = last_before(flights, "address", "month", order, F.struct("ades", "in_block"), "before")
    delay = F.greatest(seconds_between("filed_off_block", "off_block"), F.lit(0))
    waited = seconds_between("filed_off_block", "before.in_block") + SHORTEST_STOP_SECONDS
    continues = (F.col("before.ades") == F.col("adep")) & (F.col("adep") != UNKNOWN_AIRPORT)
    flights = flights.withColumn("delay", delay).withColumn(
        "inherited_delay", F.when(continues, F.least(F.greatest(waited, F.lit(0)), F.col("delay"))).otherwise(0))
    root = F.when(F.col("inherited_delay") == 0, F.struct("ectrl_id", "number"))
    return last_before(flights, "address", "month", order, root, "root", current=True).select(
        "ectrl_id", "delay", "inherited_delay", (F.col("number") - F.col("root.number")).cast("int").alias("chain_length"),
        F.col("root.ectrl_id").alias("root_id"))
