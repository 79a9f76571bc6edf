"""Airports near a position, found through a grid instead of by comparing every flight with every airport.

Positions lie on a sphere in space, cut into cubes as wide as the search distance. All points within that
distance are in the same or a neighbouring cube, also at the poles and across the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.network import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, great_circle_nm

# An aircraft first or last seen farther from every airport could have used any of them.
SEARCH_KM = 20.0
UNKNOWN_AIRPORT = "ZZZZ"


def usable(latitude: str | Column, longitude: str | Column) -> Column:
    """Whether a position exists on the globe; NULL counts as no."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def cube(latitude: str, longitude: str) -> list[Column]:
    """The three numbers of the cube that holds a position."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * EARTH_RADIUS_KM / SEARCH_KM) for axis in place]


def cube_key(x: Column, y: Column, z: Column) -> Column:
    """One number from 0 for a cube; each of its three is within 1,000 of 0."""
    return ((x + 1000) * 2000 + y + 1000) * 2000 + z + 1000


def airport_positions(eurocontrol: DataFrame) -> DataFrame:
    """Distinct ``code``, ``latitude`` and ``longitude`` of the airports that filed flights name."""
    ends = [eurocontrol.select(F.col(end).alias("code"), F.col(f"{end}_latitude").alias("latitude"),
                               F.col(f"{end}_longitude").alias("longitude")).distinct() for end in ("adep", "ades")]
    return ends[0].unionByName(ends[1]).distinct().where((F.col("code") != UNKNOWN_AIRPORT) & usable("latitude", "longitude"))


def airports_by_cube(positions: DataFrame) -> DataFrame:
    """``cube`` and the ``airports`` in it or next to it, one row per cube."""
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    near = positions.select("*", *[c.alias(axis) for c, axis in zip(cube("latitude", "longitude"), "xyz")])
    for axis in "xyz":
        near = near.withColumn(f"d{axis}", F.explode(around))
    key = cube_key(*[F.col(axis) + F.col(f"d{axis}") for axis in "xyz"])
    return near.groupBy(key.alias("cube")).agg(F.collect_list(F.struct("code", "latitude", "longitude")).alias("airports"))


def with_nearest_airport(df: DataFrame, positions: DataFrame, latitude: str, longitude: str, wanted: Column, name: str) -> DataFrame:
    """Add ``name``: where ``wanted``, the code of the nearest airport within :data:`SEARCH_KM`, else NULL.

    Of equally near airports the first code counts. No row is dropped or repeated.
    """
    # Rows that want no airport get keys that match nothing and spread over all partitions.
    nowhere = -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000))
    keyed = df.withColumn("cube", F.when(wanted & usable(latitude, longitude), cube_key(*cube(latitude, longitude))).otherwise(nowhere))
    distance = F.transform("airports", lambda a: F.struct(
        (great_circle_nm(F.col(latitude), F.col(longitude), a["latitude"], a["longitude"]) * KM_PER_NAUTICAL_MILE).alias("km"),
        a["code"].alias("code")))
    nearest = F.array_min(distance)
    return (keyed.join(airports_by_cube(positions), "cube", "left").withColumn("_nearest", nearest)
            .withColumn(name, F.when(F.col("_nearest.km") <= SEARCH_KM, F.col("_nearest.code")))
            .drop("cube", "airports", "_nearest"))


def fill_missing_airports(opensky: DataFrame, positions: DataFrame) -> DataFrame:
    """Every observed flight, its missing origin and destination taken from the airport nearest to where it was seen.

    ``origin_filled`` and ``destination_filled`` tell which were. What has no airport near stays missing.
    """
    flights = opensky.select("icao24", "typecode", "firstseen", "lastseen", "source_file", "origin", "destination",
                             "latitude_1", "longitude_1", "latitude_2", "longitude_2")
    for end, k in (("origin", 1), ("destination", 2)):
        flights = with_nearest_airport(flights, positions, f"latitude_{k}", f"longitude_{k}", F.col(end).isNull(), f"{end}_near")
    return flights.select(
        "icao24", "typecode", "firstseen", "lastseen", "source_file", F.coalesce("origin", "origin_near").alias("origin"),
        F.coalesce("destination", "destination_near").alias("destination"),
        F.col("origin_near").isNotNull().alias("origin_filled"), F.col("destination_near").isNotNull().alias("destination_filled"))
