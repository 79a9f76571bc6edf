"""Declared schemas: raw feeds, lookups and cleaned outputs. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

OPENSKY_RAW = T.StructType([
    T.StructField("callsign", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("typecode", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("firstseen", T.StringType()),
    T.StructField("lastseen", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("latitude_1", T.DoubleType()),
    T.StructField("longitude_1", T.DoubleType()),
    T.StructField("altitude_1", T.DoubleType()),
    T.StructField("latitude_2", T.DoubleType()),
    T.StructField("longitude_2", T.DoubleType()),
    T.StructField("altitude_2", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

EUROCONTROL_RAW = T.StructType([
    T.StructField("ectrl_id", T.LongType()),
    T.StructField("adep", T.StringType()),
    T.StructField("adep_latitude", T.DoubleType()),
    T.StructField("adep_longitude", T.DoubleType()),
    T.StructField("ades", T.StringType()),
    T.StructField("ades_latitude", T.DoubleType()),
    T.StructField("ades_longitude", T.DoubleType()),
    T.StructField("filed_off_block_time", T.StringType()),
    T.StructField("filed_arrival_time", T.StringType()),
    T.StructField("actual_off_block_time", T.StringType()),
    T.StructField("actual_arrival_time", T.StringType()),
    T.StructField("ac_type", T.StringType()),
    T.StructField("ac_operator", T.StringType()),
    T.StructField("ac_registration", T.StringType()),
    T.StructField("icao_flight_type", T.StringType()),
    T.StructField("statfor_market_segment", T.StringType()),
    T.StructField("requested_fl", T.DoubleType()),
    T.StructField("actual_distance_flown_nm", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

FLEET_FLIGHTS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("icao24", "registration", "typecode", "origin", "destination", "firstseen", "lastseen", "source_file")
])

FLEET_FILINGS = T.StructType([T.StructField("ectrl_id", T.LongType())] + [
    T.StructField(name, T.StringType())
    for name in ("adep", "ades", "filed_off_block_time", "filed_arrival_time", "actual_off_block_time",
                 "actual_arrival_time", "ac_type", "ac_operator", "ac_registration", "ac_address", "source_file")
])

AIRCRAFT_BODY_CLASSES = T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("Body_class", T.StringType()),
])

REGION_PREFIXES = T.StructType([
    T.StructField("ICAO", T.StringType()),
    T.StructField("Country", T.StringType()),
])

AIRCRAFT_TYPES = T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("Model", T.StringType()),
    T.StructField("Passengers", T.IntegerType()),
])

LOCKDOWN_PERIODS_RAW = T.StructType([
    T.StructField("lockdown_name", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

CLEANED_FLIGHTS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("time_difference", T.LongType()),
    T.StructField("typecode", T.StringType()),
    T.StructField("firstseen", T.TimestampType()),
    T.StructField("filename", T.StringType()),
    T.StructField("is_during_covid", T.BooleanType()),
    T.StructField("lockdown_name", T.StringType()),
])

CLEANED_DELAYS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("filed_time_difference", T.LongType()),
    T.StructField("typecode", T.StringType()),
    T.StructField("actual_departure", T.TimestampType()),
    T.StructField("filename", T.StringType()),
    T.StructField("is_during_covid", T.BooleanType()),
    T.StructField("delay_departure", T.LongType()),
    T.StructField("delay_arrival", T.LongType()),
])

CLEANED_FLIGHT_COLUMNS = [f.name for f in CLEANED_FLIGHTS.fields]
CLEANED_DELAY_COLUMNS = [f.name for f in CLEANED_DELAYS.fields]


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
