"""The study's five input tables, stored as Parquet under one folder.

Each table is read with its declared schema, so a column that changes type
in a delivery fails the read instead of being guessed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas

TABLE_SCHEMAS = {
    "opensky_flights": schemas.OPENSKY_RAW,
    "ectrl_flights": schemas.EUROCONTROL_RAW,
    "region_prefixes": schemas.REGION_PREFIXES,
    "aircraft_types": schemas.AIRCRAFT_TYPES,
    "lockdown_periods": schemas.LOCKDOWN_PERIODS_RAW,
    "fleet_flights": schemas.FLEET_FLIGHTS,
    "fleet_filings": schemas.FLEET_FILINGS,
    "aircraft_body_classes": schemas.AIRCRAFT_BODY_CLASSES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class StudyTables:
    opensky: DataFrame
    eurocontrol: DataFrame
    region_prefixes: DataFrame
    aircraft_types: DataFrame
    lockdown_periods: DataFrame


def load_study_tables(spark: SparkSession, folder: str) -> StudyTables:
    """Lazily open all five tables under ``folder``."""
    return StudyTables(
        opensky=read_table(spark, folder, "opensky_flights"),
        eurocontrol=read_table(spark, folder, "ectrl_flights"),
        region_prefixes=read_table(spark, folder, "region_prefixes"),
        aircraft_types=read_table(spark, folder, "aircraft_types"),
        lockdown_periods=read_table(spark, folder, "lockdown_periods"),
    )
