"""Jobs over files as the providers deliver them: CSV flight files and the three CSV lookups.

These are the study's entry points on raw deliveries: each reads the files
with declared schemas (binding flight columns by header name), cleans them
with the same operators as the table-based jobs, and writes CSV folders with
a header, refusing to overwrite an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators import cleaning, traffic
from contrail.session import use_utc
from contrail.sinks.csv import write_csv
from contrail.sources import csv as readers


def clean_opensky_files(spark: SparkSession, flight_paths: str | list[str], prefixes_path: str, aircraft_path: str,
                        periods_path: str, out_path: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean delivered flight-list files and write the cleaned flights to ``out_path``; returns them read back."""
    use_utc(spark)
    cleaned = cleaning.clean_opensky_flights(
        readers.read_opensky_raw_csv(spark, flight_paths), readers.read_region_prefixes(spark, prefixes_path),
        readers.read_aircraft_types(spark, aircraft_path), readers.read_lockdown_periods_text(spark, periods_path),
        cfg)
    write_csv(cleaned, out_path)
    return readers.read_cleaned_flights(spark, out_path)


def clean_eurocontrol_files(spark: SparkSession, flight_paths: str | list[str], prefixes_path: str,
                            aircraft_path: str, out_path: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean delivered monthly filed/flown files and write them to ``out_path``; returns them read back."""
    use_utc(spark)
    cleaned = cleaning.clean_eurocontrol_flights(
        readers.read_eurocontrol_raw_csv(spark, flight_paths), readers.read_region_prefixes(spark, prefixes_path),
        readers.read_aircraft_types(spark, aircraft_path), cfg)
    write_csv(cleaned, out_path)
    return readers.read_cleaned_delays(spark, out_path)


def monthly_departures_from_files(spark: SparkSession, flight_paths: str | list[str], prefixes_path: str,
                                  aircraft_path: str, periods_path: str, out_path: str,
                                  cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw flight-list files to the monthly departures report, written as a CSV folder at ``out_path``."""
    use_utc(spark)
    cleaned = cleaning.clean_opensky_flights(
        readers.read_opensky_raw_csv(spark, flight_paths), readers.read_region_prefixes(spark, prefixes_path),
        readers.read_aircraft_types(spark, aircraft_path), readers.read_lockdown_periods_text(spark, periods_path),
        cfg)
    report = traffic.monthly_departures_all_origins(cleaned)
    write_csv(report, out_path)
    return spark.read.schema(report.schema).options(header="true", escape='"').csv(out_path)
