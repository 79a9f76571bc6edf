"""How many flown flights the sensors also saw, kept current while both feeds land in any order.

Each feed's micro-batches add to a compact table of its own: current flight records, and when each airframe
was seen. After every micro-batch the report is computed from these two tables and replaces the one before.
So it does not matter which feed comes first, how late a file is, or whether a record is corrected
years later; no state has to be forgotten for it. The price is that a refresh reads both tables: a few
columns of all flights, which suits deliveries that land daily or monthly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail import schemas
from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import parse_opensky_time
from contrail.operators.cleaning import eurocontrol_with_delays
from contrail.operators.network import sensor_coverage
from contrail.streaming.flights import read_current_aggregate, snapshot_writer
from contrail.streaming.versions import keep_versions, read_current_versions

SIGHTINGS = "airframe string, at timestamp"
COVERAGE = "origin string, destination string, year int, month int, flown_flights bigint, seen_flights bigint, coverage double"


@dataclass
class SensorCoverage:
    """The report and its two tables under ``folder``, in shared storage. One process at a time may feed it."""

    spark: SparkSession
    folder: str
    prefixes: DataFrame
    aircraft: DataFrame
    cfg: StudyConfig = field(default=DEFAULT_CONFIG)

    def __post_init__(self) -> None:
        self._write = snapshot_writer(f"{self.folder}/coverage")
        # Both tables exist from the start, so that either feed may come first.
        self._table("filings", schemas.FLEET_FILINGS)
        self._table("sightings", SIGHTINGS)

    def _table(self, name: str, schema) -> None:
        self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def take_filings(self, stream: DataFrame) -> StreamingQuery:
        """Take in filed flights; of each flight id the record of the greatest ``source_file`` counts."""
        return keep_versions(stream, f"{self.folder}/filings", f"{self.folder}/checkpoints/filings", afterwards=self.refresh)

    def take_sightings(self, stream: DataFrame) -> StreamingQuery:
        """Take in sensor flights."""
        seen = stream.select(F.lower("icao24").alias("airframe"), parse_opensky_time("firstseen").alias("at"))

        def add(batch: DataFrame, _: int) -> None:
            batch.dropna().distinct().write.mode("append").parquet(f"{self.folder}/sightings")
            self.refresh()

        return (seen.writeStream.option("checkpointLocation", f"{self.folder}/checkpoints/sightings")
                .trigger(availableNow=True).foreachBatch(add).start())

    def refresh(self) -> None:
        """Compute the report from all that has landed so far."""
        filings = read_current_versions(self.spark, f"{self.folder}/filings", schemas.FLEET_FILINGS)
        flown = eurocontrol_with_delays(filings, self.prefixes, self.aircraft, self.cfg)
        sightings = self.spark.read.schema(SIGHTINGS).parquet(f"{self.folder}/sightings")
        self._write(sensor_coverage(flown.withColumn("airframe", F.lower("ac_address")), sightings))

    def current(self) -> DataFrame:
        """The report as of the last finished micro-batch."""
        schema = self.spark.createDataFrame([], COVERAGE).schema
        return read_current_aggregate(self.spark, f"{self.folder}/coverage", schema)
