"""Streaming cleaning and running reports over flight files as they land.

Delivered files are read as a file stream (oldest first, a bounded number
per micro-batch). Cleaning is stateless: the flight stream is joined with the
static lookups (broadcast while small, as in batch), and cleaned rows
are appended to a Parquet table through the file sink, whose commit log in
the checkpoint makes every micro-batch land exactly once across stops,
restarts and lost executors.

Running reports are streaming aggregations in complete mode. Their keys are
routes and months, so the state stays small however many flights arrive, and
no watermark is set: a late row (a flight delivered in a later month's file)
still updates its month. Each micro-batch writes the complete result as the next
version of the result table. A batch replayed after a failure, or a stream
restarted from nothing, writes a complete result again, which takes the place
of the one before instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators import cleaning, delays, traffic
from contrail.sources import csv as csv_sources

VERSION = "version"
# Running reports keep a row per route and period, which few partitions hold with ease. Each task reports on
# every state partition to the driver, so what a micro-batch sends there grows with the square of their number.
STATE_PARTITIONS = 16


def read_flight_files(spark: SparkSession, landing_dir: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet flight files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_delivered_stream(spark: SparkSession, landing_dir: str, feed: str, header: list[str] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered CSV files of ``feed`` ('opensky' or 'eurocontrol') in the raw table layout.

    Columns bind by the files' header names: ``header`` gives them in file order,
    or is taken from a file already in ``landing_dir``. Every arriving file's
    header is checked against it, so a file with another layout fails the
    micro-batch instead of being read by position. ``source_file`` is each row's file path.
    """
    if header is None:
        header = spark.read.options(header="true", escape='"').csv(landing_dir).columns
    reader = (spark.readStream.schema(csv_sources.raw_layout_schema(header, feed))
              .options(header="true", enforceSchema="false", escape='"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return csv_sources.to_raw_layout(reader.csv(landing_dir), feed)


def stream_clean_opensky(raw_stream: DataFrame, prefixes: DataFrame, aircraft: DataFrame, periods_raw: DataFrame,
                         cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned observed flights from a stream of raw rows (same rules and columns as batch)."""
    return cleaning.clean_opensky_flights(raw_stream, prefixes, aircraft, periods_raw, cfg)


def stream_clean_eurocontrol(raw_stream: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned filed/flown flights from a stream of raw rows (same rules and columns as batch)."""
    return cleaning.clean_eurocontrol_flights(raw_stream, prefixes, aircraft, cfg)


def stream_monthly_flight_counts(cleaned_stream: DataFrame) -> DataFrame:
    """Running flights per route and month (late rows included)."""
    return traffic.monthly_departures_all_origins(cleaned_stream)


def stream_delays_by_route(cleaned_stream: DataFrame) -> DataFrame:
    """Running yearly delay means per route and cohort."""
    return delays.delays_by_route(cleaned_stream)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a row stream to a Parquet table, exactly once per micro-batch."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    return _trigger(writer, available_now, processing_time).start()


def snapshot_writer(table_dir: str, keep: int = 2) -> Callable[[DataFrame], None]:
    """A function that writes each DataFrame it gets as the next ``version=<n>`` under ``table_dir``.

    Each snapshot is written to a hidden staging folder and renamed into place,
    so readers never see a half-written version, and numbered after the latest one
    there, whichever run or checkpoint that came from. One writer at a time may work on
    a table. Of its own versions only the latest ``keep`` stay; those of earlier writers are left alone.
    """
    written: list = []

    def write(snapshot: DataFrame) -> None:
        sc = snapshot.sparkSession.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        staging = f"{table_dir}/_staging-{uuid.uuid4().hex[:12]}"
        snapshot.write.parquet(staging)
        table = hadoop_path(table_dir)
        fs = table.getFileSystem(sc._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(table)]
        latest = max((int(name.split("=")[1]) for name in names if name.startswith(f"{VERSION}=")), default=-1)
        final = hadoop_path(f"{table_dir}/{VERSION}={latest + 1}")
        if not fs.rename(hadoop_path(staging), final):
            raise RuntimeError(f"could not move snapshot {staging} into place")
        written.append(final)
        while len(written) > keep:
            fs.delete(written.pop(0), True)

    return write


def keep_aggregate_current(aggregate: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                           processing_time: str | None = None, keep: int = 2) -> StreamingQuery:
    """Maintain a streaming aggregation's complete result as snapshots under ``table_dir`` (see :func:`snapshot_writer`).

    A new checkpoint deals its state into at most :data:`STATE_PARTITIONS` partitions; an existing one keeps its number.
    """
    write = snapshot_writer(table_dir, keep)
    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, _: write(batch)))
    conf, setting = aggregate.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    conf.set(setting, str(min(int(before), STATE_PARTITIONS)))
    try:
        return _trigger(writer, available_now, processing_time).start()  # the query keeps the settings it starts with
    finally:
        conf.set(setting, before)


def read_current_aggregate(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The latest complete snapshot written by :func:`keep_aggregate_current`."""
    versions = spark.read.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])).parquet(table_dir)
    latest = versions.agg(F.max(VERSION).alias(VERSION))
    return versions.join(F.broadcast(latest), VERSION).select(*[f.name for f in schema.fields])
