"""Readers of delivered CSV files and of written reports.

No reader infers a schema. Feed files are bound to their columns by header
name. Deliveries change their layout over the years, so files are grouped by
their header, each group is read once with its own column order, and the groups
are united by name. Every column the study needs must be present in each file;
Spark checks the headers again while reading (``enforceSchema=false``), so no file
is ever read by position.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas
from contrail.functions.columns import (
    EUROCONTROL_FILE_TAG,
    OPENSKY_FILE_TAG,
    file_tag,
    parse_day_month_year,
    parse_eurocontrol_time,
    parse_opensky_time,
)
from contrail.operators.periods import utc_midnight


def _file_path():
    """Path of the file each row was read from."""
    return F.col("_metadata.file_path")


def read_headers(spark: SparkSession, paths: str | list[str]) -> dict[str, tuple[str, ...]]:
    """Column names of every CSV file under ``paths`` by file, from the files' first lines.

    One distributed job looks at all files, a task each, and stops after the first line. Files without a
    line are left out. Only names come to the driver, one short list per file.
    """

    def first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return  # the rest of the file is not read

    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # With an opening cost as large as a partition, no two files share a task.
    cost, size = "spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    before = spark.conf.get(cost)
    spark.conf.set(cost, size)
    try:
        first = lines.mapInArrow(first_row, lines.schema).where("file_block_start = 0").collect()
    finally:
        spark.conf.set(cost, before)
    return {unquote(row.file_path): tuple(next(csv.reader([row.value.removeprefix("\ufeff")]), ())) for row in first}


def _read_layouts(spark: SparkSession, paths: str | list[str], read: Callable[[list[str], str | list[str]], DataFrame],
                  headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Call ``read`` with each distinct header and the files that carry it; stack the results by name."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, header in sorted((read_headers(spark, paths) if headers is None else headers).items()):
        groups[header].append(file)
    if len(groups) <= 1:
        return read(list(next(iter(groups), ())), paths)
    return reduce(DataFrame.unionByName, [read(list(header), group) for header, group in groups.items()])


def _typed_by_header(header: list[str], declared: T.StructType, rename=lambda n: n) -> T.StructType:
    types = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in types if n not in {rename(h) for h in header}]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; found {header}")
    return T.StructType([T.StructField(h, types.get(rename(h), T.StringType())) for h in header])


def _read_checked(spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    return (spark.read.schema(schema)
            .options(header="true", enforceSchema="false", sep=sep, escape='"')
            .csv(paths))


def read_opensky_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw flight-list files: origin, destination, typecode, parsed firstseen/lastseen, file date tag."""
    return read_raw_csv(spark, paths, "opensky").select(
        "origin", "destination", "typecode",
        parse_opensky_time("firstseen").alias("firstseen"),
        parse_opensky_time("lastseen").alias("lastseen"),
        file_tag("source_file", OPENSKY_FILE_TAG).alias("filename"))


def feed_column_name(header_name: str) -> str:
    """Provider column name to ours: lower case, runs of spaces and brackets as one '_'."""
    return re.sub(r"[^0-9a-z]+", "_", header_name.lower()).strip("_")


def read_eurocontrol_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw monthly files (column names with spaces): id, airports, type, four parsed times, file month tag."""
    return read_raw_csv(spark, paths, "eurocontrol").select(
        "ectrl_id", F.col("adep").alias("origin"), F.col("ades").alias("destination"),
        F.col("ac_type").alias("typecode"),
        parse_eurocontrol_time("filed_off_block_time").alias("filed_off_block"),
        parse_eurocontrol_time("filed_arrival_time").alias("filed_arrival"),
        parse_eurocontrol_time("actual_off_block_time").alias("actual_off_block"),
        parse_eurocontrol_time("actual_arrival_time").alias("actual_arrival"),
        file_tag("source_file", EUROCONTROL_FILE_TAG).alias("filename"))


# Columns each feed's cleaning needs; the others are read when present and NULL otherwise.
_FEEDS = {
    "opensky": (schemas.OPENSKY_RAW, {"origin", "destination", "typecode", "firstseen", "lastseen"}),
    "eurocontrol": (schemas.EUROCONTROL_RAW, {"ectrl_id", "adep", "ades", "ac_type", "filed_off_block_time",
                                              "filed_arrival_time", "actual_off_block_time", "actual_arrival_time"}),
}


def raw_layout_schema(header: list[str], feed: str) -> T.StructType:
    """Read schema for a delivered file with ``header``: declared types bound by (normalised) name."""
    declared, needed = _FEEDS[feed]
    rename = feed_column_name if feed == "eurocontrol" else (lambda n: n)
    types = {f.name: f.dataType for f in declared.fields}
    _typed_by_header(header, T.StructType([f for f in declared.fields if f.name in needed]), rename)
    return T.StructType([T.StructField(h, types.get(rename(h), T.StringType())) for h in header])


def to_raw_layout(df: DataFrame, feed: str) -> DataFrame:
    """Columns of the raw table in its order (missing ones NULL), ``source_file`` = the file's path."""
    declared, _ = _FEEDS[feed]
    if feed == "eurocontrol":
        df = df.toDF(*[feed_column_name(h) for h in df.columns])
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in declared.fields if f.name != "source_file"], _file_path().alias("source_file"))


def read_raw_csv(spark: SparkSession, paths: str | list[str], feed: str) -> DataFrame:
    """Delivered files of ``feed`` ('opensky' or 'eurocontrol') in the raw table layout, so the
    cleaning operators apply unchanged; ``source_file`` is the path each row was read from."""
    return _read_layouts(spark, paths, lambda header, files: to_raw_layout(
        _read_checked(spark, files, raw_layout_schema(header, feed)), feed))


def read_opensky_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Flight-list files in the raw table layout (see :func:`read_raw_csv`)."""
    return read_raw_csv(spark, paths, "opensky")


def read_eurocontrol_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Monthly files in the raw table layout, provider names normalised (see :func:`read_raw_csv`)."""
    return read_raw_csv(spark, paths, "eurocontrol")


def read_region_prefixes(spark: SparkSession, path: str) -> DataFrame:
    """The ';'-separated region prefix list (byte-order mark and CRLF handled)."""
    return _read_checked(spark, path, schemas.REGION_PREFIXES, sep=";")


def read_aircraft_types(spark: SparkSession, path: str) -> DataFrame:
    """The ';'-separated aircraft seat table; doubled quotes in model names are undone."""
    return _read_checked(spark, path, schemas.AIRCRAFT_TYPES, sep=";")


def read_lockdown_periods(spark: SparkSession, path: str) -> DataFrame:
    """Named periods with both dates as 00:00 UTC timestamps; a malformed date is an error."""
    raw = _read_checked(spark, path, schemas.LOCKDOWN_PERIODS_RAW)
    return raw.select("lockdown_name",
                      utc_midnight(parse_day_month_year("start_date", "start_date")).alias("start_date"),
                      utc_midnight(parse_day_month_year("end_date", "end_date")).alias("end_date"))


def read_lockdown_periods_text(spark: SparkSession, path: str) -> DataFrame:
    """Named periods with dates as delivered ('dd/MM/yyyy' text), as the cleaning operators take them."""
    return _read_checked(spark, path, schemas.LOCKDOWN_PERIODS_RAW)


def read_cleaned_flights(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned-flights CSV folder with its declared types.

    CSV cannot tell an empty string from NULL, and the cleaning never writes
    NULL into ``filename`` or ``lockdown_name``, so both get '' back.
    """
    df = _read_checked(spark, path, schemas.CLEANED_FLIGHTS)
    return df.withColumns({"filename": F.coalesce("filename", F.lit("")),
                           "lockdown_name": F.coalesce("lockdown_name", F.lit(""))})


def read_cleaned_delays(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned filed/flown CSV folder with its declared types; ``filename`` '' restored."""
    df = _read_checked(spark, path, schemas.CLEANED_DELAYS)
    return df.withColumn("filename", F.coalesce("filename", F.lit("")))


def read_csv_by_position(spark: SparkSession, paths: list[str], names: list[str]) -> DataFrame:
    """Same-width CSV files as text, column i named ``names[i]`` whatever the headers say, stacked.

    One multi-path read, not one plan branch per file. An empty list gives no rows.
    """
    schema = schemas.all_strings(names)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(header="true", escape='"').csv(paths)


def read_matching_files(spark: SparkSession, folder: str, glob: str, schema: T.StructType) -> DataFrame:
    """Only the files of ``folder`` whose names match ``glob``, read with a declared schema."""
    return (spark.read.schema(schema)
            .options(header="true", enforceSchema="false", escape='"', pathGlobFilter=glob)
            .csv(folder))


def read_csv_by_header(spark: SparkSession, paths: str | list[str], headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """CSV files as text columns named by their header; all must have the same columns, in any order.

    ``headers`` are those of :func:`read_headers`, if already known.
    """
    return _read_layouts(
        spark, paths, lambda header, files: _read_checked(spark, files, schemas.all_strings(header)), headers)


def union_by_name(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Stack CSV files whose columns differ in order or presence, aligning values by header name.

    Each file is read with its own header; a column a file lacks is NULL in its
    rows, and values are then cast to ``schema``.
    """
    frames = [read_csv_by_header(spark, p) for p in paths]
    if not frames:
        return spark.createDataFrame([], schema)
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    for field in schema.fields:
        if field.name not in stacked.columns:
            stacked = stacked.withColumn(field.name, F.lit(None))
    return stacked.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


__all__ = [
    "feed_column_name",
    "read_aircraft_types",
    "read_cleaned_delays",
    "read_cleaned_flights",
    "read_csv_by_header",
    "read_csv_by_position",
    "read_eurocontrol_csv",
    "read_eurocontrol_raw_csv",
    "read_headers",
    "read_lockdown_periods",
    "read_lockdown_periods_text",
    "read_matching_files",
    "read_opensky_csv",
    "read_opensky_raw_csv",
    "read_raw_csv",
    "raw_layout_schema",
    "to_raw_layout",
    "read_region_prefixes",
    "union_by_name",
]
