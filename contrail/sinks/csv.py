"""CSV report writers.

Reports are CSV folders with a header in every part file. Quotes inside
values are doubled (``escape='"'``) so other CSV tools read them back; NULL
is an empty field and an empty string is ``""``. Leading and trailing spaces
are kept (Spark's CSV writer trims them by default), because codes such as
``'EHAM '`` are distinct values in the study.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from contrail.session import side_by_side

CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with header; by default fail if ``path`` exists, leaving it unchanged."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Add part files for ``df`` to a CSV folder, leaving earlier part files untouched."""
    write_csv(df, path, mode="append")


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small aggregate as a folder holding exactly one CSV data file with header.

    The final aggregation still runs in parallel; only the already-reduced
    rows are gathered into one writing task.
    """
    write_csv(df.repartition(1), path, mode)


def write_by_key(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """Write one subfolder ``key=value`` per key value; files inside hold the other columns."""
    df.write.mode(mode).partitionBy(*keys).options(**CSV_OPTIONS).csv(path)


def write_split_by_name(df: DataFrame, out_dir: str, name_col: str, mode: str = "errorifexists") -> list[str]:
    """Write one CSV folder ``out_dir/<name>`` per value of ``name_col``, all in one job; returns the names.

    Rows are written once, split by the name column, and the ``<name_col>=<name>`` folders are then
    renamed to ``<name>``; the files keep every other column. With ``mode="append"`` existing folders
    take the new part files beside their own; otherwise any existing one is an error, and nothing is
    written. Other modes are refused, because reports are never replaced in place.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError(f"mode must be 'errorifexists' or 'append', not {mode!r}")
    spark = df.sparkSession
    staging = f"{out_dir}/_split-{uuid.uuid4().hex[:12]}"
    write_by_key(df, staging, [name_col])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staging_path, fs = _fs(spark, staging)
    prefix = f"{name_col}="
    try:
        folders = {unquote(s.getPath().getName()[len(prefix):]): s.getPath() for s in fs.listStatus(staging_path)
                   if s.isDirectory() and s.getPath().getName().startswith(prefix)}
        existing = {name for name in folders if fs.exists(path(f"{out_dir}/{name}"))}
        if existing and mode == "errorifexists":
            raise FileExistsError(", ".join(f"{out_dir}/{name}" for name in sorted(existing)))
        for name, folder in folders.items():
            target = path(f"{out_dir}/{name}")
            # Renaming onto an existing folder would nest the new one in it.
            moves = ([(f.getPath(), path(target, f.getPath().getName())) for f in fs.listStatus(folder)]
                     if name in existing else [(folder, target)])
            for source, destination in moves:
                if not fs.rename(source, destination):
                    raise OSError(f"could not move {source} to {destination}")
    finally:
        fs.delete(staging_path, True)
    return sorted(folders)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def compact_folder(spark: SparkSession, folder: str, target_file: str) -> str:
    """Merge one report folder as :func:`compact_folders` does; returns ``target_file``."""
    compact_folders(spark, {folder: target_file})
    return target_file


def compact_folders(spark: SparkSession, targets: dict[str, str]) -> None:
    """Merge each report folder's part files into one CSV file with a single header; ``targets`` names the files.

    Columns are aligned by header name, in the order of the first part; a part with
    other columns is an error. Values stay as written. Marker files such as ``_SUCCESS`` and
    header-only parts contribute nothing. The folders are left unchanged, and so is a target that
    already exists, which is an error too.
    """
    from contrail.sources.csv import read_csv_by_header, read_headers

    for target_file in targets.values():
        target, fs = _fs(spark, target_file)
        if fs.exists(target):
            raise FileExistsError(target_file)
    headers = read_headers(spark, list(targets))

    def compact(folder: str) -> None:
        target, fs = _fs(spark, targets[folder])
        place = _fs(spark, folder)[0].toUri().getPath().rstrip("/") + "/"
        own = {file: header for file, header in headers.items() if urlsplit(file).path.startswith(place)}
        staging = f"{targets[folder]}.staging-{uuid.uuid4().hex[:12]}"
        write_single_csv(read_csv_by_header(spark, folder, own), staging)
        staging_path, _ = _fs(spark, staging)
        part = next(s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-"))
        if not fs.rename(part, target):
            raise OSError(f"could not move {part} to {targets[folder]}")
        fs.delete(staging_path, True)

    side_by_side(compact, targets)
