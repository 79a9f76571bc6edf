"""A cleaned-flights table split by delivered file, where re-cleaning a file replaces only its part."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import CLEANED_FLIGHTS


def replace_file_partitions(cleaned: DataFrame, table_dir: str, key: str = "filename",
                            value: str | None = None) -> None:
    """Write ``cleaned`` into ``table_dir`` split by ``key``, replacing only the key values it holds.

    Dynamic partition overwrite rewrites exactly the partitions present in
    ``cleaned``; every other delivered file's rows stay as they are, so a rerun
    of one month neither doubles nor drops rows elsewhere. Name the ``value`` being
    replaced, so that its old rows also go when the new result is empty.
    """
    if value is not None and cleaned.isEmpty():
        folder = quote(value, safe="") or "__HIVE_DEFAULT_PARTITION__"
        cleaned.drop(key).write.mode("overwrite").parquet(f"{table_dir}/{key}={folder}")
        return
    (cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(table_dir))


def read_file_partitioned(spark: SparkSession, table_dir: str, key: str = "filename") -> DataFrame:
    """The table written by :func:`replace_file_partitions`, columns in cleaned order.

    An empty file tag is stored as the default (NULL) partition and read back as ''.
    """
    df = spark.read.schema(CLEANED_FLIGHTS).parquet(table_dir)
    return df.withColumn(key, F.coalesce(F.col(key), F.lit(""))).select(*CLEANED_FLIGHTS.fieldNames())
