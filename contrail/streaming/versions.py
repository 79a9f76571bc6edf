"""Keep the current version of each record while originals and corrections arrive in any order.

Every micro-batch adds its own latest versions to a table; nothing is rewritten. Reading picks the latest
version of each record from all of them. As that choice does not depend on the order, neither late
originals nor a micro-batch written twice after a failure change it, and no record is forgotten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.streaming.flights import _trigger


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row of each ``key`` with the greatest ``version``, in plain text order; repeats collapse before the shuffle."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*df.columns), version).alias("_row")).select("_row.*")


def keep_versions(stream: DataFrame, table_dir: str, checkpoint_dir: str, key: str = "ectrl_id", version: str = "source_file",
                  available_now: bool = True, processing_time: str | None = None,
                  afterwards: Callable[[], None] | None = None) -> StreamingQuery:
    """Add the latest versions of each micro-batch to the Parquet table ``table_dir``, then call ``afterwards``."""

    def add(batch: DataFrame, _: int) -> None:
        latest_versions(batch, key, version).write.mode("append").parquet(table_dir)
        if afterwards:
            afterwards()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return _trigger(writer, available_now, processing_time).start()


def read_current_versions(spark: SparkSession, table_dir: str, schema: T.StructType, key: str = "ectrl_id",
                          version: str = "source_file") -> DataFrame:
    """One row per ``key`` as of the last finished micro-batch of :func:`keep_versions`."""
    return latest_versions(spark.read.schema(schema).parquet(table_dir), key, version)
