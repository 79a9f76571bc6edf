"""Rows in order within a key, such as the flights of an airframe, also where one key holds most rows.

A window over a whole key puts all its rows into one task. Here each key is cut into chunks in order
(months, say): a window looks back within the chunk, and a small table with one row per key and chunk
carries what lies before it. A placeholder key with a third of the feed is then spread over all chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.periods import utc_date
from contrail.session import stored


def month_number(ts: str | Column) -> Column:
    """Months since year 0 of a timestamp in UTC; chunks of equal length for times."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day)


def last_before(df: DataFrame, key: str, chunk: str, order: list[str], value: Column, name: str,
                current: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL in an earlier row of the same ``key``.

    ``order`` must tell all rows of a key apart and agree with ``chunk``; its columns are compared in turn,
    ascending, NULLs first. ``current`` counts the row itself as well. The rows are needed three times,
    so they are written to the shared checkpoint folder first.
    """
    valued = stored(df.withColumn("_value", value), "sequence")
    position = F.struct(*order)
    ends = (valued.where(F.col("_value").isNotNull()).groupBy(key, chunk)
            .agg(F.max_by("_value", position).alias("_end")))
    # Chunks without any value need what was carried past them, too.
    chunks = valued.select(key, chunk).distinct().join(ends, [key, chunk], "left")
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(key, chunk, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    return (valued.withColumn("_within", F.last("_value", ignorenulls=True).over(within))
            .join(carried, [key, chunk], "left")
            .withColumn(name, F.coalesce("_within", "_carried"))
            .drop("_value", "_within", "_carried"))


def numbered(df: DataFrame, key: str, chunk: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's number within its ``key``, from 1, in ``order`` (see :func:`last_before`)."""
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, chunk, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(key, chunk).orderBy(*order)
    return (df.withColumn("_number", F.row_number().over(within)).join(before, [key, chunk])
            .withColumn(name, F.col("_before") + F.col("_number")).drop("_number", "_before"))
