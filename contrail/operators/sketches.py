"""Delay quantiles for any period from small daily summaries, without reading the flights again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.periods import utc_date

DELAYS = ("delay_departure", "delay_arrival")
# Size of a summary: with this one, ranks are off by about 0.2 % after any number of merges.
PRECISION = 2_000


def daily_delay_summaries(delays: DataFrame) -> DataFrame:
    """Per ``origin`` and UTC ``day`` of departure the number of flights and a KLL sketch of each delay.

    A sketch holds the delays themselves while they are few, and a sample with bounded error beyond.
    Flights without an actual departure are left out.
    """
    return (delays.where(F.col("actual_departure").isNotNull())
            .groupBy("origin", utc_date("actual_departure").alias("day"))
            .agg(F.count(F.lit(1)).alias("flights"), *[F.kll_sketch_agg_bigint(d, PRECISION).alias(d) for d in DELAYS]))


def delay_quantiles(summaries: DataFrame, days: DataFrame) -> DataFrame:
    """Median and 90th percentile of the delays per ``period`` and origin; ``days`` has a row per period and day in it."""
    merged = (summaries.join(days.distinct(), "day").groupBy("period", "origin")
              .agg(F.sum("flights").alias("flights"), *[F.kll_merge_agg_bigint(d, PRECISION).alias(d) for d in DELAYS]))
    return merged.select("period", "origin", "flights", *[
        F.when(F.kll_sketch_get_n_bigint(d) > 0, F.kll_sketch_get_quantile_bigint(d, F.lit(share))).alias(f"p{share * 100:.0f}_{d}")
        for d in DELAYS for share in (0.5, 0.9)])
