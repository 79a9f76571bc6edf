"""What resubmitted flight records change in a published report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators.cleaning import eurocontrol_with_delays
from contrail.operators.traffic import YM, with_year_month

RESUBMITTED = "_resubmitted"
EDITIONS = ("before", "after")
FIGURES = ("flights", "avg_delay_departure", "avg_delay_arrival")


def both_editions(raw: DataFrame) -> DataFrame:
    """The record that each edition chose for every flight id, with ``edition`` and whether the choice was ``replaced``.

    The first edition knows original files only, the second all; each takes the record of the greatest
    ``source_file``. Both choices come from one aggregation, which drops repeated rows before its shuffle.
    """
    record, original = F.struct(*raw.columns), ~F.contains(F.col("source_file"), F.lit(RESUBMITTED))
    chosen = raw.groupBy(F.col("ectrl_id").alias("id")).agg(
        F.max_by(record, F.when(original, F.col("source_file"))).alias("before"), F.max_by(record, "source_file").alias("after"))
    replaced = ~F.col("before.source_file").eqNullSafe(F.col("after.source_file"))
    rows = F.array(*[F.struct(F.lit(e).alias("edition"), F.col(e).alias("record")) for e in EDITIONS])
    return (chosen.select(replaced.alias("replaced"), F.explode(rows).alias("row")).where("row.record IS NOT NULL")
            .select("replaced", "row.edition", "row.record.*"))


def compare_editions(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights and mean delays per origin and month in both editions, and how many flights were replaced."""
    flights = eurocontrol_with_delays(both_editions(raw), prefixes, aircraft, cfg)
    dated = with_year_month(flights.where(F.col("actual_departure").isNotNull()), "actual_departure")

    def figures(edition: str) -> list[Column]:
        own = F.col("edition") == edition
        return [F.count_if(own).alias(f"flights_{edition}"),
                *[F.avg(F.when(own, F.col(d))).alias(f"avg_{d}_{edition}") for d in ("delay_departure", "delay_arrival")]]

    counted = dated.groupBy("origin", *YM).agg(
        *[c for e in EDITIONS for c in figures(e)], F.count_distinct(F.when(F.col("replaced"), F.col("ectrl_id"))).alias("replaced_flights"))
    return counted.select("origin", *YM, *[f"{figure}_{e}" for figure in FIGURES for e in EDITIONS], "replaced_flights")


def published_month() -> Column:
    """Name of a month's part of the published report."""
    return F.format_string("%04d-%02d", "year", "month").alias("published_month")


def edition(log: DataFrame, name: str, with_empty: bool = False) -> DataFrame:
    """The report as published in one edition, from :func:`compare_editions`; ``with_empty`` keeps groups without flights."""
    rows = log.select("origin", *YM, *[F.col(f"{figure}_{name}").alias(figure) for figure in FIGURES], published_month())
    return rows if with_empty else rows.where("flights > 0")
