"""Named periods (lockdowns) and the COVID window.

A period ``[start_date, end_date]`` is given as two calendar days. As in the
study's definition, both bounds are read as 00:00 UTC, so a flight at 00:00 on
the end day is inside and one a second later is outside; ``whole_end_day``
admits the whole last day instead. Periods may share a day or overlap: by
default a flight gets one row per matching period, and ``overlap="latest"``
keeps only the period with the latest start (ties to the greater name).

Tagging is an equi-join on the flight's UTC day and on whether the flight
starts exactly at midnight, against a calendar with one row per period day.
The calendar grows with the periods' total length, not with the flights, and
Spark broadcasts it below its size limit; past it the join is a plain shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import epoch_seconds, parse_day_month_year, utc_midnight

SECONDS_PER_DAY = 86400


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(epoch_seconds(t) / SECONDS_PER_DAY).cast("int"))


def at_midnight(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(epoch_seconds(t), F.lit(SECONDS_PER_DAY)) == 0


def parse_periods(raw: DataFrame) -> DataFrame:
    """``lockdown_name`` kept exactly, ``start_date`` and ``end_date`` as dates; malformed dates fail."""
    return raw.select(
        "lockdown_name",
        parse_day_month_year("start_date", "start_date").alias("start_date"),
        parse_day_month_year("end_date", "end_date").alias("end_date"),
    )


def period_calendar(raw: DataFrame, whole_end_day: bool = False, overlap: str = "all") -> DataFrame:
    """One row per (day, at_midnight, period) saying which periods a flight starting then falls in.

    Columns: ``_cal_day`` date, ``_cal_midnight`` boolean, ``_cal_name`` string.
    """
    if overlap not in ("all", "latest"):
        raise ValueError("overlap must be 'all' or 'latest'")
    # A period that ends before it starts holds no day; sequence() would count it backwards.
    days = parse_periods(raw).where("start_date <= end_date").select(
        "lockdown_name", "start_date", "end_date",
        F.explode(F.sequence("start_date", "end_date")).alias("_cal_day"))
    # A time after midnight on the end day is inside only when the whole end day counts.
    after_midnight_ok = F.lit(True) if whole_end_day else (F.col("_cal_day") < F.col("end_date"))
    flags = F.when(after_midnight_ok, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    cal = days.select("_cal_day", F.explode(flags).alias("_cal_midnight"),
                      F.col("lockdown_name").alias("_cal_name"), "start_date")
    if overlap == "latest":
        cal = (cal.groupBy("_cal_day", "_cal_midnight")
                  .agg(F.max(F.struct("start_date", "_cal_name")).alias("_w"))
                  .select("_cal_day", "_cal_midnight", F.col("_w._cal_name").alias("_cal_name")))
    return cal.select("_cal_day", "_cal_midnight", "_cal_name")


def tag_periods(df: DataFrame, periods_raw: DataFrame, ts: str = "firstseen",
                name: str = "lockdown_name", whole_end_day: bool = False, overlap: str = "all") -> DataFrame:
    """Add ``name``: the matching period's name, or '' outside every period (one row per match)."""
    cal = period_calendar(periods_raw, whole_end_day, overlap)
    keyed = df.withColumns({"_day": utc_date(ts), "_midnight": at_midnight(ts)})
    joined = keyed.join(cal, (keyed["_day"] == cal["_cal_day"]) & (keyed["_midnight"] == cal["_cal_midnight"]), "left")
    return (joined.withColumn(name, F.coalesce(F.col("_cal_name"), F.lit("")))
                  .drop("_day", "_midnight", "_cal_day", "_cal_midnight", "_cal_name"))


def covid_flag(ts: str | Column, cfg: StudyConfig = DEFAULT_CONFIG, whole_end_day: bool = False) -> Column:
    """True when start <= ts <= end (00:00 UTC bounds); NULL time gives False."""
    t = F.col(ts) if isinstance(ts, str) else ts
    start = utc_midnight(cfg.covid_start)
    if whole_end_day:
        inside = (t >= start) & (t < utc_midnight(cfg.covid_end) + F.expr("INTERVAL 1 DAY"))
    else:
        inside = (t >= start) & (t <= utc_midnight(cfg.covid_end))
    return F.coalesce(inside, F.lit(False))


def lockdown_flag(name: str = "lockdown_name") -> Column:
    """True inside a lockdown; an empty or NULL name (as read back from CSV) is outside."""
    return F.coalesce(F.col(name), F.lit("")) != ""
