"""Column expressions shared by the operators: time parsing, file tags, calendar fields."""

from contrail.functions.columns import (
    epoch_seconds,
    file_tag,
    month_start,
    parse_day_month_year,
    parse_eurocontrol_time,
    parse_opensky_time,
    seconds_between,
    utc_midnight,
)

__all__ = [
    "epoch_seconds",
    "file_tag",
    "month_start",
    "parse_day_month_year",
    "parse_eurocontrol_time",
    "parse_opensky_time",
    "seconds_between",
    "utc_midnight",
]
