"""Built-in Spark expressions for the study's text formats.

Raw feeds carry times as text. Malformed values (impossible dates, other
layouts, empty text) become NULL rather than failing the job; only the small
period calendar is parsed strictly, because a wrong period silently mislabels
every flight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of sensor-feed times: 'yyyy-MM-dd HH:mm:ss' with an optional '+00:00' suffix.
OPENSKY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?\z"
# Layout of air-traffic-management times: 'dd-MM-yyyy HH:mm:ss'.
EUROCONTROL_TIME_PATTERN = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"
# Period calendar dates: 'dd/MM/yyyy'.
DAY_MONTH_YEAR_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"

# File-path tokens that name a delivered file's date range or month.
OPENSKY_FILE_TAG = r"flightlist_(\d{8}_\d{8})"
EUROCONTROL_FILE_TAG = r"Flights_(\d{4}_\d{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc(text: Column, layout: str) -> Column:
    """Parse ``text`` laid out as ``layout`` as a UTC instant, independent of the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(layout + "XXX"))


def parse_opensky_time(c: str | Column) -> Column:
    """Sensor-feed time as a UTC timestamp; surrounding spaces ignored, anything else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(OPENSKY_TIME_PATTERN), _utc(F.substring(text, 1, 19), "yyyy-MM-dd HH:mm:ss"))


def parse_eurocontrol_time(c: str | Column) -> Column:
    """Air-traffic-management time ('dd-MM-yyyy HH:mm:ss', UTC); anything else NULL."""
    text = _col(c)
    return F.when(text.rlike(EUROCONTROL_TIME_PATTERN), _utc(text, "dd-MM-yyyy HH:mm:ss"))


def parse_day_month_year(c: str | Column, what: str = "date") -> Column:
    """Strict 'dd/MM/yyyy' to a date; a malformed value raises an error."""
    text = _col(c)
    parsed = F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(text, F.lit("NULL"))))).otherwise(parsed)


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC of a date column, or of a literal 'yyyy-MM-dd' string."""
    if isinstance(day, str):
        return F.to_timestamp(F.lit(day + " 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return _utc(F.date_format(day, "yyyy-MM-dd"), "yyyy-MM-dd")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in whole seconds (each side cut to seconds first); NULL if a side is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def file_tag(path: str | Column, pattern: str) -> Column:
    """First group of ``pattern`` in a file path, or '' when the path has none."""
    return F.regexp_extract(_col(path), pattern, 1)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a calendar month as a date."""
    return F.make_date(_col(year), _col(month), F.lit(1))
