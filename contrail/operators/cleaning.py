"""Cleaning of the two raw flight feeds.

Both cleanings are narrow: filters, two semi joins against broadcast lookups
and, for the sensor feed, one equi-join against the broadcast period calendar.
None of them shuffles the flights, and the eligibility filters on the origin
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import (
    EUROCONTROL_FILE_TAG,
    OPENSKY_FILE_TAG,
    file_tag,
    parse_eurocontrol_time,
    parse_opensky_time,
    seconds_between,
)
from contrail.operators.eligibility import keep_eligible
from contrail.operators.periods import covid_flag, tag_periods
from contrail.schemas import CLEANED_DELAY_COLUMNS, CLEANED_FLIGHT_COLUMNS


def opensky_with_times(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                       cfg: StudyConfig = DEFAULT_CONFIG, whole_end_day: bool = False) -> DataFrame:
    """Eligible sensor-feed rows with parsed times and derived columns; raw columns kept.

    Adds ``firstseen``/``lastseen`` as timestamps, ``time_difference`` (seconds),
    ``filename`` (the file's date range tag) and ``is_during_covid``.
    """
    kept = keep_eligible(raw, prefixes, aircraft, cfg)
    return (kept
            .withColumns({"firstseen": parse_opensky_time("firstseen"),
                          "lastseen": parse_opensky_time("lastseen")})
            .withColumns({"time_difference": seconds_between("firstseen", "lastseen"),
                          "filename": file_tag("source_file", OPENSKY_FILE_TAG),
                          "is_during_covid": covid_flag("firstseen", cfg, whole_end_day)}))


def clean_opensky_flights(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                          periods_raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                          whole_end_day: bool = False, overlap: str = "all") -> DataFrame:
    """Eligible observed flights, tagged with the COVID window and lockdown periods.

    One row per kept raw row and matching period (repeats kept); a flight in no
    period gets one row with ``lockdown_name = ''``. ``whole_end_day`` makes
    every end date include its whole day; ``overlap='latest'`` gives exactly
    one row per kept raw row.
    """
    flights = opensky_with_times(raw, prefixes, aircraft, cfg, whole_end_day)
    tagged = tag_periods(flights, periods_raw, "firstseen", "lockdown_name", whole_end_day, overlap)
    return tagged.select(*CLEANED_FLIGHT_COLUMNS)


def eurocontrol_with_delays(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                            cfg: StudyConfig = DEFAULT_CONFIG, inbound: bool = False) -> DataFrame:
    """Eligible filed/flown rows with parsed times and delays; raw columns kept.

    Adds ``origin``, ``destination``, ``typecode``, the four parsed times,
    ``actual_departure``, ``filed_time_difference``, ``delay_departure``,
    ``delay_arrival`` (seconds, negative when early), ``filename`` (file month)
    and ``is_during_covid`` (on the actual departure). ``inbound`` keeps flights into
    the study country instead: the same rules with origin and destination swapped.
    """
    named = raw.withColumns({"origin": F.col("adep"), "destination": F.col("ades"),
                             "typecode": F.col("ac_type")})
    if inbound:
        kept = keep_eligible(named, prefixes, aircraft, cfg, origin="destination", destination="origin")
    else:
        kept = keep_eligible(named, prefixes, aircraft, cfg)
    times = kept.withColumns({
        "filed_off_block": parse_eurocontrol_time("filed_off_block_time"),
        "filed_arrival": parse_eurocontrol_time("filed_arrival_time"),
        "actual_off_block": parse_eurocontrol_time("actual_off_block_time"),
        "actual_arrival": parse_eurocontrol_time("actual_arrival_time"),
    })
    return times.withColumns({
        "actual_departure": F.col("actual_off_block"),
        "filed_time_difference": seconds_between("filed_off_block", "filed_arrival"),
        "delay_departure": seconds_between("filed_off_block", "actual_off_block"),
        "delay_arrival": seconds_between("filed_arrival", "actual_arrival"),
        "filename": file_tag("source_file", EUROCONTROL_FILE_TAG),
        "is_during_covid": covid_flag("actual_off_block", cfg),
    })


def clean_eurocontrol_flights(raw: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                              cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible filed/flown flights with delays and filed duration; one row per kept raw row."""
    return eurocontrol_with_delays(raw, prefixes, aircraft, cfg).select(*CLEANED_DELAY_COLUMNS)
