"""Incremental versions of the cleaning and of the running reports, on Structured Streaming."""

from contrail.streaming.flights import (
    append_to_table,
    keep_aggregate_current,
    read_current_aggregate,
    read_delivered_stream,
    read_flight_files,
    stream_clean_eurocontrol,
    stream_clean_opensky,
    stream_delays_by_route,
    stream_monthly_flight_counts,
)

__all__ = [
    "append_to_table",
    "keep_aggregate_current",
    "read_current_aggregate",
    "read_delivered_stream",
    "read_flight_files",
    "stream_clean_eurocontrol",
    "stream_clean_opensky",
    "stream_delays_by_route",
    "stream_monthly_flight_counts",
]
