"""contrail: a Spark-native study of flight traffic, flight times and delays.

Two raw flight feeds (sensor-observed flights and air-traffic-management
filed/flown flights) are cleaned into eligible passenger flights leaving the
Netherlands for the study region, tagged with the COVID window and named
lockdown periods, and summarised into traffic, duration and delay reports.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so the same code runs on a laptop or a cluster.
"""

from contrail.config import DEFAULT_CONFIG, StudyConfig

__all__ = ["DEFAULT_CONFIG", "StudyConfig"]
