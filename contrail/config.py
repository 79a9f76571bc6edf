"""Study parameters.

Every constant of the study is a field of :class:`StudyConfig`, so a caller can
run the same jobs for another country, period or seat threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

# Dutch fields left out as origins: military, gliding and small general-aviation airfields.
EXCLUDED_ORIGINS = (
    "EHVK", "EHDB", "EHDP", "EHGR", "EHDS", "EHND",
    "EHMZ", "EHDR", "EHHV", "EHLW", "EHWO", "EHOW",
)

# Dutch origins reported month by month in the traffic suite.
REPORTED_ORIGINS = ("EHAM", "EHEH", "EHRD")

# Destinations of the ten Amsterdam routes whose monthly flight time is reported.
REPORTED_DESTINATIONS = (
    "LFPG", "EGLL", "EIDW", "EKCH", "EDDM", "LEBL", "EDDF", "LEMD", "LIRF", "ESSA",
)


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the study; the defaults describe Dutch departures 2019-2022."""

    origin_prefix: str = "EH"
    excluded_origins: tuple[str, ...] = EXCLUDED_ORIGINS
    min_seats: int = 20
    covid_start: str = "2020-01-17"
    covid_end: str = "2022-05-30"
    max_duration_seconds: int = 64800
    reported_origins: tuple[str, ...] = REPORTED_ORIGINS
    hub: str = "EHAM"
    reported_destinations: tuple[str, ...] = REPORTED_DESTINATIONS
    baseline_year: int = 2019
    baseline_start: str = "2019-01-01"
    study_end: str = "2022-11-30"
    top_destinations: int = 10

    @property
    def reported_routes(self) -> tuple[tuple[str, str], ...]:
        return tuple((self.hub, d) for d in self.reported_destinations)


DEFAULT_CONFIG = StudyConfig()
