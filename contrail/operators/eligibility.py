"""Which flights the study keeps.

A flight is kept when it leaves an airport of the study country (its ICAO code
starts with the country prefix) that is not one of the excluded airfields, lands
in the study region (the first two letters of the destination are a listed
region prefix), lands elsewhere than it started, and flies an aircraft type with
at least the minimum number of seats. A NULL fails every test and matching is
exact, so codes with stray spaces or lower case are not kept.

Both feeds use these rules on their own column names. The lookups are joined
as semi joins, which never duplicate a flight even when a lookup row repeats;
Spark broadcasts them as long as they are below its size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig

# Rule names in the order they are applied.
RULES = ("origin_prefix", "exclude_origins", "destination_region", "different_airports", "passenger_aircraft")


def origin_in_country(origin: Column, cfg: StudyConfig) -> Column:
    return origin.startswith(cfg.origin_prefix)


def origin_not_excluded(origin: Column, cfg: StudyConfig) -> Column:
    return ~origin.isin(list(cfg.excluded_origins))


def different_airports(origin: Column, destination: Column) -> Column:
    return origin != destination


def region_prefixes_list(prefixes: DataFrame, distinct: bool = False) -> DataFrame:
    """Listed region prefixes as ``_prefix``; ``distinct`` for joins that must not multiply rows."""
    out = prefixes.select(F.col("ICAO").alias("_prefix")).where(F.col("_prefix").isNotNull())
    return out.distinct() if distinct else out


def passenger_codes(aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, distinct: bool = False) -> DataFrame:
    """Type codes with at least ``cfg.min_seats`` seats as ``_code``."""
    out = aircraft.where(F.col("Passengers") >= cfg.min_seats).select(F.col("Code").alias("_code"))
    return out.distinct() if distinct else out


def keep_eligible(df: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                  cfg: StudyConfig = DEFAULT_CONFIG, origin: str = "origin",
                  destination: str = "destination", typecode: str = "typecode") -> DataFrame:
    """Rows of ``df`` that pass all eligibility rules; columns unchanged."""
    o, d, t = F.col(origin), F.col(destination), F.col(typecode)
    kept = df.where(origin_in_country(o, cfg) & origin_not_excluded(o, cfg) & different_airports(o, d))
    region, codes = region_prefixes_list(prefixes), passenger_codes(aircraft, cfg)
    kept = kept.join(region, F.substring(d, 1, 2) == region["_prefix"], "left_semi")
    return kept.join(codes, t == codes["_code"], "left_semi")


def with_rule_flags(df: DataFrame, prefixes: DataFrame, aircraft: DataFrame,
                    cfg: StudyConfig = DEFAULT_CONFIG, origin: str = "origin",
                    destination: str = "destination", typecode: str = "typecode") -> DataFrame:
    """``df`` plus one boolean per rule (``rule_<name>``), never NULL; no row is dropped."""
    o, d, t = F.col(origin), F.col(destination), F.col(typecode)
    region, codes = region_prefixes_list(prefixes, distinct=True), passenger_codes(aircraft, cfg, distinct=True)
    flagged = (df.join(region, F.substring(d, 1, 2) == region["_prefix"], "left")
                 .join(codes, t == codes["_code"], "left"))
    rules = {
        "origin_prefix": origin_in_country(o, cfg),
        "exclude_origins": origin_not_excluded(o, cfg),
        "destination_region": F.col("_prefix").isNotNull(),
        "different_airports": different_airports(o, d),
        "passenger_aircraft": F.col("_code").isNotNull(),
    }
    return (flagged.withColumns({f"rule_{k}": F.coalesce(v, F.lit(False)) for k, v in rules.items()})
                   .drop("_prefix", "_code"))
