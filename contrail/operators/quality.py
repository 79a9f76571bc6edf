"""Data-quality checks on the raw feeds and lookup maintenance reports.

Row checks run on *distinct* raw rows with their number of copies: one
grouped aggregation over all columns collapses copies map-side, so even a row
repeated across a third of the feed costs one partial count per task. The
per-row outputs (quarantine and validated tables) are rebuilt from those
groups by expanding each group into its copies in bounded chunks spread over
many tasks; copies of a row are identical, so which copy counts as the first
is not observable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.functions.columns import (
    OPENSKY_FILE_TAG,
    file_tag,
    parse_eurocontrol_time,
    parse_opensky_time,
    seconds_between,
)
from contrail.operators.eligibility import RULES, origin_in_country, origin_not_excluded, with_rule_flags
from contrail.operators.periods import utc_date

COPIES = "_copies"

OPENSKY_CHECKS = (
    "missing_origin", "missing_destination", "missing_typecode", "bad_firstseen", "bad_lastseen",
    "negative_duration", "over_18h", "code_format", "repeated_row",
)

EUROCONTROL_CHECKS = (
    "unknown_adep", "unknown_ades", "missing_type", "bad_filed_off_block", "bad_filed_arrival",
    "bad_actual_off_block", "bad_actual_arrival", "filed_arrival_not_after_off_block",
    "repeated_row", "repeated_id",
)

# Airport code: exactly four capital letters. Type designator: two to four capitals or digits.
AIRPORT_CODE_PATTERN = r"^[A-Z]{4}\z"
TYPE_CODE_PATTERN = r"^[A-Z0-9]{2,4}\z"


def copy_groups(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(groups: DataFrame, chunk: int = 100_000, parallelism: int | None = None) -> DataFrame:
    """One row per copy with ``_copy`` = 0, 1, ...; the inverse of :func:`copy_groups`.

    Groups larger than ``chunk`` are first cut into chunks that are spread
    round-robin over ``parallelism`` tasks, so no task writes a whole hot group.
    """
    n = F.col(COPIES)
    small = groups.where(n <= chunk).withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    if parallelism is None:
        parallelism = groups.sparkSession.sparkContext.defaultParallelism
    big = (groups.where(n > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
           .repartition(parallelism)
           .withColumn("_copy", F.explode(F.sequence(F.col("_chunk") * chunk,
                                                     F.least(F.col("_chunk") * chunk + chunk, n) - 1)))
           .drop("_chunk"))
    return small.unionByName(big)


def _failed(checks: dict[str, Column]) -> Column:
    """Names of the checks whose condition holds, in check order (a NULL condition does not fail)."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(empty)
                      for name, cond in checks.items()])


def _summary(flagged_groups: DataFrame, names: tuple[str, ...], counts: dict[str, Column]) -> DataFrame:
    """One row per check (zeros included): check, failed_rows."""
    counts = {name: counts[name] for name in names}
    row = flagged_groups.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in counts.items()])
    pairs = [F.struct(F.lit(name).alias("check"), F.col(name).alias("failed_rows")) for name in names]
    return row.select(F.explode(F.array(*pairs)).alias("_c")).select("_c.*")


def _rows_from_groups(groups: DataFrame, base: str, extra: dict[str, Column], raw_columns: list[str]) -> DataFrame:
    rows = expand_copies(groups)
    extras = [F.when(cond, F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
              for name, cond in extra.items()]
    failed = F.concat(F.col(base), *extras) if extras else F.col(base)
    return rows.select(*raw_columns, failed.alias("failed_checks"))


def flag_opensky_groups(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct raw sensor-feed rows with ``_copies`` and ``_base``: the checks each fails, copies aside."""
    fs, ls = parse_opensky_time("firstseen"), parse_opensky_time("lastseen")
    diff = seconds_between(fs, ls)
    o, d, t = F.col("origin"), F.col("destination"), F.col("typecode")
    checks = {
        "missing_origin": o.isNull(),
        "missing_destination": d.isNull(),
        "missing_typecode": t.isNull(),
        "bad_firstseen": fs.isNull(),
        "bad_lastseen": ls.isNull(),
        "negative_duration": diff < 0,
        "over_18h": diff >= cfg.max_duration_seconds,
        "code_format": ((o.isNotNull() & ~o.rlike(AIRPORT_CODE_PATTERN))
                        | (d.isNotNull() & ~d.rlike(AIRPORT_CODE_PATTERN))
                        | (t.isNotNull() & ~t.rlike(TYPE_CODE_PATTERN))),
    }
    return copy_groups(raw).withColumn("_base", _failed(checks))


def opensky_check_summary(groups: DataFrame) -> DataFrame:
    """Failing rows per check (zeros included) from :func:`flag_opensky_groups`."""
    counts = {name: F.sum(F.when(F.array_contains("_base", name), F.col(COPIES)))
              for name in OPENSKY_CHECKS if name != "repeated_row"}
    counts["repeated_row"] = F.sum(F.col(COPIES) - 1)
    return _summary(groups, OPENSKY_CHECKS, counts)


def opensky_check_rows(groups: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Every raw row (copies included) with its ``failed_checks``, from :func:`flag_opensky_groups`."""
    return _rows_from_groups(groups, "_base", {"repeated_row": F.col("_copy") > 0}, raw_columns)


def check_opensky_rows(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Checks of raw sensor-feed rows.

    Returns ``(rows, summary)``: every raw row (copies included) with its list
    of ``failed_checks``, and one row per check with its number of failing rows.
    """
    groups = flag_opensky_groups(raw, cfg)
    return opensky_check_rows(groups, raw.columns), opensky_check_summary(groups)


def _unknown_airport(c: str) -> Column:
    """NULL or the feed's placeholder 'ZZZZ' for an unknown airport."""
    return F.col(c).isNull() | (F.col(c) == "ZZZZ")


def flag_eurocontrol_groups(raw: DataFrame) -> DataFrame:
    """Distinct raw filed/flown rows with ``_copies``, ``_base`` (checks failed) and ``_version``.

    ``_version`` is 1 for the kept version of a flight id, the latest delivered
    one (greatest ``source_file``), and 2, 3, ... for the others.
    """
    cols = raw.columns
    times = {k: parse_eurocontrol_time(f"{k}_time") for k in
             ("filed_off_block", "filed_arrival", "actual_off_block", "actual_arrival")}
    checks = {
        "unknown_adep": _unknown_airport("adep"),
        "unknown_ades": _unknown_airport("ades"),
        "missing_type": F.col("ac_type").isNull(),
        "bad_filed_off_block": times["filed_off_block"].isNull(),
        "bad_filed_arrival": times["filed_arrival"].isNull(),
        "bad_actual_off_block": times["actual_off_block"].isNull(),
        "bad_actual_arrival": times["actual_arrival"].isNull(),
        "filed_arrival_not_after_off_block": times["filed_arrival"] <= times["filed_off_block"],
    }
    # Versions of one flight id are few (one per delivered file), so this window stays small.
    w = Window.partitionBy("ectrl_id").orderBy(*[F.col(c).desc_nulls_last() for c in ["source_file", *cols]])
    return copy_groups(raw).withColumns({"_base": _failed(checks), "_version": F.row_number().over(w)})


def eurocontrol_check_summary(groups: DataFrame) -> DataFrame:
    """Failing rows per check (zeros included) from :func:`flag_eurocontrol_groups`."""
    counts = {name: F.sum(F.when(F.array_contains("_base", name), F.col(COPIES)))
              for name in EUROCONTROL_CHECKS if name not in ("repeated_row", "repeated_id")}
    counts["repeated_row"] = F.sum(F.col(COPIES) - 1)
    counts["repeated_id"] = F.count_if(F.col("_version") > 1)
    return _summary(groups, EUROCONTROL_CHECKS, counts)


def eurocontrol_check_rows(groups: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Every raw row (copies included) with its ``failed_checks``, from :func:`flag_eurocontrol_groups`."""
    extra = {"repeated_row": F.col("_copy") > 0,
             "repeated_id": (F.col("_copy") == 0) & (F.col("_version") > 1)}
    return _rows_from_groups(groups, "_base", extra, raw_columns)


def check_eurocontrol_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checks of raw filed/flown rows; returns ``(rows, summary)`` like :func:`check_opensky_rows`.

    ``repeated_id`` marks distinct rows beyond the first per flight id; the
    version kept is the latest delivered one (greatest ``source_file``).
    """
    groups = flag_eurocontrol_groups(raw)
    return eurocontrol_check_rows(groups, raw.columns), eurocontrol_check_summary(groups)


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, validated): rows failing at least one check, with their reasons; the others."""
    failing = F.size("failed_checks") > 0
    return rows.where(failing), rows.where(~failing).drop("failed_checks")


def eligibility_funnel(opensky: DataFrame, eurocontrol: DataFrame, prefixes: DataFrame,
                       aircraft: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows left after each eligibility rule, applied in order, for both feeds.

    One pass per feed: per-row rule flags, then a single global aggregation of
    cumulative passes.
    """
    def per_feed(df: DataFrame, feed: str, o: str, d: str, t: str) -> DataFrame:
        named = df.select(F.col(o).alias("origin"), F.col(d).alias("destination"), F.col(t).alias("typecode"))
        flagged = with_rule_flags(named, prefixes, aircraft, cfg)
        passed, aggs = F.lit(True), [F.count(F.lit(1)).alias("s0")]
        for i, rule in enumerate(RULES, 1):
            passed = passed & F.col(f"rule_{rule}")
            aggs.append(F.count_if(passed).alias(f"s{i}"))
        steps = [F.struct(F.lit(0).alias("step"), F.lit("raw").alias("rule"), F.col("s0").alias("rows"))]
        steps += [F.struct(F.lit(i).alias("step"), F.lit(r).alias("rule"), F.col(f"s{i}").alias("rows"))
                  for i, r in enumerate(RULES, 1)]
        return (flagged.agg(*aggs).select(F.lit(feed).alias("feed"), F.explode(F.array(*steps)).alias("_s"))
                .select("feed", "_s.step", "_s.rule", "_s.rows"))

    return per_feed(opensky, "opensky", "origin", "destination", "typecode").unionByName(
        per_feed(eurocontrol, "eurocontrol", "adep", "ades", "ac_type"))


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows with unreadable first times, rows outside the file's date range."""
    tag = file_tag("source_file", OPENSKY_FILE_TAG)
    first = F.try_to_date(F.substring(tag, 1, 8), "yyyyMMdd")
    last = F.try_to_date(F.substring(tag, 10, 8), "yyyyMMdd")
    day = utc_date(parse_opensky_time("firstseen"))
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day.isNull()).alias("unparsed_rows"),
        F.count_if(F.coalesce((tag != "") & ((day < first) | (day > last)), F.lit(False))).alias("_out"))
    ftag = file_tag("source_file", OPENSKY_FILE_TAG)
    return per_file.select("source_file", ftag.alias("filename"), "rows", "unparsed_rows",
                           F.when(ftag != "", F.col("_out")).alias("out_of_range_rows"))


def unknown_aircraft_types(opensky: DataFrame, eurocontrol: DataFrame, aircraft: DataFrame,
                           cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type codes seen in either feed that the aircraft table lacks; ``near_match`` when only case or spaces differ.

    Feeds are aggregated per code first; the lookup joins only those aggregates.
    """
    per_code = (opensky.where(F.col("typecode").isNotNull())
                .groupBy(F.lit("opensky").alias("feed"), "typecode").agg(F.count(F.lit(1)).alias("rows"))
                .unionByName(eurocontrol.where(F.col("ac_type").isNotNull())
                             .groupBy(F.lit("eurocontrol").alias("feed"), F.col("ac_type").alias("typecode"))
                             .agg(F.count(F.lit(1)).alias("rows"))))
    codes = aircraft.select(F.col("Code").alias("_code")).distinct()
    unknown = per_code.join(codes, per_code["typecode"] == codes["_code"], "left_anti")
    near = unknown.join(codes, F.upper(F.trim(unknown["typecode"])) == codes["_code"], "left")
    return near.select("feed", "typecode", "rows", F.col("_code").isNotNull().alias("near_match"))


def unlisted_destination_prefixes(opensky: DataFrame, prefixes: DataFrame,
                                  cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination prefixes of the country's departures that the region list omits, with their traffic."""
    o, d = F.col("origin"), F.col("destination")
    per_dest = (opensky.where(origin_in_country(o, cfg) & origin_not_excluded(o, cfg) & d.isNotNull())
                .groupBy(F.substring(d, 1, 2).alias("prefix"), "destination").agg(F.count(F.lit(1)).alias("_n")))
    listed = prefixes.select(F.col("ICAO").alias("_icao")).distinct()
    unlisted = per_dest.join(listed, per_dest["prefix"] == listed["_icao"], "left_anti")
    return unlisted.groupBy("prefix").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("destinations"))


def dedupe_eurocontrol_flights(raw: DataFrame) -> DataFrame:
    """One row per flight id: the version from the greatest ``source_file``.

    Spark keeps only the best row per flight of each partition before the
    shuffle, so a row repeated across the feed does not pile up in one task.
    """
    cols = raw.columns
    w = Window.partitionBy("ectrl_id").orderBy(*[F.col(c).desc_nulls_last() for c in ["source_file", *cols]])
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
