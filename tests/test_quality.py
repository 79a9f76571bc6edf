"""Data-quality operators against brute-force Python on small hand-built rows."""

from collections import Counter

from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.plans import jobs
from tests import builders as b

# Made-up raw rows: malformed times, bad codes, and one row repeated five times.
OPENSKY = [
    b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00"),
    b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00"),
    b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00"),
    b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00"),
    b.opensky_row("EHAM", "LFPG", "B738", "2020-03-01 10:00:00", "2020-03-01 11:00:00"),
    b.opensky_row(None, "LFPG", "b738", "2020-03-01 10:00:00", "2020-03-01 09:00:00"),
    b.opensky_row("EHAM ", None, None, "2020-02-30 10:00:00", "2020-03-02 10:00:00"),
    b.opensky_row("EHRD", "EGLL", "E190", "2020-03-01 00:00:00", "2020-03-01 18:00:00"),
    b.opensky_row("EHRD", "EGLL", "A3", None, "2020-03-01 18:00:00"),
]


def brute_force_opensky(rows):
    from contrail.config import DEFAULT_CONFIG
    import datetime as dt
    import re

    def parse(t):
        if t is None:
            return None
        t = t.strip()
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?", t):
            return None
        try:
            return dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    seen = Counter()
    out = []
    for r in rows:
        origin, destination, typecode, fs, ls = r[5], r[6], r[4], parse(r[7]), parse(r[8])
        diff = (ls - fs).total_seconds() if fs and ls else None
        checks = []
        if origin is None:
            checks.append("missing_origin")
        if destination is None:
            checks.append("missing_destination")
        if typecode is None:
            checks.append("missing_typecode")
        if fs is None:
            checks.append("bad_firstseen")
        if ls is None:
            checks.append("bad_lastseen")
        if diff is not None and diff < 0:
            checks.append("negative_duration")
        if diff is not None and diff >= DEFAULT_CONFIG.max_duration_seconds:
            checks.append("over_18h")
        bad = any(c is not None and not re.fullmatch(r"[A-Z]{4}", c) for c in (origin, destination))
        if bad or (typecode is not None and not re.fullmatch(r"[A-Z0-9]{2,4}", typecode)):
            checks.append("code_format")
        if seen[r]:
            checks.append("repeated_row")
        seen[r] += 1
        out.append((r, tuple(sorted(checks))))
    return out


def test_opensky_row_checks_match_brute_force(spark):
    raw = b.opensky(spark, OPENSKY)
    rows, summary = quality.check_opensky_rows(raw)
    got = Counter((tuple(r[:-1]), tuple(sorted(r[-1]))) for r in rows.collect())
    want = Counter(brute_force_opensky(OPENSKY))
    assert got == want
    per_check = Counter(c for _, checks in want.elements() for c in checks)
    assert {r.check: r.failed_rows for r in summary.collect()} == {c: per_check.get(c, 0) for c in quality.OPENSKY_CHECKS}


def test_copies_expand_in_chunks(spark):
    groups = spark.createDataFrame([("a", 5), ("b", 1), ("c", 2)], "key string, _copies bigint")
    got = Counter((r.key, r._copy) for r in quality.expand_copies(groups, chunk=2, parallelism=3).collect())
    assert got == Counter([("a", i) for i in range(5)] + [("b", 0)] + [("c", 0), ("c", 1)])


def test_eurocontrol_repeats_and_versions(spark):
    t = ("01-06-2020 10:00:00", "01-06-2020 11:00:00", "01-06-2020 10:05:00", "01-06-2020 11:10:00")
    first = b.ectrl_row(1, "EHAM", "LFPG", "B738", *t, source_file="/x/Flights_2020_06/part-0.csv")
    again = b.ectrl_row(1, "EHAM", "LFPG", "B738", t[0], t[1], t[2], "01-06-2020 11:20:00",
                        source_file="/x/Flights_2020_06_resubmitted/part-0.csv")
    other = b.ectrl_row(2, "ZZZZ", None, None, "31-02-2020 10:00:00", "01-06-2020 09:00:00", None, None)
    raw = b.ectrl(spark, [first, first, again, other])
    rows, summary = quality.check_eurocontrol_rows(raw)
    got = Counter((r.ectrl_id, r.source_file, tuple(sorted(r.failed_checks))) for r in rows.collect())
    assert got == Counter([
        (1, "/x/Flights_2020_06/part-0.csv", ("repeated_id",)),
        (1, "/x/Flights_2020_06/part-0.csv", ("repeated_row",)),
        (1, "/x/Flights_2020_06_resubmitted/part-0.csv", ()),
        (2, "/landing/Flights_2020_06/part-0.csv",
         ("bad_actual_arrival", "bad_actual_off_block", "bad_filed_off_block", "missing_type", "unknown_adep",
          "unknown_ades")),
    ])
    counts = {r.check: r.failed_rows for r in summary.collect()}
    assert counts["repeated_row"] == 1 and counts["repeated_id"] == 1
    assert counts["filed_arrival_not_after_off_block"] == 0
    deduped = quality.dedupe_eurocontrol_flights(raw).collect()
    assert sorted((r.ectrl_id, r.actual_arrival_time) for r in deduped) == [(1, "01-06-2020 11:20:00"), (2, None)]


def test_quarantine_split(spark):
    rows, _ = quality.check_opensky_rows(b.opensky(spark, OPENSKY))
    quarantine, validated = quality.split_quarantine(rows)
    assert quarantine.count() + validated.count() == len(OPENSKY)
    assert "failed_checks" not in validated.columns
    assert validated.count() == 1


def test_funnel_never_grows_and_ends_at_cleaned_rows(spark, sf001):
    funnel = {(r.feed, r.step): r.rows for r in jobs.eligibility_funnel(spark, sf001).collect()}
    for feed in ("opensky", "eurocontrol"):
        steps = [funnel[(feed, s)] for s in range(6)]
        assert steps == sorted(steps, reverse=True)
    t = jobs.tables(spark, sf001)
    from contrail.operators.cleaning import opensky_with_times
    assert funnel[("opensky", 5)] == opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types).count()
    assert funnel[("eurocontrol", 5)] == jobs.clean_eurocontrol_flights(spark, sf001).count()
    assert funnel[("opensky", 0)] == t.opensky.count()
    unknown = jobs.unknown_aircraft_types(spark, sf001)
    assert unknown.where(F.col("typecode").isNull()).count() == 0


def test_a_hot_copy_group_is_expanded_by_several_tasks(spark):
    # One made-up row repeated 250,000 times, as if a third of a feed were copies of it.
    raw = spark.range(250_000).select(F.lit("EHAM").alias("origin"), F.lit("LFPG").alias("destination"))
    groups = quality.copy_groups(raw)
    assert groups.count() == 1
    rows = quality.expand_copies(groups)
    per_task = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 250_000
    assert len(per_task) >= 3 and max(r["count"] for r in per_task) <= 100_000
    assert rows.select("_copy").distinct().count() == 250_000
