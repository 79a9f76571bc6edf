"""Streaming cleaning and running reports equal batch results across a stop and restart."""

import glob
import os
import shutil

from contrail import schemas
from contrail.operators import cleaning, traffic
from contrail.streaming import flights as streams
from tests import builders as b
from tests.compare import rows_of

MONTHS = [
    ("flightlist_20200301_20200331", "2020-03-15 00:00:00"),
    ("flightlist_20200401_20200430", "2020-04-02 10:00:00"),
    ("flightlist_20200501_20200531", "2020-04-30 23:00:00"),   # a late row in the next month's file
    ("flightlist_20200601_20200630", "2020-06-01 08:00:00"),
]


def land(spark, tmp_path, months, landing):
    """Write one Parquet file per delivered month into ``landing``."""
    for folder, start in months:
        rows = [b.opensky_row("EHAM", "LFPG", "B738", start, start[:11] + "23:59:59",
                              source_file=f"/landing/{folder}/part-0.csv.gz"),
                b.opensky_row("EHAM", "LFPG", "B738", start, start[:11] + "23:59:59",
                              source_file=f"/landing/{folder}/part-0.csv.gz"),
                b.opensky_row("EHRD", "EGLL", "E190", start, None, source_file=f"/landing/{folder}/part-0.csv.gz")]
        out = str(tmp_path / "staged" / folder)
        b.opensky(spark, rows).coalesce(1).write.parquet(out)
        for part in glob.glob(f"{out}/part-*.parquet"):
            shutil.move(part, os.path.join(landing, f"{folder}.parquet"))


def _sorted(df):
    return sorted(rows_of(df.toPandas()), key=str)


def test_stream_cleaning_and_counts_survive_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    prefixes, aircraft, periods = b.lookups(spark)

    def start_clean():
        raw = streams.read_flight_files(spark, landing, schemas.OPENSKY_RAW, max_files_per_trigger=1)
        cleaned = streams.stream_clean_opensky(raw, prefixes, aircraft, periods)
        return streams.append_to_table(cleaned, str(tmp_path / "cleaned"), str(tmp_path / "ckpt_clean"))

    def start_counts():
        raw = streams.read_flight_files(spark, landing, schemas.OPENSKY_RAW, max_files_per_trigger=1)
        cleaned = streams.stream_clean_opensky(raw, prefixes, aircraft, periods)
        return streams.keep_aggregate_current(streams.stream_monthly_flight_counts(cleaned),
                                              str(tmp_path / "counts"), str(tmp_path / "ckpt_counts"))

    land(spark, tmp_path, MONTHS[:2], landing)
    for start in (start_clean, start_counts):
        q = start()
        q.awaitTermination(300)
    land(spark, tmp_path, MONTHS[2:], landing)
    for start in (start_clean, start_counts):
        q = start()
        q.awaitTermination(300)

    batch_raw = spark.read.schema(schemas.OPENSKY_RAW).parquet(landing)
    batch = cleaning.clean_opensky_flights(batch_raw, prefixes, aircraft, periods)
    streamed = spark.read.schema(schemas.CLEANED_FLIGHTS).parquet(str(tmp_path / "cleaned"))
    assert _sorted(streamed) == _sorted(batch)
    assert streamed.count() == 12

    want = traffic.monthly_departures_all_origins(batch)
    got = streams.read_current_aggregate(spark, str(tmp_path / "counts"), want.schema)
    assert _sorted(got) == _sorted(want)
    april = [r for r in got.collect() if r.origin == "EHAM" and r.month == 4]
    assert april[0].flights == 4
    versions = [f for f in os.listdir(tmp_path / "counts") if f.startswith("version=")]
    assert 1 <= len(versions) <= 4  # two runs, each keeping its two latest snapshots


def test_counts_recover_from_a_lost_commit_and_a_new_checkpoint(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    prefixes, aircraft, periods = b.lookups(spark)

    def run(checkpoint):
        raw = streams.read_flight_files(spark, landing, schemas.OPENSKY_RAW)
        counts = streams.stream_monthly_flight_counts(streams.stream_clean_opensky(raw, prefixes, aircraft, periods))
        streams.keep_aggregate_current(counts, str(tmp_path / "counts"), str(tmp_path / checkpoint)).awaitTermination(300)
        return streams.read_current_aggregate(spark, str(tmp_path / "counts"), counts.schema).agg({"flights": "sum"}).head()[0]

    land(spark, tmp_path, MONTHS[:1], landing)
    assert run("first") == 3
    for name in ("0", ".0.crc"):  # the snapshot was published, its commit was not
        os.remove(tmp_path / "first" / "commits" / name)
    land(spark, tmp_path, MONTHS[1:2], landing)
    assert run("first") == 6
    land(spark, tmp_path, MONTHS[2:3], landing)
    assert run("second") == 9


def test_running_counts_keep_few_state_partitions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    land(spark, tmp_path, MONTHS[:2], landing)
    prefixes, aircraft, periods = b.lookups(spark)
    raw = streams.read_flight_files(spark, landing, schemas.OPENSKY_RAW, max_files_per_trigger=1)
    counts = streams.stream_monthly_flight_counts(streams.stream_clean_opensky(raw, prefixes, aircraft, periods))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = streams.keep_aggregate_current(counts, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination(300)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(tmp_path / "ckpt" / "state" / "0") if name.isdigit()]
    assert len(partitions) == 16
    got = streams.read_current_aggregate(spark, str(tmp_path / "counts"), counts.schema)
    assert got.agg({"flights": "sum"}).head()[0] == 6


def test_running_delays_keep_few_state_partitions_across_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = ("ECTRL ID,ADEP,ADES,FILED OFF BLOCK TIME,FILED ARRIVAL TIME,ACTUAL OFF BLOCK TIME,"
              "ACTUAL ARRIVAL TIME,AC TYPE,STATFOR MARKET SEGMENT\n")
    prefixes, aircraft, _ = b.lookups(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        for month, late in (("06", "10"), ("09", "30")):
            (landing / f"Flights_2020_{month}.csv").write_text(
                header + f"{month},EHAM,LFPG,01-{month}-2020 10:00:00,01-{month}-2020 11:00:00,"
                         f"01-{month}-2020 10:{late}:00,01-{month}-2020 11:{late}:00,B738,Lowcost\n")
            raw = streams.read_delivered_stream(spark, str(landing), "eurocontrol")
            means = streams.stream_delays_by_route(streams.stream_clean_eurocontrol(raw, prefixes, aircraft))
            streams.keep_aggregate_current(means, str(tmp_path / "means"), str(tmp_path / "ckpt")).awaitTermination(300)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([name for name in os.listdir(tmp_path / "ckpt" / "state" / "0") if name.isdigit()]) == 16
    rows = streams.read_current_aggregate(spark, str(tmp_path / "means"), means.schema).collect()
    assert [(r.origin, r.destination, r.year, r.avg_delay_departure) for r in rows] == [("EHAM", "LFPG", 2020, 1200.0)]


def test_delivered_csv_stream_tags_rows_with_their_file(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "icao24,typecode,origin,destination,firstseen,lastseen\n"
    (landing / "flightlist_20200301_20200331.csv").write_text(
        header + "abc,B738,EHAM,LFPG,2020-03-15 10:00:00+00:00,2020-03-15 11:00:00+00:00\n")
    prefixes, aircraft, periods = b.lookups(spark)
    raw = streams.read_delivered_stream(spark, str(landing), "opensky")
    cleaned = streams.stream_clean_opensky(raw, prefixes, aircraft, periods)
    q = streams.append_to_table(cleaned, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    q.awaitTermination(300)
    (landing / "flightlist_20200401_20200430.csv").write_text(
        header + "abd,A320,EHRD,EGLL,2020-04-02 10:00:00+00:00,2020-04-02 10:50:00+00:00\n")
    raw = streams.read_delivered_stream(spark, str(landing), "opensky")
    q = streams.append_to_table(streams.stream_clean_opensky(raw, prefixes, aircraft, periods),
                                str(tmp_path / "table"), str(tmp_path / "ckpt"))
    q.awaitTermination(300)
    rows = spark.read.schema(schemas.CLEANED_FLIGHTS).parquet(str(tmp_path / "table")).collect()
    assert sorted((r.origin, r.time_difference, r.filename, r.lockdown_name) for r in rows) == [
        ("EHAM", 3600, "20200301_20200331", "L1"), ("EHRD", 3000, "20200401_20200430", "L1")]


def test_delivered_monthly_files_stream_with_spaced_headers(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = ("ECTRL ID,ADEP,ADES,FILED OFF BLOCK TIME,FILED ARRIVAL TIME,ACTUAL OFF BLOCK TIME,"
              "ACTUAL ARRIVAL TIME,AC TYPE,STATFOR MARKET SEGMENT\n")
    (landing / "Flights_2020_06.csv").write_text(
        header + "1,EHAM,LFPG,01-06-2020 10:00:00,01-06-2020 11:00:00,01-06-2020 10:10:00,01-06-2020 11:05:00,"
                 "B738,Lowcost\n")
    prefixes, aircraft, _ = b.lookups(spark)
    raw = streams.read_delivered_stream(spark, str(landing), "eurocontrol")
    assert raw.columns == [*[f.name for f in schemas.EUROCONTROL_RAW.fields]]
    q = streams.append_to_table(streams.stream_clean_eurocontrol(raw, prefixes, aircraft),
                                str(tmp_path / "table"), str(tmp_path / "ckpt"))
    q.awaitTermination(300)
    rows = spark.read.schema(schemas.CLEANED_DELAYS).parquet(str(tmp_path / "table")).collect()
    assert [(r.origin, r.delay_departure, r.delay_arrival, r.filename) for r in rows] == [
        ("EHAM", 600, 300, "2020_06")]
