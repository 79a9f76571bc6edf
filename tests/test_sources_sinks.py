"""CSV readers and writers on small hand-built files."""

import datetime as dt
import os

import pytest

from contrail import schemas
from contrail.sinks import csv as sinks
from contrail.sources import csv as readers


def write(path, text, bom=True, newline="\r\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text.replace("\n", newline))
    return str(path)


def test_semicolon_lookups_with_bom_crlf_and_doubled_quotes(spark, tmp_path):
    prefixes = write(tmp_path / "prefixes.csv", 'ICAO;Country\nEH;Netherlands\nEP;"Sankt Ilva, Free State of"\nUK;\nEB;Čelovia\n')
    rows = readers.read_region_prefixes(spark, prefixes).collect()
    assert [tuple(r) for r in rows] == [("EH", "Netherlands"), ("EP", "Sankt Ilva, Free State of"), ("UK", None),
                                        ("EB", "Čelovia")]
    aircraft = write(tmp_path / "aircraft.csv",
                     'Code;Model;Passengers\nB738;Boeing 737-800;189\nFVLA;"Pelagic FV-22 ""Combi""";171\nBW;"x; y";\n')
    rows = readers.read_aircraft_types(spark, aircraft).collect()
    assert [tuple(r) for r in rows] == [("B738", "Boeing 737-800", 189), ("FVLA", 'Pelagic FV-22 "Combi"', 171),
                                        ("BW", "x; y", None)]


def test_lockdown_periods_keep_names_and_fail_on_bad_dates(spark, tmp_path):
    good = write(tmp_path / "periods.csv", "lockdown_name,start_date,end_date\n Derde sluiting ,13/12/2021,25/01/2022\n",
                 newline="\n")
    row = readers.read_lockdown_periods(spark, good).collect()[0]
    assert row.lockdown_name == " Derde sluiting "
    assert (row.start_date, row.end_date) == (dt.datetime(2021, 12, 13), dt.datetime(2022, 1, 25))
    bad = write(tmp_path / "bad" / "periods.csv", "lockdown_name,start_date,end_date\nX,31/02/2021,01/03/2021\n")
    with pytest.raises(Exception) as err:
        readers.read_lockdown_periods(spark, bad).collect()
    assert "malformed start_date" in str(err.value)


def test_flight_list_files_bind_by_header_and_tag_by_file(spark, tmp_path):
    header = "icao24,typecode,firstseen,extra,origin,lastseen,destination\n"
    a = write(tmp_path / "flightlist_20200301_20200331.csv",
              header + "abc,B738,2020-03-02 10:00:00+00:00,x,EHAM,2020-03-02 11:00:00+00:00,LFPG\n", bom=False)
    b = write(tmp_path / "flightlist_20200401_20200430.csv",
              header + "abd,A320,  2020-04-02 10:00:00 ,y,EHAM ,2020-02-30 11:00:00+00:00,\n", bom=False)
    c = write(tmp_path / "other.csv", header + "abe,E190,n/a,z,EHRD,,EGLL\n", bom=False)
    rows = sorted(readers.read_opensky_csv(spark, [a, b, c]).collect(), key=lambda r: r.filename)
    assert [tuple(r) for r in rows] == [
        ("EHRD", "EGLL", "E190", None, None, ""),
        ("EHAM", "LFPG", "B738", dt.datetime(2020, 3, 2, 10), dt.datetime(2020, 3, 2, 11), "20200301_20200331"),
        ("EHAM ", None, "A320", dt.datetime(2020, 4, 2, 10), None, "20200401_20200430"),
    ]


def test_flight_list_files_may_order_their_columns_differently(spark, tmp_path):
    a = write(tmp_path / "a" / "flightlist_20200301_20200331.csv",
              "origin,destination,typecode,firstseen,lastseen\nEHAM,LFPG,B738,,\n", bom=False)
    b = write(tmp_path / "b" / "flightlist_20200401_20200430.csv",
              "destination,extra,origin,typecode,firstseen,lastseen\nEGLL,x,EHRD,E190,,\n", bom=False)
    rows = readers.read_opensky_csv(spark, [a, b]).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("EHAM", "LFPG", "B738", None, None, "20200301_20200331"),
        ("EHRD", "EGLL", "E190", None, None, "20200401_20200430")]


def test_flight_list_file_without_a_needed_column_fails(spark, tmp_path):
    a = write(tmp_path / "flightlist_20200301_20200331.csv", "origin,destination,typecode,firstseen,lastseen\n", bom=False)
    b = write(tmp_path / "flightlist_20200401_20200430.csv", "origin,destination,firstseen,lastseen\n", bom=False)
    with pytest.raises(ValueError, match="typecode"):
        readers.read_opensky_csv(spark, [a, b])


def test_compaction_aligns_reordered_parts_and_keeps_an_existing_file(spark, tmp_path):
    write(tmp_path / "report" / "part-0.csv", "origin,flights\nEHAM,3\n", bom=False)
    write(tmp_path / "report" / "part-1.csv", "flights,origin\n4,EHRD\n", bom=False)
    target = tmp_path / "report.csv"
    sinks.compact_folder(spark, str(tmp_path / "report"), str(target))
    lines = target.read_text().splitlines()
    assert sorted(lines[1:]) in (["EHAM,3", "EHRD,4"], ["3,EHAM", "4,EHRD"])
    with pytest.raises(FileExistsError):
        sinks.compact_folder(spark, str(tmp_path / "report"), str(target))
    assert target.read_text().splitlines() == lines
    assert not list(tmp_path.glob("*.staging-*"))


def test_eurocontrol_files_with_spaced_headers(spark, tmp_path):
    header = ("ECTRL ID,ADEP,ADES,FILED OFF BLOCK TIME,FILED ARRIVAL TIME,ACTUAL OFF BLOCK TIME,"
              "ACTUAL ARRIVAL TIME,AC TYPE,ACTUAL DISTANCE FLOWN (NM)\n")
    path = write(tmp_path / "Flights_2020_06_resubmitted.csv",
                 header + "7,EHAM,LFPG,01-06-2020 10:00:00,01-06-2020 11:00:00,01-06-2020 24:10:00,"
                          "01-06-2020 11:05:00,B738,251.5\n", bom=False)
    row = readers.read_eurocontrol_csv(spark, path).collect()[0]
    assert tuple(row) == (7, "EHAM", "LFPG", "B738", dt.datetime(2020, 6, 1, 10), dt.datetime(2020, 6, 1, 11),
                          None, dt.datetime(2020, 6, 1, 11, 5), "2020_06")


CLEANED = [
    ("EHAM", "LFPG", 3600, "B738", dt.datetime(2020, 3, 15, 0, 0), "20200301_20200331", True, "L1"),
    ("EHAM ", "EGLL", None, "A320", None, "", False, ""),
    ("EHRD", "EHAM", -5, "E190", dt.datetime(2019, 1, 1, 23, 59, 59), "", False, " Derde sluiting "),
]


def test_cleaned_flights_round_trip(spark, tmp_path):
    df = spark.createDataFrame(CLEANED, schemas.CLEANED_FLIGHTS)
    path = str(tmp_path / "cleaned")
    sinks.write_csv(df, path)
    back = readers.read_cleaned_flights(spark, "file://" + path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(CLEANED, key=str)


def test_write_fails_if_exists_and_append_adds(spark, tmp_path):
    df = spark.createDataFrame([("EHAM", "LFPG", 3)], "origin string, destination string, count bigint")
    path = str(tmp_path / "flight_count")
    sinks.write_csv(df, path)
    with pytest.raises(Exception):
        sinks.write_csv(df, path)
    def read():
        return spark.read.schema(df.schema).options(header="true").csv(path).collect()

    assert len(read()) == 1
    sinks.append_csv(df, path)
    sinks.append_csv(df, path)
    assert len(read()) == 3


def test_single_file_and_by_key(spark, tmp_path):
    df = spark.createDataFrame([("EHAM", 2020, 1), ("EHAM ", 2020, 2), ("EHRD", 2021, 3)],
                               "origin string, year int, flights bigint").repartition(3)
    single = str(tmp_path / "single")
    sinks.write_single_csv(df, single)
    assert len([f for f in os.listdir(single) if f.startswith("part-")]) == 1
    by_key = str(tmp_path / "by_key")
    sinks.write_by_key(df, by_key, ["origin"])
    assert sorted(f for f in os.listdir(by_key) if not f.startswith(".")) == [
        "_SUCCESS", "origin=EHAM", "origin=EHAM ", "origin=EHRD"]
    back = spark.read.schema(df.schema).options(header="true").csv(by_key).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_read_by_position_and_union_by_name(spark, tmp_path):
    a = write(tmp_path / "a.csv", "x,y\n1,EHAM\n", bom=False, newline="\n")
    b = write(tmp_path / "b.csv", "p,q\n2,\n", bom=False, newline="\n")
    got = readers.read_csv_by_position(spark, [a, b], ["n", "code"])
    assert sorted(map(tuple, got.collect()), key=str) == [("1", "EHAM"), ("2", None)]
    assert readers.read_csv_by_position(spark, [], ["n", "code"]).columns == ["n", "code"]
    assert readers.read_csv_by_position(spark, [], ["n", "code"]).count() == 0
    c = write(tmp_path / "c.csv", "code,n,extra\nEHRD,3,z\n", bom=False, newline="\n")
    d = write(tmp_path / "d.csv", "n\n4\n", bom=False, newline="\n")
    schema = spark.createDataFrame([], "code string, n int").schema
    got = readers.union_by_name(spark, [a.replace("a.csv", "c.csv"), d], schema)
    assert sorted(map(tuple, got.collect()), key=str) == [("EHRD", 3), (None, 4)]


def test_matching_files_and_compaction(spark, tmp_path):
    folder = tmp_path / "stats"
    write(folder / "avg_timedif_EHAM_LFPG.csv", "origin,destination,year,month,avg_time_difference\nEHAM,LFPG,2020,3,3500.5\n",
          bom=False, newline="\n")
    write(folder / "avg_timedif_EHRD_LFPG.csv", "origin,destination,year,month,avg_time_difference\nEHRD,LFPG,2020,3,1.0\n",
          bom=False, newline="\n")
    write(folder / "flight_count.csv", "origin,destination,count\nEHAM,LFPG,3\n", bom=False, newline="\n")
    write(folder / "_SUCCESS", "", bom=False)
    schema = spark.createDataFrame([], "origin string, destination string, year int, month int, "
                                       "avg_time_difference double").schema
    got = readers.read_matching_files(spark, str(folder), "avg*EHAM*", schema).collect()
    assert [tuple(r) for r in got] == [("EHAM", "LFPG", 2020, 3, 3500.5)]

    report = tmp_path / "report"
    df = spark.createDataFrame([(f"E{i:03d}", i) for i in range(20)], "code string, n bigint")
    sinks.write_csv(df.repartition(4), str(report))
    sinks.append_csv(df.limit(0).coalesce(1), str(report))
    before = sorted(os.listdir(report))
    target = sinks.compact_folder(spark, str(report), str(tmp_path / "res" / "report.csv"))
    lines = open(target, encoding="utf-8").read().splitlines()
    assert lines[0] == "code,n" and sorted(lines[1:]) == sorted(f"E{i:03d},{i}" for i in range(20))
    assert sorted(os.listdir(report)) == before
    assert sorted(f for f in os.listdir(tmp_path / "res") if not f.startswith(".")) == ["report.csv"]


def test_rerunning_one_file_tag_replaces_only_its_rows(spark, tmp_path):
    from contrail.sinks import read_file_partitioned, replace_file_partitions

    table = str(tmp_path / "cleaned_by_file")
    march = [r for r in CLEANED if r[5] == "20200301_20200331"]
    untagged = [r for r in CLEANED if r[5] == ""]
    replace_file_partitions(spark.createDataFrame(march, schemas.CLEANED_FLIGHTS), table)
    replace_file_partitions(spark.createDataFrame(untagged, schemas.CLEANED_FLIGHTS), table)
    rerun = [march[0], march[0]]
    replace_file_partitions(spark.createDataFrame(rerun, schemas.CLEANED_FLIGHTS), table)
    got = sorted(map(tuple, read_file_partitioned(spark, table).collect()), key=str)
    assert got == sorted(rerun + untagged, key=str)


def test_split_by_name_keeps_unusual_names(spark, tmp_path):
    df = spark.createDataFrame([("a+b c", 1), ("x%y:z", 2), ("plain", 3)], "name string, n int")
    out = tmp_path / "split"
    sinks.write_split_by_name(df, str(out), "name")
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["a+b c", "plain", "x%y:z"]
    back = spark.read.schema("n int").options(header="true").csv(str(out / "a+b c"))
    assert [r.n for r in back.collect()] == [1]
