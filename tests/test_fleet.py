"""Flights followed by airframe: pairs across feeds and inherited delays. All flights are made up for the test."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import fleet, sequences
from contrail.plans import jobs, written


def filing(ectrl_id, address, off_block, in_block="01-03-2020 23:00:00", adep="EHAM", ades="EGLL", filed=None, month="03"):
    return (ectrl_id, adep, ades, filed or off_block, "01-03-2020 12:00:00", off_block, in_block, "B738", None, None, address,
            f"/in/Flights_2020_{month}/part.csv")


def sighting(icao24, firstseen, origin=None, lastseen="2020-03-01 23:00:00"):
    return icao24, None, "A320", origin, None, firstseen, lastseen, "/in/flightlist_20200301_20200331/part.csv"


def greedy_pairs(filed, sensor):
    """All possible pairs from the best to the worst; a pair holds if both flights are still free."""
    def text(value):
        return (value is not None, value or "")

    by_address = defaultdict(list)
    for s in sensor:
        if s.firstseen:
            by_address[s.icao24.lower()].append(s)
    pairs = []
    for f in filed:
        for s in by_address[f.address] if f.address and f.off_block else []:
            gap = int((s.firstseen - f.off_block).total_seconds())
            if abs(gap) <= 3600:
                last = s.lastseen or dt.datetime.min
                pairs.append(((abs(gap), f.ectrl_id, s.firstseen, last, text(s.origin), text(s.destination), text(s.typecode)), f, s, gap))
    taken, found = set(), {}
    for _, f, s, gap in sorted(pairs, key=lambda pair: pair[0]):
        if f.ectrl_id not in taken and tuple(s) not in taken:
            taken |= {f.ectrl_id, tuple(s)}
            found[f.ectrl_id] = (s.icao24, s.firstseen, s.lastseen, gap)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_equal_a_greedy_choice(spark, data_root, folder):
    filings = spark.read.parquet(str(data_root / folder / "fleet_filings.parquet"))
    flights = spark.read.parquet(str(data_root / folder / "fleet_flights.parquet"))
    filed = fleet.filed_flights(filings).collect()
    expected = greedy_pairs(filed, fleet.sensor_flights(flights).collect())
    got = {row.ectrl_id: tuple(row)[1:] for row in jobs.match_flights_across_feeds(spark, str(data_root / folder)).collect()}
    assert len(expected) > 100 and got == {f.ectrl_id: expected.get(f.ectrl_id, (None,) * 4) for f in filed}


def test_a_better_pair_breaks_a_chain_of_pairs(spark):
    # Each flight is near two others; only the closest pairs of the chain hold.
    filings = [filing(1, "ABC001", "01-03-2020 10:00:00"), filing(2, "ABC001", "01-03-2020 10:20:00"),
               filing(2, "ABC001", "01-03-2020 10:30:00", month="04"), filing(3, "ABC001", "01-03-2020 12:00:00"),
               filing(4, None, "01-03-2020 10:00:00"), filing(5, "ABC001", "gone")]
    seen = [sighting("abc001", "2020-03-01 10:25:00"), sighting("abc001", "2020-03-01 10:25:00"),
            sighting("Abc001", "2020-03-01 11:00:00", "EHAM"), sighting("abc001", None), sighting("abc002", "2020-03-01 12:00:00")]
    frames = spark.createDataFrame(filings, schemas.FLEET_FILINGS), spark.createDataFrame(seen, schemas.FLEET_FLIGHTS)
    got = {row.ectrl_id: row.gap_seconds for row in fleet.match_flights_across_feeds(*frames).collect()}
    assert got == {1: 3600, 2: -300, 3: None, 4: None, 5: None}
    unified = sorted((r.feeds, r.ectrl_id or 0, r.icao24, r.origin, r.typecode) for r in fleet.unify_flight_feeds(*frames).collect())
    assert unified == [
        ("both", 1, "Abc001", "EHAM", "B738"), ("both", 2, "abc001", "EHAM", "B738"), ("filed", 3, "abc001", "EHAM", "B738"),
        ("filed", 4, None, "EHAM", "B738"), ("filed", 5, "abc001", "EHAM", "B738"), ("sensor", 0, "abc001", None, "A320"),
        ("sensor", 0, "abc002", None, "A320"),
    ]


def test_unified_feeds_hold_every_flight_once(spark, sf001, tmp_path):
    matched = jobs.match_flights_across_feeds(spark, sf001)
    counts = {row.feeds: row["count"] for row in written.unify_flight_feeds(spark, sf001, str(tmp_path)).groupBy("feeds").count().collect()}
    pairs = matched.where("icao24 IS NOT NULL").count()
    assert counts["both"] == pairs and counts["filed"] == matched.count() - pairs
    assert counts["sensor"] == fleet.sensor_flights(spark.read.parquet(f"{sf001}/fleet_flights.parquet")).count() - pairs


def test_delays_are_handed_on(spark):
    flights = [
        filing(1, "A", "31-03-2020 22:00:00", "01-04-2020 00:10:00", filed="31-03-2020 21:00:00"),  # an hour late by itself
        filing(2, "a", "01-04-2020 00:50:00", "01-04-2020 02:00:00", "EGLL", "EHAM", "01-04-2020 00:20:00"),  # ready at 00:40
        filing(3, "A", "01-04-2020 02:40:00", "01-04-2020 03:00:00", "EHAM", "ZZZZ", "01-04-2020 02:25:00"),  # ready at 02:30
        filing(4, "A", "01-04-2020 05:00:00", "01-04-2020 06:00:00", "ZZZZ", "EHAM", "01-04-2020 02:00:00"),  # came from nowhere
        filing(5, "A", "01-04-2020 05:30:00", "01-04-2020 07:00:00", "EHAM", "EHAM", "01-04-2020 05:40:00"),  # early
    ]
    got = {r.ectrl_id: tuple(r)[1:] for r in fleet.delay_propagation_by_airframe(
        spark.createDataFrame(flights, schemas.FLEET_FILINGS)).collect()}
    assert got == {1: (3600, 0, 0, 1), 2: (1800, 1200, 1, 1), 3: (900, 300, 2, 1), 4: (10800, 0, 0, 4), 5: (0, 0, 0, 5)}


def test_values_are_carried_over_empty_chunks(spark):
    rows = [("a", 1, 1, "x"), ("a", 1, 2, None), ("a", 2, 3, None), ("a", 5, 4, None), ("a", 5, 5, "y"), ("b", 1, 6, None)]
    frame = spark.createDataFrame(rows, "key string, chunk int, place int, value string")
    before = sequences.last_before(frame, "key", "chunk", ["place"], F.col("value"), "before")
    both = sequences.numbered(before, "key", "chunk", ["place"], "number")
    assert sorted((r.place, r.before, r.number) for r in both.collect()) == [
        (1, None, 1), (2, "x", 2), (3, "x", 3), (4, "x", 4), (5, "x", 5), (6, None, 1)]
