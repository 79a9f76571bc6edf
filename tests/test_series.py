"""Traffic over time against plain versions. All flights are made up for the test."""

import datetime as dt
import itertools

import numpy as np
import pytest

from contrail.operators import geography, network, series
from contrail.plans import jobs
from tests.builders import ectrl, lookups, opensky, opensky_row


def all_splits(counts):
    """Every split into levels of three or more; the best by cost, then fewer changes, then earlier ones."""
    counts = np.array(counts, float)
    spread = ((counts - counts.mean()) ** 2).sum()
    splits = []
    for changes in range(5):
        for found in itertools.combinations(range(3, len(counts) - 2), changes):
            edges = [0, *found, len(counts)]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
                splits.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.2 * spread * changes, changes, list(found)))
    least = min(cost for cost, _, _ in splits)
    return min(split[1:] for split in splits if split[0] <= least + spread * 1e-9)[1]


def test_level_changes_are_the_cheapest_split():
    random = np.random.default_rng(3)
    cases = [[5] * 16, [0] * 16, [0, 0, 0, 9, 9, 9] * 3, [9, 0, 0, 0, 0, 9, 9, 9, 9, 0, 0, 0], [1, 0, 0, 0, 0, 0, 0, 0, 0, 1]]
    cases += [np.repeat(random.integers(0, 20, 4), 4) + random.integers(0, 1 + k % 8, 16) for k in range(150)]
    found = [series.level_changes(np.array(case)) for case in cases]
    assert found == [all_splits(case) for case in cases]
    assert {len(changes) for changes in found} >= {0, 1, 2, 3}


def monthly_flights(counts, first=2019 * 12):
    """As many flights on the first of each month."""
    return [opensky_row("EHAM", "EGLL", "B738", f"{(first + k) // 12}-{(first + k) % 12 + 1:02}-01 {n:02}:00:00", None)
            for k, count in enumerate(counts) for n in range(count)]


def test_change_points_per_route(spark):
    prefixes, aircraft, _ = lookups(spark)
    counts = [6] * 14 + [1] * 10 + [0] * 6 + [4] * 17
    rows = monthly_flights(counts) + [opensky_row("EHAM", "LFPG", "B738", "2018-12-31 23:00:00", None)]
    from contrail.operators.cleaning import opensky_with_times

    flights = opensky_with_times(opensky(spark, rows), prefixes, aircraft)
    got = [tuple(row) for row in series.traffic_change_points(flights).collect()]
    assert sorted(got) == [
        ("EHAM", "EGLL", dt.date(2020, 3, 1), 6.0, 0.625), ("EHAM", "EGLL", dt.date(2021, 7, 1), 0.625, 4.0)]


def test_forecast_repeats_a_route_s_year(spark):
    from contrail.operators.cleaning import opensky_with_times

    prefixes, aircraft, periods = lookups(spark)
    # A route with the same number every month is expected to keep it; later flights do not matter.
    flights = opensky_with_times(opensky(spark, monthly_flights([3] * 14 + [5, 0, 1])), prefixes, aircraft)
    got = {(r.year, r.month): (r.flights, r.expected_flights, r.lost_flights, r.lockdown_days)
           for r in series.expected_traffic_without_lockdown(flights, periods).collect()}
    assert len(got) == 33
    assert got[2020, 3] == (5, 3.0, -2.0, 17) and got[2020, 4] == (0, 3.0, 3.0, 30) and got[2022, 11] == (0, 3.0, 3.0, 0)


def test_busiest_minute_counts_flights_of_the_night(spark):
    def row(first, last, icao24="a"):
        return opensky_row("EHAM", "EGLL", "B738", first, last, icao24=icao24)

    rows = [
        row("2020-03-01 23:50:59", "2020-03-02 00:10:00"), row("2020-03-01 23:50:59", "2020-03-02 00:10:00"),
        row("2020-03-01 23:59:00", "2020-03-02 01:00:00", "b"), row("2020-03-02 01:00:59", "2020-03-02 02:00:00", "c"),
        row("2020-03-05 00:00:00", "2020-03-05 18:00:00"), row("2020-03-06 10:00:00", "2020-03-06 09:00:00"), row(None, None),
    ]
    got = [tuple(r) for r in series.busiest_airborne_minute(opensky(spark, rows)).collect()]
    assert sorted(got) == [(dt.date(2020, 3, 1), dt.datetime(2020, 3, 1, 23, 59), 2), (dt.date(2020, 3, 2), dt.datetime(2020, 3, 2), 2)]


def test_importance_solves_the_balance_of_scores(spark, sf001):
    rows = jobs.airport_importance_by_month(spark, sf001).toPandas()
    assert np.allclose(rows.groupby(["year", "month"]).score.sum(), 1)
    random = np.random.default_rng(5)
    for airports in (2, 3, 40):
        ends = random.integers(0, airports, (2, 3 * airports))
        ends, flights = ends[:, ends[0] != ends[1]], random.integers(1, 50, 3 * airports)
        flights = flights[: ends.shape[1]].astype(float)
        links = np.zeros((airports, airports))
        np.add.at(links, (ends[1], ends[0]), flights)
        left = links.sum(0)
        links = np.where(left > 0, links / np.maximum(left, 1), 1 / airports)
        exact = np.linalg.solve(np.eye(airports) - 0.85 * links, np.full(airports, 0.15 / airports))
        assert np.allclose(network.importance(ends[0], ends[1], flights, airports), exact, rtol=1e-5)


@pytest.mark.parametrize("place, found", [
    ((52.31, 4.76), "EHAM"), ((52.31, 5.04), "EHAM"), ((52.31, 5.06), None), ((None, 4.76), None), ((91.0, 4.76), None),
    ((89.99, -170.0), "POLE"), ((10.0, -179.95), "DATE"), ((0.0, 0.05), "AAAA"), ((float("nan"), 1.0), None),
])
def test_nearest_airport(spark, place, found):
    from contrail import schemas

    positions = [("EHAM", 52.31, 4.76), ("ZZZZ", 52.31, 5.06), ("POLE", 89.95, 10.0), ("DATE", 10.0, 179.95), ("BBBB", 0.0, 0.1),
                 ("AAAA", 0.0, 0.0), (None, 91.0, 4.76), ("FAR", 95.0, 4.0)]
    filed = ectrl(spark, [(k, code, lat, lon, *[None] * 15) for k, (code, lat, lon) in enumerate(positions)])
    fields = schemas.OPENSKY_RAW.fieldNames()
    row = dict.fromkeys(fields) | {"icao24": "a", "destination": "EGLL", "latitude_1": place[0], "longitude_1": place[1], "day": "x", "source_file": "f"}
    flights = opensky(spark, [tuple(row[f] for f in fields)] * 2)
    got = [(r.origin, r.origin_filled, r.destination, r.destination_filled)
           for r in geography.fill_missing_airports(flights, geography.airport_positions(filed)).collect()]
    assert got == [(found, found is not None, "EGLL", False)] * 2
