"""Approximate reports stay within their stated error of exact brute-force values."""

import math

import pytest

from contrail.plans import jobs
from contrail.plans.statements import statement
from tests.compare import duck, duck_rows


def exact_quantile(values, q):
    """Smallest v with at least q*n values <= v."""
    v = sorted(values)
    k = max(1, math.ceil(q * len(v) - 1e-9))
    return v[min(k, len(v)) - 1]


def assert_within_rank_error(got, values, q, eps=0.01):
    lo = exact_quantile(values, max(q - eps, 0.0))
    hi = exact_quantile(values, min(q + eps, 1.0))
    assert lo <= got <= hi, (got, lo, hi, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_aircraft_within_five_percent(spark, data_root, folder):
    data_dir = str(data_root / folder)
    if not (data_root / folder).is_dir():
        pytest.skip("no such data folder")
    got = {tuple(r[:4]): r[4] for r in jobs.distinct_aircraft_by_route_month(spark, data_dir).collect()}
    _, rows = duck_rows(duck(data_dir), statement("distinct_aircraft_by_route_month"))
    want = {tuple(r[:4]): r[4] for r in rows}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def test_distinct_aircraft_sketch_within_five_percent(spark, data_root):
    from contrail.operators import cleaning, traffic

    t = jobs.tables(spark, str(data_root / "sf0.01"))
    kept = cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types)
    exact = {tuple(r[:4]): r[4] for r in traffic.distinct_aircraft_by_route_month(kept).collect()}
    sketch = {tuple(r[:4]): r[4] for r in traffic.distinct_aircraft_by_route_month(kept, rsd=0.01).collect()}
    assert exact.keys() == sketch.keys()
    assert all(abs(sketch[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = str(data_root / folder)
    if not (data_root / folder).is_dir():
        pytest.skip("no such data folder")
    got = {tuple(r[:3]): (r[3], r[4]) for r in jobs.duration_quantiles_by_route_year(spark, data_dir).collect()}
    _, rows = duck_rows(duck(data_dir), statement("duration_values_by_route_year"))
    want = {tuple(r[:3]): r[3] for r in rows}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert_within_rank_error(got[k][0], values, 0.5)
        assert_within_rank_error(got[k][1], values, 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = str(data_root / folder)
    if not (data_root / folder).is_dir():
        pytest.skip("no such data folder")
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.delay_quantiles_by_route_year(spark, data_dir).collect()}
    _, rows = duck_rows(duck(data_dir), statement("delay_values_by_route_year"))
    want = {tuple(r[:4]): (r[4], r[5]) for r in rows}
    assert got.keys() == want.keys()
    for k, (dep, arr) in want.items():
        p50d, p90d, p50a, p90a = got[k]
        for value, values, q in ((p50d, dep, 0.5), (p90d, dep, 0.9), (p50a, arr, 0.5), (p90a, arr, 0.9)):
            if not values:
                assert value is None
            else:
                assert_within_rank_error(value, values, q)
