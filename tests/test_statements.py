"""Every exactly-defined report equals its DuckDB statement, on clean and on odd data."""

import inspect
import os

import pytest

from contrail.plans import jobs, publish
from contrail.plans.statements import statement, statement_names
from tests.compare import assert_same_rows, duck, duck_rows

ORDERED = {"monthly_duration_series", "preview_cleaned_flights"}
WRITES_TABLES = {"validate_opensky_rows", "validate_eurocontrol_rows", "build_dashboard_tables"}
JOBS = dict(inspect.getmembers(jobs, inspect.isfunction) + inspect.getmembers(publish, inspect.isfunction))


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(root, f))] or ["sf0.01"]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", statement_names())
def test_job_matches_statement(spark, data_root, tmp_path, name, folder):
    data_dir = str(data_root / folder)
    job = JOBS[name]
    kwargs = {"out_dir": str(tmp_path / "out")} if name in WRITES_TABLES else {}
    got = job(spark, data_dir, **kwargs)
    want = duck_rows(duck(data_dir), statement(name))
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_every_statement_has_a_job():
    assert set(statement_names()) <= set(JOBS)
