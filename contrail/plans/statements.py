"""DuckDB statements that state what each exactly-defined report returns.

Each ``<name>.sql`` beside this module is a plain SELECT over the study's
tables, registered as views under their table names. Shared steps (eligible
rows, parsed periods, cleaned feeds) live in their own files and are
prepended as common table expressions when a query names them. The tests run
these statements in DuckDB and compare their rows with the Spark jobs'.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Shared steps, each after the steps it reads.
SHARED_STEPS = (
    "opensky_with_times",
    "lockdown_periods_parsed",
    "clean_opensky_flights",
    "clean_opensky_latest_overlap",
    "eurocontrol_with_delays",
    "clean_eurocontrol_flights",
)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def statement_text(name: str) -> str:
    """The text of ``<name>.sql`` as stored, without shared steps."""
    return _text(name)


def _needed(body: str, exclude: str) -> list[str]:
    found: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for step in SHARED_STEPS:
            if step != exclude and step not in found and re.search(rf"\b{step}\b", text):
                found.add(step)
                pending.append(_text(step))
    return [s for s in SHARED_STEPS if s in found]


def statement(name: str) -> str:
    """The complete statement for report ``name``."""
    return with_shared_steps(_text(name), exclude=name)


def with_shared_steps(body: str, exclude: str = "") -> str:
    """``body`` with the shared steps it names prepended as common table expressions."""
    steps = _needed(body, exclude)
    if not steps:
        return body
    prefix = "WITH " + ",\n".join(f"{s} AS (\n{_text(s)}\n)" for s in steps)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return prefix + ",\n" + stripped[5:]
    return prefix + "\n" + stripped


# Statements that are building blocks or exact inputs for checking approximate reports.
HELPERS = {
    "opensky_with_times", "lockdown_periods_parsed", "eurocontrol_with_delays",
    "duration_values_by_route_year", "delay_values_by_route_year",
}


def statement_names() -> list[str]:
    """Reports whose rows a statement states exactly."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
