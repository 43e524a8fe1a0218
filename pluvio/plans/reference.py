"""Reference SQL statements kept beside the jobs they describe.

Each ``<name>.sql`` file in this package states, in plain SQL over the stored tables
registered as views under their relation names, what the job of the same name returns.
Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("pluvio.plans").joinpath(f"{name}.sql").read_text()
