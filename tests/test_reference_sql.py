"""Every job that has reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import importlib
import os

import pytest

from lakeloom.jobs.oracles import REFERENCE_SQL
from tests.conftest import duck, rows_of

# Set LAKELOOM_TEST_SCALES (comma-separated) to compare at other scales, e.g. "sf0.01".
SCALES = os.environ.get("LAKELOOM_TEST_SCALES", "sf0.001,odd").split(",")

JOB_MODULES = ["staging", "keys", "discovery", "summaries", "marts", "quality", "history", "warehouse",
               "sales", "privacy"]


def job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"lakeloom.jobs.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = job(name)(spark, root)
    con = duck(root)
    expected = con.execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected.description]
    assert got.columns == expected_cols
    assert rows_of(got.collect()) == rows_of(expected.fetchall())
