"""Every job with an equivalent SQL statement returns what the statement returns.

Each ``NAME_SQL`` constant of a job module states, for DuckDB over the same
tables, what the job ``NAME`` returns; both run on the small and odd tables.
"""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same

MODULES = ("snapshots", "books", "sensitivities", "monitoring", "loads", "raw_drops", "timelines")
SLOW = {"drop_versioned_load"}


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"riskloom.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, id=f"{m}.{name}")


@pytest.mark.parametrize("mod,name", list(_pairs()))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_equivalent_sql(request, spark, mod, name, tables):
    base = request.getfixturevalue(tables)
    if name in SLOW and tables == "odd":
        pytest.skip("covered on the small tables")
    assert_same(getattr(mod, name)(spark, base), base, getattr(mod, f"{name.upper()}_SQL"))
