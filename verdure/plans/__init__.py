"""Models of the warehouse: staging, core (dimension, fact, intermediates),
marts, analytics, weather and derived tables, plus whole-warehouse jobs.

Each model is a function of DataFrames; ``verdure.plans.jobs`` wires them to
raw tables in a folder.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over the raw tables as views.

    Used by the tests to cross-check the Spark plans with an independent engine.
    """
    return resources.files("verdure.plans").joinpath("sql", f"{name}.sql").read_text()
