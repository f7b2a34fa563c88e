"""Query plans: each module builds DataFrames for one family of reports or jobs.

Beside the modules, ``<query>.sql`` files state in DuckDB SQL what a query
returns over the same tables; the test suite compares each query with its
statement. Where a statement says ``{fact}``, the definition of the sales fact
in ``shared/fact.sql`` takes its place.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if "{fact}" in text:
        text = text.replace("{fact}", folder.joinpath("shared/fact.sql").read_text(encoding="utf-8").strip())
    return text
