"""Report plans: each module builds one family of reports as DataFrames.

Reports with an exactly stated answer also carry a DuckDB statement under
``sql/<report>.sql`` that computes the same result over the same tables; the
tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what report ``name`` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
