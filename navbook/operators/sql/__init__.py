"""Reference SQL for the registry queries, in DuckDB's dialect.

Each file states what one query returns in plain SQL over the registry
tables registered as views under their own names. The SQL is written in
correlated subqueries and plain windows, so comparing it with the Spark
operators checks two independent formulations. Parameters
are written ``$name`` and are substituted as DATE literals.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str, **params: dt.date | str | int) -> str:
    """The SQL text of ``name`` with its parameters filled in."""
    values = {}
    for key, value in params.items():
        if isinstance(value, dt.date):
            values[key] = f"DATE '{value.isoformat()}'"
        else:
            values[key] = str(value)
    return Template((_HERE / f"{name}.sql").read_text()).substitute(values)
