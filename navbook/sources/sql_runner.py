"""Running caller-supplied SQL over the registry tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from navbook.sources.files import Registry


def register_views(t: Registry) -> None:
    """Expose every registry table as a temporary view under its own name."""
    for name, df in t.as_dict().items():
        df.createOrReplaceTempView(name)


def run_report_sql(
    spark: SparkSession, t: Registry, sql: str, params: dict[str, dt.date | str | int] | None = None
) -> DataFrame:
    """Run one SELECT over the registry tables with named parameters.

    Parameters are bound by Spark (``:start``, ``:end`` in the text), never
    spliced into the string. The text is run as a subquery, where Spark accepts
    nothing but a query, so a statement that writes is refused.
    """
    register_views(t)
    try:
        return spark.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)", args=params or {})
    except ParseException as error:
        raise ValueError("only a SELECT statement can be run over the registry") from error
