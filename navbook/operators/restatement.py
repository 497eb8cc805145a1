"""How back-dated postings change KPIs that were already reported.

Two time axes meet here: the date a row is posted for, and when it was recorded.
Ids are given in the order of recording, so what was known at a month's end are
the rows of each table before the first one dated later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.functions.dates import date_lit, month_start
from navbook.operators.kpis import KPI_COLUMNS, view_kpis
from navbook.operators.ledger import ACCOUNT, APP, INVESTOR, STOCK
from navbook.sources.files import Registry

RECORDED = {
    "investors": INVESTOR, "accounts": ACCOUNT, "unit_applications": APP, "unit_stock": STOCK,
    "transactions": "transaction_details_id",
}
VIEW = ["month_end", "as_reported"]
REPORT = (
    "month_end date, kpi string, first_reported decimal(28,2), restated decimal(28,2), change decimal(29,2)"
)


def _month_ends(calendar: DataFrame, first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """The last business date in the range of each calendar month: one row a month."""
    days = calendar.where(F.col("business_date").between(date_lit(first_day), date_lit(last_day)))
    return sorted(row[1] for row in days.groupBy(month_start("business_date")).agg(F.max("business_date")).collect())


def _first_unknown(df: DataFrame, id_col: str, ends: list[dt.date]) -> list[int | None]:
    """For each month end, the id from which on rows were recorded later; None if all were known."""
    return list(df.agg(*[
        F.min(F.when(F.col("business_date") > date_lit(end), F.col(id_col))).alias(f"m{i}") for i, end in enumerate(ends)
    ]).first())


def _views(ends: list[dt.date], unknown: list[int | None], id_col: str) -> Column:
    """The views a row belongs to: every month as it stands now, and as reported if it was known."""
    def view(end: dt.date, as_reported: bool, limit: int | None) -> Column:
        return F.struct(
            date_lit(end).alias("month_end"), F.lit(as_reported).alias("as_reported"), F.lit(limit).cast("long").alias("limit")
        )

    views = [view(end, False, None) for end in ends] + [view(end, True, limit) for end, limit in zip(ends, unknown)]
    return F.filter(F.array(*views), lambda v: v["limit"].isNull() | (F.col(id_col) < v["limit"]))


def kpi_restatement_report(t: Registry, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """For each month of the range, every KPI as reported at its end and as it stands now.

    A month's figures are those of the daily report for its last business date.
    All months and both states come from one pass over each table: a row is copied to the
    views it belongs to, two a month, and the KPIs are computed per view. No business date
    in the range gives no rows.
    """
    spark = t.business_calendar.sparkSession
    ends = _month_ends(t.business_calendar, first_day, last_day)
    if not ends:
        return spark.createDataFrame([], REPORT)
    tables = {}
    for name, id_col in RECORDED.items():
        df = getattr(t, name)
        views = _views(ends, _first_unknown(df, id_col, ends), id_col)
        seen = df.select("*", F.explode(views).alias("_view"))
        tables[name] = seen.select("*", *(f"_view.{c}" for c in VIEW)).drop("_view")
    kpis = view_kpis(t.replace(**tables), month_start("month_end"), F.col("month_end"), VIEW)
    values = F.array(*[
        F.struct(F.lit(name).alias("kpi"), F.col(name).cast("decimal(28,2)").alias("value")) for name in KPI_COLUMNS
    ])
    lines = kpis.select(*VIEW, F.inline(values)).groupBy("month_end", "kpi").agg(
        F.max(F.when(F.col("as_reported"), F.col("value"))).alias("first_reported"),
        F.max(F.when(~F.col("as_reported"), F.col("value"))).alias("restated"),
    )
    # A month of which nothing was known yet has no rows of its own.
    asked = spark.createDataFrame([(end, kpi) for end in ends for kpi in KPI_COLUMNS], "month_end date, kpi string")
    none = F.lit(0).cast("decimal(28,2)")
    first, now = F.coalesce("first_reported", none), F.coalesce("restated", none)
    return asked.join(lines, ["month_end", "kpi"], "left").select(
        "month_end", "kpi", first.alias("first_reported"), now.alias("restated"),
        (now - first).cast("decimal(29,2)").alias("change"),
    )
