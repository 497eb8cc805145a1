"""The daily KPI row for every business date of a range, in one job.

Re-running the daily report once per date would rescan the ledger for
each day. Instead every KPI is written as a step function of the period
end: each account, investor or client code contributes +1 on the day it
starts to count and -1 on the day it stops (the next month for the
month-to-date KPIs), and money contributes +amount and -amount likewise.
The events are summed per date, which Spark combines map-side, and a
running sum over the resulting small per-date table gives the value at
each period end. The period of end date ``e`` is [first of e's month, e].
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navbook.functions.codes import is_approved, sell_amount, signed_units, surrender_amount
from navbook.functions.dates import date_lit, month_start
from navbook.operators.kpis import AMOUNT_KPIS, COUNT_KPIS, KPI_COLUMNS
from navbook.operators.ledger import (
    ACCOUNT,
    APP,
    INVESTOR,
    STOCK,
    first_transaction,
)
from navbook.sources.files import Registry

DAY = "d"
DELTA = "delta"
SNAPSHOT_BEST = "struct<investor_unit_stock_id:bigint,remaining_units:decimal(18,4)>"


def _next_month(c: Column) -> Column:
    return F.add_months(month_start(c), 1)


def _events(df: DataFrame, *changes: tuple[Column, Column]) -> DataFrame:
    """The (day, delta) changes of every row, from one pass over ``df``."""
    rows = [F.struct(day.alias(DAY), delta.cast("decimal(38,4)").alias(DELTA)) for day, delta in changes]
    return df.select(F.inline(F.array(*rows)))


def _month_window(df: DataFrame, start: Column, weight: Column | None = None) -> DataFrame:
    """+w on ``start`` and -w on the first day of the next month."""
    w = weight if weight is not None else F.lit(1)
    return _events(df, (start, w), (_next_month(start), -w))


def _values_at(name: str, events: DataFrame, ends: DataFrame) -> DataFrame:
    """Running sum of the events at every period end (events on the end day included)."""
    per_day = events.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(F.sum(DELTA).alias(DELTA))
    marks = ends.select(F.col("period_end").alias(DAY), F.lit(None).cast("decimal(38,4)").alias(DELTA))
    timeline = per_day.withColumn("_kind", F.lit(0)).unionByName(marks.withColumn("_kind", F.lit(1)))
    # One row per event day plus one per period end: a small table.
    upto = Window.orderBy(DAY, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.withColumn(name, F.coalesce(F.sum(DELTA).over(upto), F.lit(0)))
        .where(F.col("_kind") == 1)
        .select(F.col(DAY).alias("period_end"), name)
    )


def shared_inputs(t: Registry, last_day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The two per-(account, day) tables every KPI series is derived from.

    ``by_day``: applications summed per (account, posting day), with signed
    units, purchase-minus-redemption units, an approval flag and the day's
    approved purchase and redemption money (NULL accounts and days kept).
    ``snapped``: per account and day, the best snapshot dated that day
    (``kind`` 'snap', up to ``last_day``) and the posting days of
    applications that have a snapshot (``kind`` 'app'), from one join of
    snapshots to their applications.
    """
    by_day = t.unit_applications.groupBy(ACCOUNT, "business_date").agg(
        F.sum(signed_units()).alias("_units"),
        F.sum(signed_units(with_div=False)).alias("_net"),
        F.max(is_approved()).alias("_approved"),
        F.sum(sell_amount()).alias("_sell"),
        F.sum(surrender_amount()).alias("_surr"),
    )
    owners = t.unit_applications.where(F.col(ACCOUNT).isNotNull()).select(
        APP, ACCOUNT, F.col("business_date").alias("_app_day")
    )
    last = date_lit(last_day)
    snap_day = F.when(F.col("business_date") <= last, F.col("business_date"))
    app_day = F.when(F.col("_app_day") <= last, F.col("_app_day"))
    best = F.struct(STOCK, "remaining_units")
    both = F.array(
        F.struct(F.lit("snap").alias("kind"), snap_day.alias("day"), best.alias("best")),
        F.struct(F.lit("app").alias("kind"), app_day.alias("day"), F.lit(None).cast(SNAPSHOT_BEST).alias("best")),
    )
    snapped = (
        t.unit_stock.join(owners, APP)
        .select(ACCOUNT, F.explode(both).alias("_e"))
        .select(ACCOUNT, "_e.*")
        .where(F.col("day").isNotNull())
        .groupBy(ACCOUNT, "kind", "day")
        .agg(F.max("best").alias("best"))
    )
    return by_day, snapped


def _holding_intervals(t: Registry, snapped: DataFrame) -> DataFrame:
    """Per account, the day ranges [lo, hi) during which it is an active holding.

    The latest snapshot as of a day is the running maximum, by id, of the
    best snapshot of each snapshot day, and it stays current until the
    account's next snapshot day. The account counts while that snapshot
    shows units and once its approved investor is registered.
    """
    per_day = snapped.where(F.col("kind") == "snap").select(
        ACCOUNT, F.col("day").alias("business_date"), F.col("best").alias("_best")
    )
    timeline = Window.partitionBy(ACCOUNT).orderBy("business_date")
    states = per_day.select(
        ACCOUNT,
        F.col("business_date").alias("_from"),
        F.lead("business_date").over(timeline).alias("_to"),
        F.max("_best").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_state"),
    ).where(F.coalesce(F.col("_state.remaining_units"), F.lit(0)) > 0)
    investors = t.investors.where(is_approved() & F.col("business_date").isNotNull()).select(
        INVESTOR, F.col("business_date").alias("_registered")
    )
    accounts = t.accounts.select(ACCOUNT, INVESTOR, "investment_type_id")
    lo = F.greatest(F.col("_from"), F.col("_registered"))
    return (
        states.join(accounts, ACCOUNT)
        .join(investors, INVESTOR)
        .select(ACCOUNT, INVESTOR, "investment_type_id", lo.alias("lo"), F.col("_to").alias("hi"))
        .where(F.col("hi").isNull() | (F.col("lo") < F.col("hi")))
    )


def _interval_events(df: DataFrame) -> DataFrame:
    return _events(df, (F.col("lo"), F.lit(1)), (F.col("hi"), F.lit(-1)))


def _total_investor_events(intervals: DataFrame) -> DataFrame:
    """+1 when an investor gets a first active account, -1 when the last one stops."""
    per_investor = (
        intervals.select(INVESTOR, F.inline(F.array(
            F.struct(F.col("lo").alias(DAY), F.lit(1).alias(DELTA)),
            F.struct(F.col("hi").alias(DAY), F.lit(-1).alias(DELTA)),
        )))
        .where(F.col(DAY).isNotNull())
        .groupBy(INVESTOR, DAY)
        .agg(F.sum(DELTA).alias(DELTA))
    )
    timeline = Window.partitionBy(INVESTOR).orderBy(DAY)
    counts = per_investor.withColumn(
        "_active", F.sum(DELTA).over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_was", F.coalesce(F.lag("_active").over(timeline), F.lit(0)))
    change = (
        F.when((F.col("_was") <= 0) & (F.col("_active") > 0), 1)
        .when((F.col("_was") > 0) & (F.col("_active") <= 0), -1)
        .otherwise(0)
    )
    return _events(counts, (F.col(DAY), change))


def _new_client_events(t: Registry, by_day: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events for new client codes, and the first day a NULL-investor account predates.

    An investor is new in the month of its first account and counts from
    the first opening date of an account with an approved application,
    provided that falls in the same month. A code counts from the earliest
    such date of its investors until the month ends.
    """
    approved = by_day.where(F.col("_approved") & F.col(ACCOUNT).isNotNull()).select(ACCOUNT).distinct()
    accounts = t.accounts.where(F.col("business_date").isNotNull())
    opened = accounts.where(F.col(INVESTOR).isNotNull()).groupBy(INVESTOR).agg(
        F.min("business_date").alias("_first")
    )
    qualified = (
        accounts.join(approved, ACCOUNT, "left_semi")
        .where(F.col(INVESTOR).isNotNull())
        .groupBy(INVESTOR)
        .agg(F.min("business_date").alias("_q"))
    )
    codes = (
        opened.join(qualified, INVESTOR)
        .where(month_start("_first") == month_start("_q"))
        .join(t.investors.where(F.col("portfolio_code").isNotNull()).select(INVESTOR, "portfolio_code"), INVESTOR)
        .groupBy("portfolio_code", month_start("_q").alias("_m"))
        .agg(F.min("_q").alias("_q"))
    )
    null_guard = accounts.where(F.col(INVESTOR).isNull()).agg(F.min("business_date").alias("_null_since"))
    return _month_window(codes, F.col("_q")), null_guard


def _new_sip_events(t: Registry, by_day: DataFrame) -> DataFrame:
    first = first_transaction(t.transactions).where(F.col("business_date").isNotNull())
    sip = (
        t.accounts.where(F.col("investment_type_id") == 1)
        .select(ACCOUNT, INVESTOR)
        .join(t.investors.select(INVESTOR), INVESTOR, "left_semi")
    )
    with_apps = by_day.where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT).distinct()
    counted = first.join(sip, ACCOUNT, "left_semi").join(with_apps, ACCOUNT, "left_semi")
    return _month_window(counted, F.col("business_date"))


def _full_exit_events(t: Registry, by_day: DataFrame, snapped: DataFrame) -> DataFrame:
    """Client codes with an exited account touched this month and no touched account holding units."""
    touched = (
        snapped.where(F.col("kind") == "snap")
        .groupBy(ACCOUNT, month_start("day").alias("_m"))
        .agg(F.min("day").alias("_seen"))
    )
    net = by_day.where(F.col(ACCOUNT).isNotNull()).groupBy(ACCOUNT).agg(F.sum("_net").alias("_net"))
    status = net.select(
        ACCOUNT,
        F.when(F.col("_net") == 0, "zero").when(F.col("_net") > 0, "positive").otherwise("negative").alias("status"),
    )
    investors = t.investors.where(is_approved() & F.col("portfolio_code").isNotNull()).select(
        INVESTOR, "portfolio_code"
    )
    per_code = (
        touched.join(t.accounts.select(ACCOUNT, INVESTOR), ACCOUNT)
        .join(investors, INVESTOR)
        .join(status, ACCOUNT)
        .groupBy("portfolio_code", "_m")
        .agg(
            F.min(F.when(F.col("status") == "zero", F.col("_seen"))).alias("_z"),
            F.min(F.when(F.col("status") == "positive", F.col("_seen"))).alias("_p"),
        )
        .where(F.col("_z").isNotNull() & (F.col("_p").isNull() | (F.col("_p") > F.col("_z"))))
    )
    stop = F.coalesce(F.col("_p"), F.add_months(F.col("_m"), 1))
    return _events(per_code, (F.col("_z"), F.lit(1)), (stop, F.lit(-1)))


def _empty_sip_events(t: Registry, by_day: DataFrame, snapped: DataFrame) -> DataFrame:
    """SIP accounts with a snapshotted application this month while they hold exactly 0 units."""
    sip = (
        t.accounts.where(F.col("investment_type_id") == 1)
        .select(ACCOUNT, INVESTOR)
        .join(t.investors.select(INVESTOR), INVESTOR, "left_semi")
        .select(ACCOUNT)
    )
    active = (
        snapped.where(F.col("kind") == "app")
        .groupBy(ACCOUNT, month_start("day").alias("_m"))
        .agg(F.min("day").alias("_a"))
        .join(sip, ACCOUNT, "left_semi")
    )
    per_day = by_day.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull()).select(
        ACCOUNT, "business_date", F.col("_units").alias("_u")
    )
    timeline = Window.partitionBy(ACCOUNT).orderBy("business_date")
    empty = (
        per_day.select(
            ACCOUNT,
            F.col("business_date").alias("_from"),
            F.lead("business_date").over(timeline).alias("_to"),
            F.sum("_u").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_held"),
        )
        .where(F.col("_held") == 0)
        .join(sip, ACCOUNT, "left_semi")
    )
    month_end = F.add_months(F.col("_m"), 1)
    lo = F.greatest(F.col("_from"), F.col("_a"))
    hi = F.least(F.coalesce(F.col("_to"), month_end), month_end)
    spans = empty.join(active, ACCOUNT).select(lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi"))
    return _interval_events(spans)


def _money_events(by_day: DataFrame, last_day: dt.date) -> tuple[DataFrame, DataFrame]:
    daily = (
        by_day.where(F.col("business_date").isNotNull() & (F.col("business_date") <= date_lit(last_day)))
        .groupBy("business_date")
        .agg(F.sum("_sell").alias("_sell"), F.sum("_surr").alias("_surr"))
    )
    sell = _month_window(daily.where(F.col("_sell").isNotNull()), F.col("business_date"), F.col("_sell"))
    surr = _month_window(daily.where(F.col("_surr").isNotNull()), F.col("business_date"), F.col("_surr"))
    return sell, surr


def kpi_history(
    t: Registry,
    first_day: dt.date,
    last_day: dt.date,
    ends: DataFrame | None = None,
) -> DataFrame:
    """One KPI row per business date in [first_day, last_day], as the daily job reports it.

    ``ends`` (a ``period_end`` column) restricts the rows to chosen dates of
    the range, e.g. the dates a resumed backfill still lacks.
    """
    if ends is None:
        ends = t.business_calendar.select(F.col("business_date").alias("period_end")).distinct()
    ends = F.broadcast(
        ends.where(F.col("period_end").between(date_lit(first_day), date_lit(last_day)))
    )
    by_day, snapped = shared_inputs(t, last_day)
    intervals = _holding_intervals(t, snapped)
    new_clients, null_guard = _new_client_events(t, by_day)
    sell, surr = _money_events(by_day, last_day)
    series = {
        "total_investor": _total_investor_events(intervals),
        "total_sip_investor": _interval_events(intervals.where(F.col("investment_type_id") == 1)),
        "new_added_investor": new_clients,
        "new_added_sip_investor": _new_sip_events(t, by_day),
        "no_of_full_surrender_investor": _full_exit_events(t, by_day, snapped),
        "no_of_full_surrender_sip_investor": _empty_sip_events(t, by_day, snapped),
        "total_sell_amount": sell,
        "total_surrender_amount": surr,
    }
    values = [_values_at(name, events, ends) for name, events in series.items()]
    row = reduce(lambda a, b: a.join(b, "period_end"), values)
    start = month_start("period_end")
    blocked = F.col("_null_since").isNotNull() & (F.col("_null_since") < start)
    # One row per period end against the single guard row.
    return row.crossJoin(null_guard).select(
        start.alias("period_start"),
        "period_end",
        *[
            (
                F.when(blocked, F.lit(0)).otherwise(F.col(c))
                if c == "new_added_investor"
                else F.col(c)
            ).cast("bigint").alias(c)
            for c in COUNT_KPIS
        ],
        *[F.col(c).cast("decimal(28,2)").alias(c) for c in AMOUNT_KPIS],
    ).select("period_start", "period_end", *KPI_COLUMNS)
