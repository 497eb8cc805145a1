"""Ledger operators shared by the registry reports.

Each function takes DataFrames (or a ``Registry``) and returns a lazy
DataFrame. Per-account results are built with grouped aggregates rather than
windows wherever possible: ``max``/``min`` of a struct picks "the row with
the highest id" in one aggregate that Spark combines map-side, so the
omnibus account that holds a large share of all rows never becomes one huge
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navbook.functions.codes import code, is_approved, is_surr, signed_units
from navbook.functions.dates import date_lit
from navbook.sources.files import Registry

ACCOUNT = "investor_account_id"
APP = "investor_unit_app_id"
STOCK = "investor_unit_stock_id"
INVESTOR = "investor_details_id"


def _in_range(col: str, end: dt.date, start: dt.date | None = None):
    cond = F.col(col) <= date_lit(end)
    if start is not None:
        cond = cond & (F.col(col) >= date_lit(start))
    return cond


def snapshot_accounts(apps: DataFrame, stock: DataFrame) -> DataFrame:
    """Snapshots with the account of their application (inner join on app id).

    The application id is unique, so the join key is not skewed even though
    accounts are.
    """
    return stock.join(
        apps.where(F.col(ACCOUNT).isNotNull()).select(APP, ACCOUNT), APP
    )


def attach_by_day(facts: DataFrame, per_account: DataFrame, day: str = "business_date") -> DataFrame:
    """Join per-account columns onto fact rows keyed by (account, day).

    A plain join on the account sends all rows of a busy account to one
    task. Joining the per-account table to the distinct (account, day)
    pairs first, and the facts to those pairs on both columns, spreads such
    an account over its days. Rows with a NULL day are kept.
    """
    key = "_attach_day"
    tagged = facts.withColumn(key, F.coalesce(F.col(day), F.lit("9999-12-31").cast("date")))
    pairs = tagged.select(ACCOUNT, key).distinct().join(per_account, ACCOUNT)
    return tagged.join(pairs, [ACCOUNT, key]).drop(key)


def latest_snapshot(
    apps: DataFrame, stock: DataFrame, end: dt.date, start: dt.date | None = None
) -> DataFrame:
    """Per account, the snapshot with the highest id dated in the bounds.

    Snapshots without a matching application or with a NULL date are
    ignored. A back-dated snapshot with a higher id still wins.
    """
    s = stock.where(F.col("business_date").isNotNull() & _in_range("business_date", end, start))
    best = (
        snapshot_accounts(apps, s)
        .groupBy(ACCOUNT)
        .agg(
            F.max(
                F.struct(
                    F.col(STOCK),
                    F.col(APP),
                    F.col("business_date"),
                    F.col("remaining_units"),
                    F.col("free_units"),
                )
            ).alias("s")
        )
    )
    return best.select(ACCOUNT, "s.*")


def active_holdings(t: Registry, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Accounts of approved investors whose latest snapshot shows units.

    The balance test applies to the chosen latest snapshot, so an older
    positive snapshot never stands in for a newer empty one.
    """
    latest = latest_snapshot(t.unit_applications, t.unit_stock, end, start).where(
        F.coalesce(F.col("remaining_units"), F.lit(0)) > 0
    )
    investors = t.investors.where(
        is_approved() & F.col("business_date").isNotNull() & _in_range("business_date", end, start)
    ).select(INVESTOR)
    accounts = t.accounts.select(ACCOUNT, INVESTOR, "investment_type_id")
    return (
        latest.join(accounts, ACCOUNT)
        .join(investors, INVESTOR, "left_semi")
        .select(ACCOUNT, INVESTOR, "investment_type_id", STOCK, "remaining_units")
    )


def net_units(apps: DataFrame) -> DataFrame:
    """Per account, all-time purchased less redeemed units, dividends ignored."""
    net = (
        apps.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.sum(signed_units(with_div=False)).cast("decimal(28,4)").alias("net_units"))
    )
    return net.withColumn(
        "status",
        F.when(F.col("net_units") == 0, "zero")
        .when(F.col("net_units") > 0, "positive")
        .otherwise("negative"),
    )


def units_held(apps: DataFrame, end: dt.date | None) -> DataFrame:
    """Per account, sell + div - surr units of applications dated up to ``end``.

    ``end=None`` means no date bound, NULL-dated rows included.
    """
    rows = apps.where(F.col(ACCOUNT).isNotNull())
    if end is not None:
        rows = rows.where(F.col("business_date") <= date_lit(end))
    return rows.groupBy(ACCOUNT).agg(
        F.sum(signed_units()).cast("decimal(28,4)").alias("units_held")
    )


def first_transaction(txns: DataFrame) -> DataFrame:
    """Per account, the first money movement by value date, then id; NULL dates last.

    Exact re-delivered copies compare equal, so they cannot change the pick.
    """
    first = (
        txns.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.min(
                F.struct(
                    F.col("business_date").isNull().alias("undated"),
                    F.col("business_date"),
                    F.col("transaction_details_id"),
                    F.col("transaction_amount"),
                )
            ).alias("t")
        )
    )
    return first.select(
        ACCOUNT, "t.transaction_details_id", "t.business_date", "t.transaction_amount"
    )


def last_transaction(txns: DataFrame) -> DataFrame:
    """Per account, the money movement with the highest id, whatever its date."""
    last = (
        txns.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.max(
                F.struct(
                    F.col("transaction_details_id"),
                    F.col("business_date"),
                    F.col("transaction_amount"),
                )
            ).alias("t")
        )
    )
    return last.select(
        ACCOUNT, "t.transaction_details_id", "t.business_date", "t.transaction_amount"
    )


def dedup_transactions(txns: DataFrame) -> DataFrame:
    """Money movements with exact re-delivered repeats collapsed to one row."""
    return txns.distinct()


def eligible_exit_accounts(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Accounts of approved investors with a snapshot dated in [start, end]."""
    in_period = t.unit_stock.where(
        F.col("business_date").between(date_lit(start), date_lit(end))
    ).select(APP)
    touched = snapshot_accounts(t.unit_applications, in_period).select(ACCOUNT).distinct()
    investors = t.investors.where(is_approved()).select(INVESTOR, "portfolio_code")
    return (
        touched.join(t.accounts.select(ACCOUNT, INVESTOR), ACCOUNT)
        .join(investors, INVESTOR)
        .select(ACCOUNT, INVESTOR, "portfolio_code")
    )


def account_ledger(apps: DataFrame, end: dt.date) -> DataFrame:
    """Per account, several ledger measures from one pass over the applications.

    ``net_units`` and ``status`` as in ``net_units``; ``units_held`` as in
    ``units_held(end)`` (NULL when nothing is dated up to ``end``); and
    ``any_approved``, whether any application is approved. Reports that
    need several of them share this one aggregate.
    """
    dated = F.col("business_date") <= date_lit(end)
    agg = (
        apps.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.sum(signed_units(with_div=False)).cast("decimal(28,4)").alias("net_units"),
            F.sum(F.when(dated, signed_units())).cast("decimal(28,4)").alias("units_held"),
            F.coalesce(F.max(is_approved()), F.lit(False)).alias("any_approved"),
        )
    )
    return agg.withColumn(
        "status",
        F.when(F.col("net_units") == 0, "zero")
        .when(F.col("net_units") > 0, "positive")
        .otherwise("negative"),
    )


def full_surrender_accounts(
    t: Registry, start: dt.date, end: dt.date, net: DataFrame | None = None
) -> DataFrame:
    """Accounts that fully exited and whose client code keeps no other active account.

    Net units are all-time and ignore dividends, so an account that also
    redeemed its dividend units ends negative and is neither an exit nor an
    exclusion. A NULL client code is never excluded. ``net`` may supply
    precomputed per-account ``status`` values.
    """
    net = net if net is not None else net_units(t.unit_applications)
    eligible = eligible_exit_accounts(t, start, end).join(
        net.select(ACCOUNT, "status"), ACCOUNT
    )
    keeps_units = (
        eligible.where((F.col("status") == "positive") & F.col("portfolio_code").isNotNull())
        .select("portfolio_code")
        .distinct()
    )
    return (
        eligible.where(F.col("status") == "zero")
        .join(keeps_units, "portfolio_code", "left_anti")
        .select(ACCOUNT, INVESTOR, "portfolio_code")
    )


def latest_nav(nav: DataFrame) -> DataFrame:
    """Per fund, every price row on its latest price date, ties and repeats kept."""
    last_day = nav.groupBy("portfolio_id").agg(F.max("nav_date").alias("nav_date"))
    return nav.join(last_day, ["portfolio_id", "nav_date"]).select(
        "portfolio_id", "nav_date", "sell_price", "surrender_price_less"
    )


def current_valuation(t: Registry) -> DataFrame:
    """Value of each account's free units at the latest fund price.

    Takes the applications on each account's latest application date and,
    for each, the snapshots on that application's latest snapshot date (ties
    kept at both steps), keeps positive free units and prices them at every
    latest-date price row of the snapshot's fund.
    """
    apps = t.unit_applications.where(
        F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull()
    )
    last_app_day = apps.groupBy(ACCOUNT).agg(F.max("business_date").alias("business_date"))
    # Joining on (account, date) spreads a busy account over its dates.
    latest_apps = apps.join(last_app_day, [ACCOUNT, "business_date"]).select(APP, ACCOUNT)

    stock = t.unit_stock.where(F.col("business_date").isNotNull()).join(latest_apps, APP)
    by_app = Window.partitionBy(APP)
    latest_stock = (
        stock.withColumn("_last", F.max("business_date").over(by_app))
        .where((F.col("business_date") == F.col("_last")) & (F.col("free_units") > 0))
    )
    prices = latest_nav(t.nav).select("portfolio_id", "sell_price")
    return latest_stock.join(prices, "portfolio_id").select(
        ACCOUNT,
        APP,
        "portfolio_id",
        "free_units",
        "sell_price",
        (F.col("free_units") * F.col("sell_price")).cast("decimal(38,8)").alias("value"),
    )


def account_activity(apps: DataFrame) -> DataFrame:
    """Per account, money invested (every non-NULL flag but surr) and redemption count."""
    flag = code("sell_surr_flag")
    return (
        apps.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.sum(F.when(flag.isNotNull() & (flag != "surr"), F.col("total_amount")))
            .cast("decimal(28,2)")
            .alias("total_investment"),
            F.count_if(is_surr()).cast("bigint").alias("surr_frequency"),
        )
    )
