"""The eight daily registry KPIs and the reporting period they cover.

Every KPI is a one-row DataFrame for an inclusive period [start, end]. The
daily report computes all eight together, in one chain of aggregations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.functions.codes import is_approved, sell_amount, signed_units, surrender_amount
from navbook.functions.dates import date_lit, month_start
from navbook.functions.formatting import indian_grouping, report_day, round_half_up
from navbook.operators.ledger import (
    ACCOUNT,
    APP,
    INVESTOR,
    STOCK,
    active_holdings,
    first_transaction,
    full_surrender_accounts,
    units_held,
)
from navbook.sources.files import Registry

KPI_COLUMNS = (
    "total_investor",
    "total_sip_investor",
    "new_added_investor",
    "new_added_sip_investor",
    "no_of_full_surrender_investor",
    "no_of_full_surrender_sip_investor",
    "total_sell_amount",
    "total_surrender_amount",
)
COUNT_KPIS = KPI_COLUMNS[:6]
AMOUNT_KPIS = KPI_COLUMNS[6:]


def business_date_lookup(calendar: DataFrame, today: dt.date) -> DataFrame:
    """The latest business date strictly before ``today``; no row if there is none."""
    return (
        calendar.where(F.col("business_date") < date_lit(today))
        .agg(F.max("business_date").alias("business_date"))
        .where(F.col("business_date").isNotNull())
    )


def month_to_date_period(calendar: DataFrame, today: dt.date) -> DataFrame:
    """First of the month to the last business date before ``today``.

    The month is that of the business date, so on the first working day of a
    month the period is the whole previous month.
    """
    return business_date_lookup(calendar, today).select(
        month_start("business_date").alias("period_start"),
        F.col("business_date").alias("period_end"),
    )


def holding_counts(t: Registry, end: dt.date) -> DataFrame:
    """total_investor (distinct investors) and total_sip_investor (SIP accounts)."""
    return active_holdings(t, end).agg(
        F.count_distinct(INVESTOR).cast("bigint").alias("total_investor"),
        F.count_if(F.col("investment_type_id") == 1).cast("bigint").alias("total_sip_investor"),
    )


def total_investor(t: Registry, start: dt.date | None, end: dt.date) -> DataFrame:
    """Distinct investors with an active holding at ``end`` (``start`` is not used)."""
    return holding_counts(t, end).select("total_investor")


def total_sip_investor(t: Registry, start: dt.date | None, end: dt.date) -> DataFrame:
    """SIP accounts with an active holding at ``end``; an investor's accounts count separately."""
    return holding_counts(t, end).select("total_sip_investor")


def new_added_investor(
    t: Registry, start: dt.date, end: dt.date, accounts_ledger: DataFrame | None = None
) -> DataFrame:
    """Distinct client codes of investors whose first accounts open in the period.

    Investors with any account dated before ``start`` are excluded with NOT IN
    semantics: a single such account with a NULL investor id empties the
    result. That test is a one-row guard instead of a null-aware anti join,
    which Spark could only run as a broadcast of the whole left side.
    """
    before = t.accounts.where(F.col("business_date") < date_lit(start)).select(INVESTOR)
    guard = before.agg(F.count_if(F.col(INVESTOR).isNull()).alias("_null_ids"))
    if accounts_ledger is not None:
        approved_accounts = accounts_ledger.where(F.col("any_approved")).select(ACCOUNT)
    else:
        approved_accounts = (
            t.unit_applications.where(is_approved() & F.col(ACCOUNT).isNotNull())
            .select(ACCOUNT)
            .distinct()
        )
    opened = (
        t.accounts.where(F.col("business_date").between(date_lit(start), date_lit(end)))
        .select(ACCOUNT, INVESTOR)
        .join(approved_accounts, ACCOUNT, "left_semi")
    )
    qualifying = (
        opened.select(INVESTOR)
        .join(t.investors.select(INVESTOR, "portfolio_code"), INVESTOR)
        .join(before.where(F.col(INVESTOR).isNotNull()).distinct(), INVESTOR, "left_anti")
    )
    counted = qualifying.agg(F.count_distinct("portfolio_code").alias("_n"))
    # Both sides are single aggregate rows.
    return counted.crossJoin(guard).select(
        F.when(F.col("_null_ids") > 0, F.lit(0)).otherwise(F.col("_n")).cast("bigint")
        .alias("new_added_investor")
    )


def new_added_sip_investor(
    t: Registry, start: dt.date, end: dt.date, accounts_ledger: DataFrame | None = None
) -> DataFrame:
    """SIP accounts whose first money movement falls in the period."""
    first = first_transaction(t.transactions).where(
        F.col("business_date").between(date_lit(start), date_lit(end))
    )
    sip = (
        t.accounts.where(F.col("investment_type_id") == 1)
        .select(ACCOUNT, INVESTOR)
        .join(t.investors.select(INVESTOR), INVESTOR, "left_semi")
    )
    if accounts_ledger is not None:
        with_apps = accounts_ledger.select(ACCOUNT)
    else:
        with_apps = t.unit_applications.where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT).distinct()
    return (
        first.select(ACCOUNT)
        .join(sip, ACCOUNT, "left_semi")
        .join(with_apps, ACCOUNT, "left_semi")
        .agg(F.count_distinct(ACCOUNT).cast("bigint").alias("new_added_sip_investor"))
    )


def no_of_full_surrender_investor(
    t: Registry, start: dt.date, end: dt.date, accounts_ledger: DataFrame | None = None
) -> DataFrame:
    """Distinct client codes that fully exited in the period."""
    return full_surrender_accounts(t, start, end, accounts_ledger).agg(
        F.count_distinct("portfolio_code").cast("bigint").alias("no_of_full_surrender_investor")
    )


def no_of_full_surrender_sip_investor(
    t: Registry, start: dt.date, end: dt.date, accounts_ledger: DataFrame | None = None
) -> DataFrame:
    """SIP accounts active in the period (a snapshotted application) holding 0 units at ``end``."""
    snapped = t.unit_stock.where(F.col(APP).isNotNull()).select(APP).distinct()
    active = (
        t.unit_applications.where(
            F.col("business_date").between(date_lit(start), date_lit(end))
            & F.col(ACCOUNT).isNotNull()
        )
        .select(APP, ACCOUNT)
        .join(snapped, APP, "left_semi")
        .select(ACCOUNT)
        .distinct()
    )
    sip = (
        t.accounts.where(F.col("investment_type_id") == 1)
        .select(ACCOUNT, INVESTOR)
        .join(t.investors.select(INVESTOR), INVESTOR, "left_semi")
        .select(ACCOUNT)
    )
    held = accounts_ledger if accounts_ledger is not None else units_held(t.unit_applications, end)
    empty = held.where(F.col("units_held") == 0).select(ACCOUNT)
    return (
        active.join(sip, ACCOUNT, "left_semi")
        .join(empty, ACCOUNT, "left_semi")
        .agg(F.count_distinct(ACCOUNT).cast("bigint").alias("no_of_full_surrender_sip_investor"))
    )


def sale_amounts(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """total_sell_amount and total_surrender_amount in one pass over the period."""
    return (
        t.unit_applications.where(F.col("business_date").between(date_lit(start), date_lit(end)))
        .agg(
            F.sum(sell_amount()).cast("decimal(28,2)").alias("total_sell_amount"),
            F.sum(surrender_amount()).cast("decimal(28,2)").alias("total_surrender_amount"),
        )
    )


def total_sell_amount(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Money of approved, honoured purchases posted in the period."""
    return sale_amounts(t, start, end).select("total_sell_amount")


def total_surrender_amount(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Money of approved redemptions posted in the period, whatever the honour code."""
    return sale_amounts(t, start, end).select("total_surrender_amount")


def _account_facts(t: Registry, s: Column, e: Column, view: list[str]) -> DataFrame:
    """Per view and account, every measure the eight KPIs need, from one pass per fact table.

    Applications give the ledger measures and the period's money, snapshots
    (with their application's account and date) give the latest snapshot,
    whether the account was touched in the period and whether it has a
    snapshotted application in the period, and money movements give the
    first movement date. Application rows without an account, or whose
    account is unknown, are kept for the money sums only.
    """
    apps = t.unit_applications
    in_period = F.col("business_date").between(s, e)
    ledger = apps.groupBy(*view, ACCOUNT).agg(
        F.sum(signed_units(with_div=False)).alias("_net"),
        F.sum(F.when(F.col("business_date") <= e, signed_units())).alias("_held"),
        F.max(is_approved()).alias("_approved_app"),
        F.sum(F.when(in_period, sell_amount())).alias("_sell"),
        F.sum(F.when(in_period, surrender_amount())).alias("_surr"),
        F.lit(True).alias("_has_app"),
    )
    owners = apps.where(F.col(ACCOUNT).isNotNull()).select(
        *view, APP, ACCOUNT, F.col("business_date").alias("_app_date")
    )
    snap_date = F.col("business_date")
    snapshots = (
        t.unit_stock.join(owners, [*view, APP])
        .groupBy(*view, ACCOUNT)
        .agg(
            F.max(F.when(snap_date <= e, F.struct(STOCK, "remaining_units"))).alias("_latest"),
            F.max(snap_date.between(s, e)).alias("_touched"),
            F.max(F.col("_app_date").between(s, e)).alias("_snapped_app"),
        )
    )
    first = (
        t.transactions.where(F.col(ACCOUNT).isNotNull())
        .groupBy(*view, ACCOUNT).agg(F.min("business_date").alias("_first_txn"))
    )
    accounts = t.accounts.select(
        *view, ACCOUNT, INVESTOR, (F.col("investment_type_id") == 1).alias("_sip"),
        F.col("business_date").alias("_opened"),
    )
    return (
        accounts.join(snapshots, [*view, ACCOUNT], "left")
        .join(first, [*view, ACCOUNT], "left")
        .join(ledger, [*view, ACCOUNT], "full")
    )


def period_kpis(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """One row: the period and its eight KPIs, NULL as 0."""
    s, e = date_lit(start), date_lit(end)
    row = view_kpis(t, s, e)
    return row.select(s.alias("period_start"), e.alias("period_end"), *KPI_COLUMNS)


def view_kpis(t: Registry, s: Column, e: Column, view: Sequence[str] = ()) -> DataFrame:
    """The eight KPIs of the period from ``s`` to ``e``, NULL as 0: one row, or one per view.

    With ``view``, every table but the calendar has these columns, and the KPIs
    of each combination of their values come from the rows that carry it. The period
    may then depend on them.

    The KPIs are one chain of aggregations over per-account facts: per
    investor (accounts of the investor), then per client code, then one
    row, so each fact table is read once and no branch is recomputed.
    """
    view = list(view)
    facts = _account_facts(t, s, e, view)
    active = F.coalesce(F.col("_latest.remaining_units"), F.lit(0)) > 0
    status_zero = F.col("_net") == 0
    status_positive = F.col("_net") > 0
    has_app = F.coalesce(F.col("_has_app"), F.lit(False))
    per_investor = facts.groupBy(*view, INVESTOR).agg(
        F.count_if(active).alias("_active"),
        F.count_if(active & F.col("_sip")).alias("_active_sip"),
        F.max(F.col("_opened") < s).alias("_before"),
        F.max(F.col("_opened").between(s, e) & F.col("_approved_app")).alias("_opened_approved"),
        F.count_if(F.col("_sip") & has_app & F.col("_first_txn").between(s, e)).alias("_new_sip"),
        F.count_if(F.col("_sip") & F.col("_snapped_app") & (F.col("_held") == 0)).alias("_empty_sip"),
        F.max(F.col("_touched") & status_zero).alias("_exited"),
        F.max(F.col("_touched") & status_positive).alias("_holding"),
        F.sum("_sell").alias("_sell"),
        F.sum("_surr").alias("_surr"),
    )
    investors = t.investors.select(
        *view,
        INVESTOR,
        "portfolio_code",
        F.lit(True).alias("_exists"),
        is_approved().alias("_ok"),
        (F.col("business_date") <= e).alias("_registered"),
    )
    known = F.coalesce(F.col("_exists"), F.lit(False))
    approved = F.coalesce(F.col("_ok"), F.lit(False))
    registered = approved & F.coalesce(F.col("_registered"), F.lit(False))
    per_code = (
        per_investor.join(investors, [*view, INVESTOR], "left")
        .groupBy(*view, "portfolio_code")
        .agg(
            F.count_if(registered & (F.col("_active") > 0)).alias("_k1"),
            F.sum(F.when(registered, F.col("_active_sip"))).alias("_k2"),
            F.max(known & ~F.coalesce(F.col("_before"), F.lit(False))
                  & F.coalesce(F.col("_opened_approved"), F.lit(False))).alias("_new_client"),
            F.max(F.col(INVESTOR).isNull() & F.coalesce(F.col("_before"), F.lit(False))).alias("_null_before"),
            F.sum(F.when(known, F.col("_new_sip"))).alias("_k4"),
            F.max(approved & F.coalesce(F.col("_exited"), F.lit(False))).alias("_exited"),
            F.max(approved & F.coalesce(F.col("_holding"), F.lit(False))).alias("_holding"),
            F.sum(F.when(known, F.col("_empty_sip"))).alias("_k6"),
            F.sum("_sell").alias("_sell"),
            F.sum("_surr").alias("_surr"),
        )
    )
    coded = F.col("portfolio_code").isNotNull()
    row = per_code.groupBy(*view).agg(
        F.sum("_k1").alias("total_investor"),
        F.sum("_k2").alias("total_sip_investor"),
        F.when(F.max("_null_before"), F.lit(0))
        .otherwise(F.count_if(coded & F.col("_new_client"))).alias("new_added_investor"),
        F.sum("_k4").alias("new_added_sip_investor"),
        F.count_if(coded & F.col("_exited") & ~F.col("_holding")).alias("no_of_full_surrender_investor"),
        F.sum("_k6").alias("no_of_full_surrender_sip_investor"),
        F.sum("_sell").alias("total_sell_amount"),
        F.sum("_surr").alias("total_surrender_amount"),
    )
    zero_money = F.lit(0).cast("decimal(28,2)")
    return row.select(
        *view,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_KPIS],
        *[F.coalesce(F.col(c), zero_money).cast("decimal(28,2)").alias(c) for c in AMOUNT_KPIS],
    )


def resolve_period(t: Registry, today: dt.date) -> tuple[dt.date, dt.date] | None:
    """The month-to-date period for a run day, read as two dates (one tiny row)."""
    row = month_to_date_period(t.business_calendar, today).first()
    return None if row is None else (row["period_start"], row["period_end"])


def daily_kpi_report(t: Registry, today: dt.date, round_amounts: bool = False) -> DataFrame:
    """The KPI row a run on ``today`` reports: month to date, ending at the last business day.

    ``round_amounts`` rounds the two money KPIs to whole units, halves up.
    """
    period = resolve_period(t, today)
    row = period_kpis(t, today, today).limit(0) if period is None else period_kpis(t, *period)
    if round_amounts:
        for c in AMOUNT_KPIS:
            row = row.withColumn(c, round_half_up(c).cast("decimal(28,2)"))
    return row


def kpi_summary_sheet(kpis: DataFrame, today: dt.date) -> DataFrame:
    """The three-line management summary of a KPI row.

    Lines are Total Client, Total SIP and Sale with columns number or sale,
    added, surrendered and net. Counts are plain integers; money uses Indian
    digit grouping.
    """

    def count_text(c):
        return F.col(c).cast("bigint").cast("string")

    lines = F.array(
        F.struct(
            F.lit("Total Client").alias("item"),
            count_text("total_investor").alias("number_or_sale"),
            count_text("new_added_investor").alias("added"),
            count_text("no_of_full_surrender_investor").alias("surrendered"),
            (F.col("new_added_investor") - F.col("no_of_full_surrender_investor"))
            .cast("bigint").cast("string").alias("net"),
        ),
        F.struct(
            F.lit("Total SIP").alias("item"),
            count_text("total_sip_investor").alias("number_or_sale"),
            count_text("new_added_sip_investor").alias("added"),
            count_text("no_of_full_surrender_sip_investor").alias("surrendered"),
            (F.col("new_added_sip_investor") - F.col("no_of_full_surrender_sip_investor"))
            .cast("bigint").cast("string").alias("net"),
        ),
        F.struct(
            F.lit("Sale").alias("item"),
            indian_grouping("total_sell_amount").alias("number_or_sale"),
            F.lit("-").alias("added"),
            indian_grouping("total_surrender_amount").alias("surrendered"),
            indian_grouping(F.col("total_sell_amount") - F.col("total_surrender_amount")).alias("net"),
        ),
    )
    return kpis.select(F.inline(lines)).withColumn("report_date", report_day(today))
