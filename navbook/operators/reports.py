"""The registry's scheduled reports as DataFrames.

Each report returns its rows with typed, snake_case columns. The labelled
sheet people read is a separate export step (``plans.sinks.export_report``
with the labels below), so the same rows can be tested, written as Parquet
or laid out for people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navbook.functions.codes import code, is_approved, is_sell, is_surr
from navbook.functions.dates import age_years, date_lit, months_crossed
from navbook.functions.formatting import indian_grouping, na_if_blank
from navbook.operators.ledger import (
    ACCOUNT,
    APP,
    INVESTOR,
    account_activity,
    attach_by_day,
    current_valuation,
    first_transaction,
    full_surrender_accounts,
    last_transaction,
    latest_snapshot,
)
from navbook.sources.files import Registry

SIP_SURRENDER_LABELS = (
    "Reg", "Name", "Name of Fund", "First Date of Investment",
    "Duration in Month", "Surrender Amount", "Unit Held", "RM",
)
RM_RANKING_LABELS = ("Serial No", "Name", "Conversion", "Amount")
CONTACT_LABELS = ("Client Name", "Portfolio Code", "Mobile", "Email")


def _funds(t: Registry) -> DataFrame:
    return t.funds.select("portfolio_id", "portfolio_name")


def _staff(t: Registry) -> DataFrame:
    return t.staff.select("user_id", "user_name", "employee_code")


def sip_surrender_report(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Redemptions on SIP accounts in the period, one row per snapshot and RM match.

    The RM is matched on the investor's employee code. There is no status
    filter and no de-duplication: a redemption with two snapshots, or an
    employee code shared by two staff users, gives several rows.
    """
    apps = t.unit_applications.where(
        F.col("business_date").between(date_lit(start), date_lit(end)) & is_surr()
    ).select(APP, ACCOUNT, "business_date", "total_amount")
    accounts = t.accounts.where(F.col("investment_type_id") == 1).select(
        ACCOUNT, INVESTOR, "portfolio_id", "investor_reg_no",
        F.col("business_date").alias("opened"),
    )
    investors = t.investors.select(
        INVESTOR, "investor_name", code("employee_code").alias("_rm_code")
    )
    staff = _staff(t).select("user_name", code("employee_code").alias("_rm_code"))
    stock = t.unit_stock.select(APP, "remaining_units")
    return (
        # One investor may own most applications: owners join accounts, not applications.
        attach_by_day(apps, accounts.join(investors, INVESTOR))
        .join(_funds(t), "portfolio_id")
        .join(stock, APP)
        .join(staff, "_rm_code")
        .select(
            "investor_reg_no",
            "investor_name",
            F.col("portfolio_name").alias("name_of_fund"),
            F.col("opened").alias("first_date_of_investment"),
            months_crossed("opened", date_lit(start)).alias("duration_in_months"),
            F.col("total_amount").alias("surrender_amount"),
            F.col("remaining_units").alias("unit_held"),
            F.col("user_name").alias("rm_name"),
        )
    )


def active_latest_snapshots(t: Registry, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Active holdings with the chosen snapshot's application and the account details."""
    latest = latest_snapshot(t.unit_applications, t.unit_stock, end, start).where(
        F.coalesce(F.col("remaining_units"), F.lit(0)) > 0
    )
    cond = is_approved() & (F.col("business_date") <= date_lit(end))
    if start is not None:
        cond = cond & (F.col("business_date") >= date_lit(start))
    investors = t.investors.where(cond).drop("business_date", "msg_status")
    accounts = t.accounts.drop("business_date")
    return latest.join(accounts, ACCOUNT).join(investors, INVESTOR)


def investor_demographics_report(t: Registry, as_of: dt.date, today: dt.date) -> DataFrame:
    """Profile, money invested and current value of active accounts of named people.

    ``months_of_investment`` runs from the application behind the latest
    snapshot, so it measures time since the last activity. The current
    value is matched on that application and the account's fund; when the
    account has since posted a newer application it is NULL.
    """
    holdings = active_latest_snapshots(t, as_of).where(F.col("investor_name").isNotNull())
    app_dates = t.unit_applications.select(APP, F.col("business_date").alias("_app_date"))
    occupations = t.occupations
    value = current_valuation(t).select(
        F.col(APP), "portfolio_id", F.col("value").alias("current_investment")
    )
    rows = (
        holdings.join(app_dates, APP)
        .join(occupations, "occupation_id", "left")
        .join(_funds(t), "portfolio_id", "left")
        .join(account_activity(t.unit_applications), ACCOUNT, "left")
        .join(value, [APP, "portfolio_id"], "left")
    )
    today_col = date_lit(today)
    return rows.select(
        "investor_name",
        "portfolio_code",
        "occupation",
        "investor_reg_no",
        F.col("portfolio_name").alias("fund_name"),
        age_years("dob", today_col).alias("age"),
        "gender",
        "mailing_address",
        F.col("total_investment").cast("decimal(28,2)").alias("total_investment"),
        F.col("current_investment").cast("decimal(38,8)").alias("current_investment"),
        months_crossed("_app_date", today_col).alias("months_of_investment"),
        F.when(F.col("investment_type_id") == 1, "SIP")
        .when(F.col("investment_type_id") == 2, "NON SIP")
        .alias("fund_type"),
        F.coalesce(F.col("surr_frequency"), F.lit(0)).cast("bigint").alias("surr_frequency"),
    ).distinct()


def rm_sip_ranking_report(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """RMs ranked by approved SIP purchases on SIP accounts opened in the period.

    Purchases of any date count. The RM is the staff user of the investor's
    agent id and the group is the investor's employee code with that name,
    so one name can appear on several rows and a missing match gives a NULL
    name. Applications are summed per account before any join, which keeps
    the omnibus account from loading one join partition.
    """
    per_account = (
        t.unit_applications.where(is_sell() & is_approved() & F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount"))
    )
    opened = t.accounts.where(
        (F.col("investment_type_id") == 1)
        & F.col("business_date").between(date_lit(start), date_lit(end))
    ).select(ACCOUNT, INVESTOR)
    investors = t.investors.select(INVESTOR, code("employee_code").alias("employee_code"), "agent_id")
    staff = _staff(t).select(F.col("user_id").alias("agent_id"), "user_name")
    groups = (
        per_account.join(opened, ACCOUNT)
        .join(investors, INVESTOR)
        .join(staff, "agent_id", "left")
        .groupBy("employee_code", "user_name")
        .agg(
            F.sum("_n").cast("bigint").alias("conversion"),
            F.sum("_amount").cast("decimal(28,2)").alias("total_amount"),
        )
    )
    # One row per RM group: the global ordering runs on a small aggregate.
    order = Window.orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("conversion").desc(),
        F.col("user_name").asc_nulls_last(),
        F.col("employee_code").asc_nulls_last(),
    )
    return groups.select(
        F.row_number().over(order).cast("int").alias("serial_no"),
        F.col("user_name").alias("name"),
        "conversion",
        "total_amount",
        indian_grouping("total_amount").alias("amount_text"),
    )


def rm_sip_ranking_history(t: Registry, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """The RM SIP ranking for every account-opening month in a range, in one job.

    Each month's rows equal ``rm_sip_ranking_report`` for that calendar month:
    approved purchases of any date on SIP accounts opened in the month,
    grouped by the investor's employee code and the agent's name, numbered
    within the month.
    """
    per_account = (
        t.unit_applications.where(is_sell() & is_approved() & F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount"))
    )
    lo = F.trunc(date_lit(first_month), "month")
    hi = F.add_months(F.trunc(date_lit(last_month), "month"), 1)
    opened = t.accounts.where(
        (F.col("investment_type_id") == 1) & (F.col("business_date") >= lo) & (F.col("business_date") < hi)
    ).select(ACCOUNT, INVESTOR, F.trunc("business_date", "month").alias("month"))
    investors = t.investors.select(INVESTOR, code("employee_code").alias("employee_code"), "agent_id")
    staff = _staff(t).select(F.col("user_id").alias("agent_id"), "user_name")
    groups = (
        per_account.join(opened, ACCOUNT)
        .join(investors, INVESTOR)
        .join(staff, "agent_id", "left")
        .groupBy("month", "employee_code", "user_name")
        .agg(
            F.sum("_n").cast("bigint").alias("conversion"),
            F.sum("_amount").cast("decimal(28,2)").alias("total_amount"),
        )
    )
    # Partitions are months, each holding one row per RM group.
    order = Window.partitionBy("month").orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("conversion").desc(),
        F.col("user_name").asc_nulls_last(),
        F.col("employee_code").asc_nulls_last(),
    )
    return groups.select(
        "month",
        F.row_number().over(order).cast("int").alias("serial_no"),
        F.col("user_name").alias("name"),
        "conversion",
        "total_amount",
        indian_grouping("total_amount").alias("amount_text"),
    )


def attach_returns(rows: DataFrame, returns: DataFrame) -> DataFrame:
    """Add the supplied ``total_return`` per client code and fund name, 0 when absent."""
    supplied = returns.select("portfolio_code", "fund_name", "total_return").distinct()
    return rows.join(supplied, ["portfolio_code", "fund_name"], "left").withColumn(
        "total_return", F.coalesce(F.col("total_return"), F.lit(0).cast("decimal(18,2)"))
    )


def full_surrender_report(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Clients who fully exited in the period, with RM, contacts, fund and amounts."""
    exits = full_surrender_accounts(t, start, end).select(ACCOUNT, INVESTOR)
    investors = t.investors.select(INVESTOR, "investor_name", "portfolio_code", "mobile", "email", "agent_id")
    staff = _staff(t).select(F.col("user_id").alias("agent_id"), F.col("user_name").alias("rm_name"))
    accounts = t.accounts.select(ACCOUNT, "portfolio_id", "investment_type_id")
    first = first_transaction(t.transactions).select(
        ACCOUNT, F.col("business_date").alias("first_date_of_investment")
    )
    last = last_transaction(t.transactions).select(
        ACCOUNT, F.col("transaction_amount").alias("surrender_amount")
    )
    rows = (
        exits.join(investors, INVESTOR)
        .join(staff, "agent_id")
        .join(accounts, ACCOUNT)
        .join(_funds(t).withColumnRenamed("portfolio_name", "fund_name"), "portfolio_id")
        .join(first, ACCOUNT)
        .join(last, ACCOUNT, "left")
        .select(
            "investor_name",
            "portfolio_code",
            "rm_name",
            "mobile",
            "email",
            "fund_name",
            F.when(F.col("investment_type_id") == 1, "SIP").otherwise("NON-SIP").alias("investment_type"),
            "first_date_of_investment",
            "surrender_amount",
        )
        .distinct()
    )
    out = attach_returns(rows, t.fund_returns)
    return out.select(
        "investor_name", "portfolio_code", "rm_name", "mobile", "email", "fund_name",
        "investment_type", "first_date_of_investment", "surrender_amount", "total_return",
    )


def investor_contacts_report(t: Registry, start: dt.date, end: dt.date) -> DataFrame:
    """Contacts of investors registered in the period holding units at a snapshot in it.

    Blanks become 'N/A' after the de-duplication, so two rows that differ
    only as NULL and empty both stay.
    """
    rows = (
        active_latest_snapshots(t, end, start)
        .select(
            F.coalesce("investor_name", "institution_name").alias("client_name"),
            "portfolio_code",
            "mobile",
            "email",
        )
        .distinct()
    )
    return rows.select(*[na_if_blank(c).alias(c) for c in rows.columns])
