"""Portfolio analytics over the registry ledger.

Statements, fund flows and holdings, cohorts, lots, returns and rankings.
Per-account work starts with a per-(account, day) aggregate, which Spark
combines map-side; a busy account then reaches joins and windows as at most
one row per posting day instead of all of its applications.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from navbook.functions.codes import (
    code,
    is_approved,
    is_sell,
    is_surr,
    sell_amount,
    signed_units,
    surrender_amount,
)
from navbook.functions.dates import age_years, date_lit, month_start
from navbook.operators.ledger import (
    ACCOUNT,
    APP,
    INVESTOR,
    account_activity,
    active_holdings,
    attach_by_day,
    units_held,
)
from navbook.operators.prefix import running_totals
from navbook.sources.files import Registry

# Workers need not have this package installed: the Python functions run
# inside Spark tasks here are shipped by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def account_statement(apps: DataFrame) -> DataFrame:
    """Every dated application with its signed units and the running balance."""
    rows = apps.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull()).select(
        ACCOUNT,
        APP,
        "business_date",
        code("sell_surr_flag").alias("flag"),
        "total_amount",
        signed_units().alias("signed_units"),
    )
    out = running_totals(
        rows, ACCOUNT, "business_date", APP, {"running_units": "signed_units"}, position="line_no"
    )
    return out.select(
        ACCOUNT,
        F.col("line_no").cast("int").alias("line_no"),
        APP,
        "business_date",
        "flag",
        "total_amount",
        "signed_units",
        F.col("running_units").cast("decimal(28,4)").alias("running_units"),
    )


def _daily_units(t: Registry) -> DataFrame:
    """Signed units per (account, posting day), with the account's fund."""
    per_day = (
        t.unit_applications.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT, "business_date")
        .agg(F.sum(signed_units()).alias("units"))
    )
    funds = t.accounts.where(F.col("portfolio_id").isNotNull()).select(ACCOUNT, "portfolio_id")
    return per_day.join(funds, ACCOUNT)


def _price_as_of(nav: DataFrame, as_of: dt.date) -> DataFrame:
    """Per fund, the latest price date on or before ``as_of`` and its greatest sell price."""
    return (
        nav.where(F.col("nav_date") <= date_lit(as_of))
        .groupBy("portfolio_id", "nav_date")
        .agg(F.max("sell_price").alias("sell_price"))
        .groupBy("portfolio_id")
        .agg(F.max(F.struct("nav_date", "sell_price")).alias("p"))
        .select("portfolio_id", F.col("p.nav_date").alias("price_date"), F.col("p.sell_price").alias("sell_price"))
    )


def fund_aum_daily(t: Registry, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Units and value per fund on each business date of the range.

    Daily fund flows and daily prices are merged with one marker row per
    (fund, business date); a running sum and a running "last price" over
    each fund's time line give the value at every marker. Every input here
    is already reduced to one row per fund and day.
    """
    flows = _daily_units(t).where(F.col("business_date") <= date_lit(last_day)).groupBy(
        "portfolio_id", "business_date"
    ).agg(
        F.sum("units").alias("units")
    )
    prices = (
        t.nav.where(F.col("nav_date") <= date_lit(last_day))
        .groupBy("portfolio_id", F.col("nav_date").alias("business_date"))
        .agg(F.max("sell_price").alias("price"))
    )
    days = t.business_calendar.where(
        F.col("business_date").between(date_lit(first_day), date_lit(last_day))
    ).select("business_date").distinct()
    fund_ids = flows.select("portfolio_id").distinct()
    # The output grid itself: funds (a fixed list) by the business days of the range.
    markers = fund_ids.crossJoin(F.broadcast(days))

    timeline = (
        flows.select("portfolio_id", "business_date", "units",
                     F.lit(None).cast("decimal(18,4)").alias("price"),
                     F.lit(False).alias("has_price"), F.lit(0).alias("kind"))
        .unionByName(
            prices.select("portfolio_id", "business_date",
                          F.lit(None).cast("decimal(38,4)").alias("units"), "price",
                          F.lit(True).alias("has_price"), F.lit(0).alias("kind"))
        )
        .unionByName(
            markers.select("portfolio_id", "business_date",
                           F.lit(None).cast("decimal(38,4)").alias("units"),
                           F.lit(None).cast("decimal(18,4)").alias("price"),
                           F.lit(False).alias("has_price"), F.lit(1).alias("kind"))
        )
    )
    upto = Window.partitionBy("portfolio_id").orderBy("business_date", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    priced = F.when(F.col("has_price"), F.struct(F.col("business_date").alias("d"), F.col("price").alias("p")))
    out = (
        timeline.withColumn("_units", F.sum("units").over(upto))
        .withColumn("_flows", F.count("units").over(upto))
        .withColumn("_price", F.last(priced, ignorenulls=True).over(upto))
        .where((F.col("kind") == 1) & (F.col("_flows") > 0))
    )
    units = F.col("_units").cast("decimal(38,4)")
    price = F.col("_price.p")
    return out.select(
        "portfolio_id",
        "business_date",
        units.alias("units"),
        price.alias("price"),
        (F.col("_units").cast("decimal(23,4)") * price.cast("decimal(14,4)")).cast("decimal(38,8)").alias("value"),
    )


def sip_missed_installments(t: Registry) -> DataFrame:
    """SIP accounts with months lacking an approved purchase between their first and last."""
    months = (
        t.unit_applications.where(
            is_sell() & is_approved() & F.col("business_date").isNotNull() & F.col(ACCOUNT).isNotNull()
        )
        .select(ACCOUNT, month_start("business_date").alias("month"))
        .distinct()
    )
    sip = t.accounts.where(F.col("investment_type_id") == 1).select(ACCOUNT)
    per_account = (
        months.join(sip, ACCOUNT, "left_semi")
        .groupBy(ACCOUNT)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("bigint").alias("paid_months"),
        )
    )
    span = (
        (F.year("last_month") - F.year("first_month")) * 12
        + F.month("last_month") - F.month("first_month") + 1
    )
    return per_account.withColumn("missed_months", (span - F.col("paid_months")).cast("bigint")).where(
        F.col("missed_months") > 0
    )


def active_holdings_by_fund(t: Registry, end: dt.date) -> DataFrame:
    """Active investors, accounts, SIP accounts and snapshot units per fund."""
    funds = t.accounts.select(ACCOUNT, "portfolio_id")
    return (
        active_holdings(t, end)
        .join(funds, ACCOUNT)
        .groupBy("portfolio_id")
        .agg(
            F.count_distinct(INVESTOR).cast("bigint").alias("investors"),
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.count_if(F.col("investment_type_id") == 1).cast("bigint").alias("sip_accounts"),
            F.sum("remaining_units").cast("decimal(38,4)").alias("snapshot_units"),
        )
    )


# Estimates below this many distinct investors are replaced by exact counts.
EXACT_BELOW = 200


def approx_investors_by_fund_month(t: Registry, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct investors with an approved application per fund and month.

    HyperLogLog estimates (relative error ``rsd``) serve the large groups;
    groups whose estimate is small are recounted exactly, which is cheap
    because they are small.
    """
    pairs = (
        t.unit_applications.where(
            is_approved() & F.col("business_date").isNotNull() & F.col(ACCOUNT).isNotNull()
        )
        .select(ACCOUNT, month_start("business_date").alias("month"))
        .distinct()
        .join(t.accounts.select(ACCOUNT, "portfolio_id", INVESTOR), ACCOUNT)
    )
    estimate = pairs.groupBy("portfolio_id", "month").agg(
        F.approx_count_distinct(INVESTOR, rsd).alias("_est")
    )
    small = estimate.where(F.col("_est") < EXACT_BELOW).select("portfolio_id", "month")
    # Null-safe, as accounts without a fund form a group too.
    same_group = [pairs[k].eqNullSafe(small[k]) for k in ("portfolio_id", "month")]
    exact = (
        pairs.join(small, same_group, "left_semi")
        .groupBy("portfolio_id", "month")
        .agg(F.count_distinct(INVESTOR).alias("_exact"))
    )
    keys = ["portfolio_id", "month"]
    joined = estimate.join(exact, [estimate[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(
        estimate["portfolio_id"],
        estimate["month"],
        F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("investors"),
    )


def application_amount_quantiles(t: Registry, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approved purchase amounts per fund.

    ``percentile_approx`` returns amounts that occur in the data with a rank
    error of at most n / ``accuracy``.
    """
    amounts = t.unit_applications.where(
        is_sell() & is_approved() & F.col("total_amount").isNotNull() & F.col(ACCOUNT).isNotNull()
    ).select(ACCOUNT, "business_date", "total_amount")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        attach_by_day(amounts, t.accounts.select(ACCOUNT, "portfolio_id"))
        .groupBy("portfolio_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "portfolio_id",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def fund_flows_monthly(t: Registry) -> DataFrame:
    """Approved purchase and redemption money and net flow per fund and month."""
    per_account = (
        t.unit_applications.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT, month_start("business_date").alias("month"))
        .agg(F.sum(sell_amount()).alias("_sell"), F.sum(surrender_amount()).alias("_surr"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = (
        per_account.join(t.accounts.select(ACCOUNT, "portfolio_id"), ACCOUNT)
        .groupBy("portfolio_id", "month")
        .agg(
            F.coalesce(F.sum("_sell"), zero).cast("decimal(28,2)").alias("sell_amount"),
            F.coalesce(F.sum("_surr"), zero).cast("decimal(28,2)").alias("surrender_amount"),
        )
    )
    return out.withColumn(
        "net_flow", (F.col("sell_amount") - F.col("surrender_amount")).cast("decimal(29,2)")
    )


def rm_monthly_flows(t: Registry) -> DataFrame:
    """Approved purchase and redemption money per relationship manager and month.

    The RM is the agent id of the account's investor (NULL is its own
    group, unknown ids are kept); ``accounts`` counts the accounts that
    posted any application that month. Applications are summed per account
    and month before they meet accounts and investors.
    """
    per_account = (
        t.unit_applications.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT, month_start("business_date").alias("month"))
        .agg(F.sum(sell_amount()).alias("_sell"), F.sum(surrender_amount()).alias("_surr"))
    )
    owners = t.accounts.select(ACCOUNT, INVESTOR).join(t.investors.select(INVESTOR, "agent_id"), INVESTOR)
    zero = F.lit(0).cast("decimal(28,2)")
    out = (
        per_account.join(owners, ACCOUNT)
        .groupBy("agent_id", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.coalesce(F.sum("_sell"), zero).cast("decimal(28,2)").alias("sell_amount"),
            F.coalesce(F.sum("_surr"), zero).cast("decimal(28,2)").alias("surrender_amount"),
        )
    )
    staff = t.staff.select(F.col("user_id").alias("agent_id"), "user_name")
    return out.join(staff, "agent_id", "left").select(
        "agent_id",
        "user_name",
        "month",
        "accounts",
        "sell_amount",
        "surrender_amount",
        (F.col("sell_amount") - F.col("surrender_amount")).cast("decimal(29,2)").alias("net_flow"),
    )


def fund_holdings_as_of(t: Registry, as_of: dt.date) -> DataFrame:
    """Units held per fund on a date and their value at the latest price up to it."""
    per_fund = (
        units_held(t.unit_applications, as_of)
        .join(t.accounts.where(F.col("portfolio_id").isNotNull()).select(ACCOUNT, "portfolio_id"), ACCOUNT)
        .groupBy("portfolio_id")
        .agg(
            F.count_if(F.col("units_held") > 0).cast("bigint").alias("accounts_holding"),
            F.sum("units_held").cast("decimal(38,4)").alias("units"),
        )
    )
    prices = _price_as_of(t.nav, as_of)
    return per_fund.join(prices, "portfolio_id", "left").select(
        "portfolio_id",
        "accounts_holding",
        "units",
        "price_date",
        "sell_price",
        (F.col("units").cast("decimal(23,4)") * F.col("sell_price").cast("decimal(14,4)")).cast("decimal(38,8)").alias("value"),
    )


def rm_book_summary(t: Registry, end: dt.date) -> DataFrame:
    """Investors, active accounts, SIP accounts and snapshot units per agent id."""
    per_investor = active_holdings(t, end).groupBy(INVESTOR).agg(
        F.count(F.lit(1)).alias("_active"),
        F.count_if(F.col("investment_type_id") == 1).alias("_sip"),
        F.sum("remaining_units").alias("_units"),
    )
    book = (
        t.investors.select(INVESTOR, "agent_id")
        .join(per_investor, INVESTOR, "left")
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("investors"),
            F.coalesce(F.sum("_active"), F.lit(0)).cast("bigint").alias("active_accounts"),
            F.coalesce(F.sum("_sip"), F.lit(0)).cast("bigint").alias("active_sip_accounts"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("decimal(38,4)").alias("snapshot_units"),
        )
    )
    staff = t.staff.select(F.col("user_id").alias("agent_id"), "user_name")
    return book.join(staff, "agent_id", "left").select(
        "agent_id", "user_name", "investors", "active_accounts", "active_sip_accounts", "snapshot_units"
    )


def investor_portfolio_summary(t: Registry, end: dt.date) -> DataFrame:
    """One row per investor: accounts, funds, units held, money invested, redemptions."""
    per_account = (
        t.accounts.select(ACCOUNT, INVESTOR, "portfolio_id")
        .where(F.col(INVESTOR).isNotNull())
        .join(units_held(t.unit_applications, end), ACCOUNT, "left")
        .join(account_activity(t.unit_applications), ACCOUNT, "left")
    )
    per_investor = per_account.groupBy(INVESTOR).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("portfolio_id").alias("funds"),
        F.sum("units_held").alias("units_held"),
        F.sum("total_investment").alias("total_investment"),
        F.sum("surr_frequency").alias("surr_frequency"),
    )
    return t.investors.select(INVESTOR, "portfolio_code").join(per_investor, INVESTOR, "left").select(
        INVESTOR,
        "portfolio_code",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("funds", F.lit(0)).cast("bigint").alias("funds"),
        F.coalesce("units_held", F.lit(0)).cast("decimal(38,4)").alias("units_held"),
        F.col("total_investment").cast("decimal(38,2)").alias("total_investment"),
        F.coalesce("surr_frequency", F.lit(0)).cast("bigint").alias("surr_frequency"),
    )


def sip_cohort_retention(t: Registry, as_of: dt.date) -> DataFrame:
    """SIP accounts by opening month, and how many hold units 6 and 12 months later."""
    opened = t.accounts.where(
        (F.col("investment_type_id") == 1)
        & F.col("business_date").isNotNull()
        & (F.col("business_date") <= date_lit(as_of))
    ).select(
        ACCOUNT,
        month_start("business_date").alias("cohort_month"),
        F.add_months("business_date", 6).alias("_d6"),
        F.add_months("business_date", 12).alias("_d12"),
    )
    per_day = (
        t.unit_applications.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT, "business_date")
        .agg(F.sum(signed_units()).alias("_units"))
    )
    held = (
        opened.join(per_day, ACCOUNT, "left")
        .groupBy(ACCOUNT, "cohort_month", "_d6", "_d12")
        .agg(
            F.sum(F.when(F.col("business_date") <= F.col("_d6"), F.col("_units"))).alias("_h6"),
            F.sum(F.when(F.col("business_date") <= F.col("_d12"), F.col("_units"))).alias("_h12"),
        )
    )
    limit = date_lit(as_of)
    reached6 = F.col("_d6") <= limit
    reached12 = F.col("_d12") <= limit
    return held.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("opened"),
        F.when(F.count_if(reached6) > 0, F.count_if(reached6 & (F.col("_h6") > 0))).cast("bigint").alias("held_6m"),
        F.when(F.count_if(reached12) > 0, F.count_if(reached12 & (F.col("_h12") > 0))).cast("bigint").alias("held_12m"),
    )


def dormant_accounts(apps: DataFrame, end: dt.date) -> DataFrame:
    """Accounts holding units at ``end`` with no application in the year before it."""
    per_account = (
        apps.where(F.col(ACCOUNT).isNotNull() & (F.col("business_date") <= date_lit(end)))
        .groupBy(ACCOUNT)
        .agg(
            F.sum(signed_units()).cast("decimal(28,4)").alias("units_held"),
            F.max("business_date").alias("last_application_date"),
        )
    )
    return per_account.where(
        (F.col("units_held") > 0)
        & (F.col("last_application_date") < F.date_sub(date_lit(end), 364))
    ).select(
        ACCOUNT,
        "units_held",
        "last_application_date",
        F.datediff(date_lit(end), F.col("last_application_date")).cast("int").alias("days_idle"),
    )


def top_redemptions_monthly(apps: DataFrame, k: int = 10, buckets: int | None = None) -> DataFrame:
    """Per month, the accounts with the largest approved redemption money, ties sharing a rank.

    Ranking runs in two rounds: first inside hash buckets of accounts, then
    among the bucket winners. An account among the month's top ``k`` (with
    ties) has fewer than ``k`` larger amounts in its own bucket too, so the
    first round loses nothing and no month is ranked in a single task.
    """
    totals = (
        apps.where(
            is_surr() & is_approved() & F.col("total_amount").isNotNull()
            & F.col("business_date").isNotNull() & F.col(ACCOUNT).isNotNull()
        )
        .groupBy(month_start("business_date").alias("month"), ACCOUNT)
        .agg(F.sum("total_amount").cast("decimal(28,2)").alias("amount"))
    )
    if buckets is None:
        # Scale the buckets with the session's shuffle partitions.
        buckets = max(16, int(apps.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    bucket = F.pmod(F.xxhash64(ACCOUNT), F.lit(buckets))
    local = Window.partitionBy("month", "_bucket").orderBy(F.col("amount").desc())
    candidates = (
        totals.withColumn("_bucket", bucket)
        .withColumn("_local", F.rank().over(local))
        .where(F.col("_local") <= k)
    )
    overall = Window.partitionBy("month").orderBy(F.col("amount").desc())
    return (
        candidates.withColumn("rank", F.rank().over(overall).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", ACCOUNT, "amount", "rank")
    )


def fund_monthly_returns(nav: DataFrame) -> DataFrame:
    """Month-end price per fund and month and its change over the previous month-end."""
    month_end = (
        nav.where(F.col("sell_price").isNotNull())
        .groupBy("portfolio_id", month_start("nav_date").alias("month"))
        .agg(F.max(F.struct("nav_date", "sell_price")).alias("_m"))
        .select(
            "portfolio_id",
            "month",
            F.col("_m.nav_date").alias("month_end_date"),
            F.col("_m.sell_price").alias("month_end_price"),
        )
    )
    prev = Window.partitionBy("portfolio_id").orderBy("month")
    prev_month = F.lag("month").over(prev)
    prev_price = F.lag("month_end_price").over(prev)
    ret = F.when(
        prev_month == F.add_months(F.col("month"), -1),
        F.col("month_end_price").cast("double") / prev_price.cast("double") - 1,
    )
    return month_end.withColumn("monthly_return", ret.cast(DoubleType()))


def fifo_lot_balances(apps: DataFrame) -> DataFrame:
    """Units left in each purchase or dividend lot after FIFO redemptions.

    FIFO always consumes a prefix of the account's lots, so only the total
    consumed amount C is needed. With L the lot units opened and Q the units
    redeemed up to each redemption, C = Q_total + min(0, min(L - Q)):
    redemptions beyond the open lots are shortfall and consume nothing. A
    lot k then keeps lot_units - clamp(C - units of earlier lots, 0, lot_units).
    Both running sums use the day-split running total, so the computation
    is exact and parallel for any account size.
    """
    rows = apps.where(
        F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull() & F.col("no_of_units").isNotNull()
    )
    zero = F.lit(0).cast("decimal(18,4)")
    flag = code("sell_surr_flag")
    is_lot = flag.isin("sell", "div")
    rows = rows.select(
        ACCOUNT,
        APP,
        "business_date",
        "no_of_units",
        F.when(is_lot, F.col("no_of_units")).otherwise(zero).alias("_lot"),
        F.when(flag == "surr", F.col("no_of_units")).otherwise(zero).alias("_red"),
        is_lot.alias("_is_lot"),
        (flag == "surr").alias("_is_red"),
    )
    run = running_totals(rows, ACCOUNT, "business_date", APP, {"_L": "_lot", "_Q": "_red"})
    consumed = run.groupBy(ACCOUNT).agg(
        (
            F.sum("_red")
            + F.least(F.lit(0), F.coalesce(F.min(F.when(F.col("_is_red"), F.col("_L") - F.col("_Q"))), F.lit(0)))
        ).alias("_C")
    )
    lots = attach_by_day(run.where(F.col("_is_lot")), consumed)
    before = F.col("_L") - F.col("_lot")
    used = F.least(F.greatest(F.col("_C") - before, F.lit(0)), F.col("_lot"))
    return lots.select(
        APP,
        ACCOUNT,
        F.col("business_date").alias("lot_date"),
        F.col("no_of_units").alias("lot_units"),
        (F.col("_lot") - used).cast("decimal(18,4)").alias("remaining_units"),
    )


# Bracket in which a money-weighted return is searched for.
XIRR_LOW = -0.99
XIRR_HIGH = 100.0


def _npv(rate: float, years: np.ndarray, flows: np.ndarray) -> float:
    return float(np.dot(flows, np.power(1.0 + rate, -years)))


# Rates tried before refining: log-spaced in 1 + r over the search bracket.
XIRR_GRID = np.exp(np.linspace(np.log(1 + XIRR_LOW), np.log(1 + XIRR_HIGH), 400)) - 1


def solve_xirr(years: np.ndarray, flows: np.ndarray) -> float | None:
    """The rate in [XIRR_LOW, XIRR_HIGH] at which the flows' present value is zero.

    Evaluates the present value on the whole rate grid in one matrix
    product, takes the first sign change and refines it within that
    bracket to 1e-12. None when the flows do not change sign or no root
    exists.
    """
    if flows.size == 0 or not (np.any(flows > 0) and np.any(flows < 0)):
        return None
    values = np.power(1.0 + XIRR_GRID[:, None], -years[None, :]) @ flows
    zero = np.nonzero(values == 0)[0]
    change = np.nonzero(np.sign(values[:-1]) * np.sign(values[1:]) < 0)[0]
    if zero.size and (not change.size or zero[0] <= change[0]):
        return float(XIRR_GRID[zero[0]])
    if not change.size:
        return None
    # Refine inside the bracket with the Illinois variant of regula falsi:
    # always bracketed like bisection, but converging superlinearly.
    a, b = XIRR_GRID[change[0]], XIRR_GRID[change[0] + 1]
    fa, fb = values[change[0]], values[change[0] + 1]
    for _ in range(200):
        c = b - fb * (b - a) / (fb - fa)
        fc = _npv(c, years, flows)
        if fc == 0 or abs(b - a) <= 1e-12 * max(1.0, abs(c)):
            return float(c)
        if (fc > 0) != (fb > 0):
            a, fa = b, fb
        else:
            fa = fa / 2
        b, fb = c, fc
    return float(b)


def _xirr_batch(days: pd.Series, amounts: pd.Series) -> pd.Series:
    out = []
    for d, a in zip(days, amounts):
        years = np.asarray(d, dtype="float64") / 365.0
        flows = np.asarray(a, dtype="float64")
        out.append(solve_xirr(years, flows))
    return pd.Series(out, dtype="float64")


def account_xirr(t: Registry, as_of: dt.date) -> DataFrame:
    """Annualised money-weighted return per account.

    Flows: purchases out, redemptions in, and the units held at ``as_of``
    valued at the fund's latest price as a final inflow. Present value only
    depends on the net flow per day, so flows are summed per (account, day)
    first; a busy account then carries at most one flow per posting day
    into the per-account solver, a vectorised Arrow UDF.
    """
    flag = code("sell_surr_flag")
    cash = (
        t.unit_applications.where(
            is_approved() & F.col("total_amount").isNotNull() & F.col("business_date").isNotNull()
            & (F.col("business_date") <= date_lit(as_of)) & F.col(ACCOUNT).isNotNull()
            & flag.isin("sell", "surr")
        )
        .select(
            ACCOUNT,
            "business_date",
            F.when(flag == "sell", -F.col("total_amount")).otherwise(F.col("total_amount")).alias("cf"),
        )
    )
    prices = _price_as_of(t.nav, as_of).where(F.col("sell_price").isNotNull())
    terminal = (
        units_held(t.unit_applications, as_of)
        .join(t.accounts.select(ACCOUNT, "portfolio_id"), ACCOUNT)
        .join(prices, "portfolio_id")
        .select(
            ACCOUNT,
            date_lit(as_of).alias("business_date"),
            (F.col("units_held").cast("double") * F.col("sell_price").cast("double")).alias("cf"),
        )
    )
    flows = cash.select(ACCOUNT, "business_date", F.col("cf").cast("double").alias("cf")).unionByName(
        terminal.select(ACCOUNT, "business_date", "cf")
    )
    counted = flows.groupBy(ACCOUNT).agg(F.count(F.lit(1)).cast("bigint").alias("flows"))
    per_day = flows.groupBy(ACCOUNT, "business_date").agg(F.sum("cf").alias("cf"))
    series = per_day.groupBy(ACCOUNT).agg(
        F.min("business_date").alias("_first"),
        F.collect_list(F.struct("business_date", "cf")).alias("_flows"),
    )
    solver = F.pandas_udf(_xirr_batch, DoubleType())
    days = F.transform("_flows", lambda f: F.datediff(f["business_date"], F.col("_first")))
    amounts = F.transform("_flows", lambda f: f["cf"])
    # Root finding is CPU work on a table that is small in bytes; an explicit
    # partition count keeps adaptive execution from packing it into a few tasks.
    spread = int(t.accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        series.join(counted, ACCOUNT)
        .repartition(spread, ACCOUNT)
        .select(ACCOUNT, "flows", solver(days, amounts).alias("xirr"))
    )


def active_investor_age_bands(t: Registry, as_of: dt.date, today: dt.date) -> DataFrame:
    """Active investors counted by age band and gender."""
    active = active_holdings(t, as_of).select(INVESTOR).distinct()
    people = t.investors.select(INVESTOR, "dob", "gender").join(active, INVESTOR)
    age = age_years("dob", date_lit(today))
    band = (
        F.when(F.col("dob").isNull() | (age < 0) | (age > 120), "unknown")
        .when(age < 25, "<25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65+")
    )
    first = F.upper(F.substring(F.trim(F.col("gender")), 1, 1))
    gender = F.when(first.isin("M", "F"), first).otherwise("U")
    return (
        people.select(band.alias("band"), gender.alias("gender_code"))
        .groupBy("band", "gender_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("investors"))
    )
