"""Queries without reference SQL, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from navbook.operators import analytics, history, kpis
from navbook.plans import defaults as d
from navbook.sources.files import Registry
from tests.conftest import make_registry


def _flag(v):
    return None if v is None else v.rstrip(" ").lower()


def test_fifo_lots_match_a_step_by_step_simulation(spark, odd_dir):
    t = Registry.load(spark, odd_dir)
    rows = [
        r for r in t.unit_applications.collect()
        if r["investor_account_id"] is not None and r["business_date"] is not None and r["no_of_units"] is not None
    ]
    rows.sort(key=lambda r: (r["investor_account_id"], r["business_date"], r["investor_unit_app_id"]))
    lots, queues = {}, defaultdict(deque)
    for r in rows:
        f = _flag(r["sell_surr_flag"])
        if f in ("sell", "div"):
            lots[r["investor_unit_app_id"]] = [r["no_of_units"], r["no_of_units"]]
            queues[r["investor_account_id"]].append(r["investor_unit_app_id"])
        elif f == "surr":
            need = r["no_of_units"]
            q = queues[r["investor_account_id"]]
            while need > 0 and q:
                lot = lots[q[0]]
                take = min(need, lot[1])
                lot[1] -= take
                need -= take
                if lot[1] == 0:
                    q.popleft()
    want = {k: v[1] for k, v in lots.items()}
    got = {r["investor_unit_app_id"]: r["remaining_units"] for r in analytics.fifo_lot_balances(t.unit_applications).collect()}
    assert got == want


def test_xirr_roots_zero_the_present_value(spark, small_dir):
    t = Registry.load(spark, small_dir)
    out = analytics.account_xirr(t, d.AS_OF).collect()
    assert out
    solved = [r for r in out if r["xirr"] is not None]
    assert solved
    years = np.array([0.0, 1.0])
    assert abs(analytics.solve_xirr(years, np.array([-100.0, 110.0])) - 0.1) < 1e-9
    assert analytics.solve_xirr(years, np.array([100.0, 110.0])) is None
    for r in solved:
        assert -0.99 <= r["xirr"] <= 100


def test_xirr_flows_count_purchases_redemptions_and_final_value(spark, small_dir):
    t = Registry.load(spark, small_dir)
    got = {r["investor_account_id"]: r["flows"] for r in analytics.account_xirr(t, d.AS_OF).collect()}
    apps = t.unit_applications.where(
        (F.lower(F.rtrim("msg_status")) == "approved") & F.col("total_amount").isNotNull()
        & (F.col("business_date") <= F.lit(d.AS_OF)) & F.lower(F.rtrim("sell_surr_flag")).isin("sell", "surr")
        & F.col("investor_account_id").isNotNull()
    ).groupBy("investor_account_id").count().collect()
    cash = {r[0]: r[1] for r in apps}
    for account, n in cash.items():
        assert got[account] in (n, n + 1)


def test_quantiles_are_amounts_near_their_target_rank(spark, small_dir):
    t = Registry.load(spark, small_dir)
    amounts = (
        t.unit_applications.where(
            (F.lower(F.rtrim("sell_surr_flag")) == "sell") & (F.lower(F.rtrim("msg_status")) == "approved")
            & F.col("total_amount").isNotNull()
        )
        .join(t.accounts.select("investor_account_id", "portfolio_id"), "investor_account_id")
        .groupBy("portfolio_id").agg(F.collect_list("total_amount").alias("a"))
        .collect()
    )
    values = {r["portfolio_id"]: sorted(r["a"]) for r in amounts}
    for r in analytics.application_amount_quantiles(t).collect():
        vals = values[r["portfolio_id"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approximate_investors_are_exact_when_small(spark, small_dir):
    t = Registry.load(spark, small_dir)
    exact = (
        t.unit_applications.where((F.lower(F.rtrim("msg_status")) == "approved") & F.col("business_date").isNotNull())
        .join(t.accounts.select("investor_account_id", "portfolio_id", "investor_details_id"), "investor_account_id")
        .groupBy("portfolio_id", F.trunc("business_date", "month").alias("month"))
        .agg(F.count_distinct("investor_details_id").alias("n"))
    )
    want = {(r[0], r[1]): r[2] for r in exact.collect()}
    got = {(r[0], r[1]): r[2] for r in analytics.approx_investors_by_fund_month(t).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_kpi_history_equals_daily_report_on_each_day(spark, small_dir):
    t = Registry.load(spark, small_dir)
    first, last = dt.date(2024, 11, 24), dt.date(2024, 12, 6)
    rows = history.kpi_history(t, first, last).collect()
    assert rows
    for r in rows:
        want = kpis.period_kpis(t, r["period_end"].replace(day=1), r["period_end"]).first()
        assert tuple(r) == tuple(want)


def test_ranking_history_equals_monthly_rankings(spark, small_dir):
    from navbook.operators import reports

    t = Registry.load(spark, small_dir)
    hist = reports.rm_sip_ranking_history(t, dt.date(2024, 9, 1), dt.date(2024, 12, 31)).collect()
    for first in (dt.date(2024, 9, 1), dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)):
        last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        want = [tuple(r) for r in reports.rm_sip_ranking_report(t, first, last).collect()]
        got = [tuple(r)[1:] for r in hist if r["month"] == first]
        assert sorted(got) == sorted(want)


def test_single_chain_kpis_equal_the_per_kpi_queries(spark, odd_dir):
    t = Registry.load(spark, odd_dir)
    for end in (dt.date(2019, 2, 12), dt.date(2023, 3, 15), dt.date(2024, 12, 31)):
        start = end.replace(day=1)
        alone = [getattr(kpis, name)(t, start, end).first()[0] or 0 for name in kpis.KPI_COLUMNS]
        assert list(kpis.period_kpis(t, start, end).first()) == [start, end, *alone]


def test_results_do_not_depend_on_input_partitioning(spark, odd_dir):
    from navbook.operators import ledger, quality, reports
    from tests.rows import normalise

    t = Registry.load(spark, odd_dir)
    shuffled = t.replace(
        unit_applications=t.unit_applications.repartition(7),
        unit_stock=t.unit_stock.repartition(5, "business_date"),
        transactions=t.transactions.repartition(3),
        accounts=t.accounts.repartition(6),
    )
    end = dt.date(2024, 12, 31)
    checks = [
        lambda r: kpis.period_kpis(r, end.replace(day=1), end),
        lambda r: analytics.account_statement(r.unit_applications),
        lambda r: analytics.fifo_lot_balances(r.unit_applications),
        lambda r: quality.late_applications(r.unit_applications, blocks=9),
        lambda r: ledger.first_transaction(r.transactions),
        lambda r: reports.investor_demographics_report(r, end, dt.date(2025, 1, 1)),
    ]
    for make in checks:
        assert normalise(make(t).collect()) == normalise(make(shuffled).collect())


def test_small_groups_are_exact_without_a_fund_too(spark):
    accounts = [(i, i, None, None, 2, None) for i in range(99)]
    applied = [
        (i * 40 + m, i, dt.date(2020 + m // 12, m % 12 + 1, 5), "sell", None, None, "approved", "h")
        for i in range(99) for m in range(40)
    ]
    t = make_registry(spark, accounts=accounts, unit_applications=applied)
    found = analytics.approx_investors_by_fund_month(t).collect()
    assert [r["investors"] for r in found] == [99] * 40
