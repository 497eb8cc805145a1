"""Hand-made registries for the rules the reports must keep exactly.

All names, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from navbook.functions.dates import age_years, months_crossed
from navbook.functions.formatting import indian_grouping, na_if_blank
from navbook.operators import kpis, ledger, reports
from tests.conftest import d, make_registry

START, END = d("2024-12-01"), d("2024-12-31")


def inv(i, code="P1", status="approved", date="2024-01-01", name="Test Person", dob=None,
        agent=1, emp="E1", mobile="555", email="a@example.com"):
    return (i, code, name, None, d(dob) if dob else None, "M", "Street 1", 1, mobile, email, emp,
            agent, d(date) if date else None, status)


def acc(a, i, pid=1, kind=1, date="2024-01-01"):
    return (a, i, pid, f"R{a}", kind, d(date) if date else None)


def app(u, a, date, flag, units, amount=100, status="approved", honour="h"):
    return (u, a, d(date), flag, D(str(units)), D(str(amount)), status, honour)


def snap(s, u, date, remaining, free=None, pid=1):
    rem = None if remaining is None else D(str(remaining))
    return (s, u, pid, d(date), rem, D(str(free if free is not None else remaining or 0)))


def one(df):
    return df.first()[0]


def test_flag_spellings_are_all_purchases(spark):
    t = make_registry(spark, unit_applications=[
        app(1, 10, "2024-01-01", "Sell", 1), app(2, 10, "2024-01-02", "sell", 2),
        app(3, 10, "2024-01-03", "SELL ", 3), app(4, 10, "2024-01-04", " sell", 4),
    ])
    row = ledger.net_units(t.unit_applications).first()
    # A leading blank makes a different code, so the fourth row adds nothing.
    assert row["net_units"] == D("6") and row["status"] == "positive"


def test_latest_snapshot_never_falls_back_to_older_positive(spark):
    t = make_registry(
        spark,
        investors=[inv(1)], accounts=[acc(10, 1)],
        unit_applications=[app(100, 10, "2024-02-01", "sell", 10), app(101, 10, "2024-03-01", "surr", 10)],
        unit_stock=[snap(1000, 100, "2024-02-01", 10), snap(1001, 101, "2024-03-01", None)],
    )
    assert ledger.active_holdings(t, END).count() == 0


def test_higher_snapshot_id_wins_over_later_date(spark):
    t = make_registry(
        spark,
        unit_applications=[app(100, 10, "2024-02-01", "sell", 10)],
        unit_stock=[snap(5, 100, "2024-06-01", 1), snap(9, 100, "2024-03-01", 2)],
    )
    row = ledger.latest_snapshot(t.unit_applications, t.unit_stock, END).first()
    assert row["investor_unit_stock_id"] == 9 and row["remaining_units"] == D("2")


def test_investor_with_two_sip_accounts(spark):
    t = make_registry(
        spark,
        investors=[inv(1)], accounts=[acc(10, 1), acc(11, 1)],
        unit_applications=[app(100, 10, "2024-02-01", "sell", 5), app(101, 11, "2024-02-01", "sell", 5)],
        unit_stock=[snap(1, 100, "2024-02-01", 5), snap(2, 101, "2024-02-01", 5)],
    )
    row = kpis.holding_counts(t, END).first()
    assert (row["total_investor"], row["total_sip_investor"]) == (1, 2)


def test_null_investor_before_start_blocks_new_clients(spark):
    base = dict(
        investors=[inv(1)],
        unit_applications=[app(100, 10, "2024-12-05", "sell", 1)],
    )
    fresh = make_registry(spark, accounts=[acc(10, 1, date="2024-12-05")], **base)
    assert one(kpis.new_added_investor(fresh, START, END)) == 1
    blocked = make_registry(spark, accounts=[acc(10, 1, date="2024-12-05"), acc(9, None, date="2023-01-01")], **base)
    assert one(kpis.new_added_investor(blocked, START, END)) == 0


def test_first_transaction_ties_take_lower_id(spark):
    t = make_registry(spark, transactions=[
        (7, 10, d("2024-01-05"), D("1")), (3, 10, d("2024-01-05"), D("2")),
        (1, 10, None, D("3")), (3, 10, d("2024-01-05"), D("2")),
    ])
    row = ledger.first_transaction(t.transactions).first()
    assert row["transaction_details_id"] == 3
    assert ledger.last_transaction(t.transactions).first()["transaction_details_id"] == 7


@pytest.mark.parametrize("surr, k5, k6", [(10, 1, 0), (11, 0, 1)])
def test_dividend_units_separate_the_two_exit_counts(spark, surr, k5, k6):
    t = make_registry(
        spark,
        investors=[inv(1, code="P7")], accounts=[acc(10, 1)],
        unit_applications=[
            app(100, 10, "2024-11-01", "sell", 10), app(101, 10, "2024-11-15", "div", 1),
            app(102, 10, "2024-12-10", "surr", surr),
        ],
        unit_stock=[snap(1, 102, "2024-12-10", 0)],
    )
    assert one(kpis.no_of_full_surrender_investor(t, START, END)) == k5
    assert one(kpis.no_of_full_surrender_sip_investor(t, START, END)) == k6


def test_fractional_units_cancel_exactly(spark):
    t = make_registry(spark, unit_applications=[
        app(1, 10, "2024-01-01", "sell", "0.1"), app(2, 10, "2024-01-02", "sell", "0.2"),
        app(3, 10, "2024-01-03", "surr", "0.3"),
    ])
    assert ledger.net_units(t.unit_applications).first()["status"] == "zero"


@pytest.mark.parametrize("positive_snapshot_day, excluded", [("2024-12-20", True), ("2024-10-20", False)])
def test_client_code_with_active_account_is_not_an_exit(spark, positive_snapshot_day, excluded):
    t = make_registry(
        spark,
        investors=[inv(1, code="P1"), inv(2, code="P1")],
        accounts=[acc(10, 1), acc(11, 2)],
        unit_applications=[
            app(100, 10, "2024-11-01", "sell", 5), app(101, 10, "2024-12-05", "surr", 5),
            app(200, 11, "2024-10-20", "sell", 5),
        ],
        unit_stock=[snap(1, 101, "2024-12-05", 0), snap(2, 200, positive_snapshot_day, 5)],
    )
    exits = ledger.full_surrender_accounts(t, START, END).collect()
    assert (len(exits) == 0) is excluded


def test_null_code_exit_is_listed_but_not_counted(spark):
    t = make_registry(
        spark,
        investors=[inv(1, code=None)], accounts=[acc(10, 1)],
        unit_applications=[app(100, 10, "2024-11-01", "sell", 5), app(101, 10, "2024-12-05", "surr", 5)],
        unit_stock=[snap(1, 101, "2024-12-05", 0)],
    )
    assert ledger.full_surrender_accounts(t, START, END).count() == 1
    assert one(kpis.no_of_full_surrender_investor(t, START, END)) == 0


def test_honour_code_applies_to_purchases_only(spark):
    t = make_registry(spark, unit_applications=[
        app(1, 10, "2024-12-02", "sell", 1, 100, honour="d"),
        app(2, 10, "2024-12-03", "sell", 1, 40, honour="H "),
        app(3, 10, "2024-12-04", "surr", 1, 70, honour="d"),
    ])
    row = kpis.sale_amounts(t, START, END).first()
    assert row["total_sell_amount"] == D("40.00") and row["total_surrender_amount"] == D("70.00")


def test_period_without_applications_reports_zero(spark):
    t = make_registry(spark, business_calendar=[(d("2024-12-31"),)])
    row = kpis.daily_kpi_report(t, d("2025-01-01")).first()
    assert row["total_sell_amount"] == 0 and row["total_investor"] == 0
    assert kpis.daily_kpi_report(t, d("2024-12-31")).count() == 0


def test_run_on_first_of_month_reports_previous_month(spark):
    t = make_registry(spark, business_calendar=[(d("2024-11-28"),), (d("2024-11-30"),), (d("2024-12-01"),)])
    row = kpis.month_to_date_period(t.business_calendar, d("2024-12-01")).first()
    assert (row["period_start"], row["period_end"]) == (d("2024-11-01"), d("2024-11-30"))


def test_redemption_with_two_snapshots_gives_two_rows(spark):
    t = make_registry(
        spark,
        investors=[inv(1, emp="e1 ")], accounts=[acc(10, 1)], funds=[(1, "Fund A")],
        staff=[(1, "RM One", "E1")],
        unit_applications=[app(100, 10, "2024-12-05", "Surr ", 5)],
        unit_stock=[snap(1, 100, "2024-12-05", 5), snap(2, 100, "2024-12-06", 4)],
    )
    rows = reports.sip_surrender_report(t, START, END).collect()
    assert len(rows) == 2 and {r["rm_name"] for r in rows} == {"RM One"}
    assert rows[0]["duration_in_months"] == 11


def test_two_latest_prices_value_an_account_twice(spark):
    t = make_registry(
        spark,
        investors=[inv(1)], accounts=[acc(10, 1, kind=3)], funds=[(1, "Fund A")],
        nav=[(1, d("2024-12-30"), D("10"), D("9")), (1, d("2024-12-30"), D("11"), D("9"))],
        unit_applications=[app(100, 10, "2024-12-05", "sell", 5)],
        unit_stock=[snap(1, 100, "2024-12-05", 5, 5)],
    )
    rows = reports.investor_demographics_report(t, END, d("2025-01-01")).collect()
    assert sorted(r["current_investment"] for r in rows) == [D("50"), D("55")]
    assert {r["fund_type"] for r in rows} == {None}


def test_later_application_leaves_current_value_empty(spark):
    t = make_registry(
        spark,
        investors=[inv(1)], accounts=[acc(10, 1)], funds=[(1, "Fund A")],
        nav=[(1, d("2024-12-30"), D("10"), D("9"))],
        unit_applications=[app(100, 10, "2024-12-05", "sell", 5), app(101, 10, "2025-01-10", "sell", 1)],
        unit_stock=[snap(1, 100, "2024-12-05", 5, 5)],
    )
    rows = reports.investor_demographics_report(t, END, d("2025-01-01")).collect()
    assert [r["current_investment"] for r in rows] == [None]


def test_one_agent_under_two_codes_gives_two_ranking_rows(spark):
    t = make_registry(
        spark,
        investors=[inv(1, emp="E1", agent=5), inv(2, emp="E2", agent=5)],
        accounts=[acc(10, 1, date="2024-12-02"), acc(11, 2, date="2024-12-03")],
        staff=[(5, "RM Five", "E1")],
        unit_applications=[app(100, 10, "2023-01-01", "sell", 1, 10), app(101, 11, "2025-03-01", "sell", 1, 30)],
    )
    rows = reports.rm_sip_ranking_report(t, START, END).orderBy("serial_no").collect()
    assert [(r["serial_no"], r["name"], r["total_amount"]) for r in rows] == [
        (1, "RM Five", D("30.00")), (2, "RM Five", D("10.00"))
    ]


def test_investment_type_labels(spark):
    t = make_registry(
        spark,
        investors=[inv(1)], accounts=[acc(10, 1, kind=3)], funds=[(1, "Fund A")],
        staff=[(1, "RM One", "E1")],
        transactions=[(1, 10, d("2024-11-01"), D("100"))],
        unit_applications=[app(100, 10, "2024-11-01", "sell", 5), app(101, 10, "2025-02-18", "surr", 5)],
        unit_stock=[snap(1, 101, "2025-02-18", 0)],
    )
    rows = reports.full_surrender_report(t, d("2025-02-16"), d("2025-02-22")).collect()
    assert [r["investment_type"] for r in rows] == ["NON-SIP"]
    assert rows[0]["total_return"] == D("0")


def test_blank_contacts_become_na_after_distinct(spark):
    t = make_registry(
        spark,
        investors=[inv(1, mobile="", email=None, date="2024-12-10"), inv(2, mobile=None, email=None, date="2024-12-10")],
        accounts=[acc(10, 1), acc(11, 2)],
        unit_applications=[app(100, 10, "2024-12-10", "sell", 5), app(101, 11, "2024-12-10", "sell", 5)],
        unit_stock=[snap(1, 100, "2024-12-10", 5), snap(2, 101, "2024-12-10", 5)],
    )
    rows = reports.investor_contacts_report(t, START, END).collect()
    assert len(rows) == 2 and {(r["mobile"], r["email"]) for r in rows} == {("N/A", "N/A")}


@pytest.mark.parametrize("value, text", [
    ("12345678.50", "1,23,45,678.5"), ("-100000", "-1,00,000"), ("999", "999"),
    ("1000", "1,000"), ("0.0004", "0"), ("1234.5678", "1,234.568"), ("-0.0004", "0"),
])
def test_indian_digit_grouping(spark, value, text):
    df = spark.createDataFrame([(D(value),)], "x decimal(28,4)")
    assert df.select(indian_grouping("x")).first()[0] == text


def test_calendar_arithmetic(spark):
    df = spark.createDataFrame(
        [(d("2000-02-29"), d("2025-02-28")), (d("2024-11-30"), d("2024-12-01")), (d("2000-03-01"), d("2025-02-28"))],
        "a date, b date",
    )
    rows = df.select(age_years("a", "b").alias("age"), months_crossed("a", "b").alias("m")).collect()
    assert [(r["age"], r["m"]) for r in rows] == [(25, 300), (0, 1), (24, 299)]


def test_na_only_for_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "v string")
    assert [r[0] for r in df.select(na_if_blank("v")).collect()] == ["N/A", "N/A", " ", "x"]


def test_summary_sheet_lines(spark):
    row = spark.createDataFrame(
        [(5, 3, 2, 1, 1, 4, D("12345678.50"), D("100000.00"))],
        "total_investor long, total_sip_investor long, new_added_investor long, new_added_sip_investor long, "
        "no_of_full_surrender_investor long, no_of_full_surrender_sip_investor long, "
        "total_sell_amount decimal(28,2), total_surrender_amount decimal(28,2)",
    )
    lines = {r["item"]: r for r in kpis.kpi_summary_sheet(row, d("2025-01-01")).collect()}
    assert tuple(lines["Total Client"])[1:5] == ("5", "2", "1", "1")
    assert tuple(lines["Total SIP"])[1:5] == ("3", "1", "4", "-3")
    assert tuple(lines["Sale"])[1:] == ("1,23,45,678.5", "-", "1,00,000", "1,22,45,678.5", "01-01-2025")


def test_half_up_rounding_of_money(spark, small_dir):
    from navbook.functions.formatting import round_half_up
    from navbook.sources.files import Registry

    df = spark.createDataFrame([(D("2.50"),), (D("-2.50"),), (D("1234.49"),)], "x decimal(28,2)")
    assert [int(r[0]) for r in df.select(round_half_up("x")).collect()] == [3, -2, 1234]
    t = Registry.load(spark, small_dir)
    plain = kpis.daily_kpi_report(t, d("2025-01-01")).first()
    rounded = kpis.daily_kpi_report(t, d("2025-01-01"), round_amounts=True).first()
    assert rounded["total_sell_amount"] == (plain["total_sell_amount"] + D("0.5")).to_integral_value(rounding="ROUND_FLOOR")


def test_latest_price_rows_keep_ties_and_repeats(spark):
    new, old = d("2024-05-02"), d("2024-05-01")
    nav = [(1, new, D(9), None), (1, new, D(9), None), (1, new, D(8), D(7)), (1, old, D(20), D(20)), (2, old, None, None)]
    t = make_registry(spark, nav=nav)
    found = [tuple(r) for r in ledger.latest_nav(t.nav).collect()]
    assert sorted(found, key=str) == sorted([nav[0], nav[1], nav[2], nav[4]], key=str)
