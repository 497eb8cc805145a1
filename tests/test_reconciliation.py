"""Money checks and realised gains against plain step-by-step versions over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pyarrow as pa
import pytest

from navbook.operators import gains, reconciliation
from navbook.sources.files import Registry
from tests.conftest import d, make_registry


@pytest.fixture(params=["small_dir", "odd_dir"])
def registry(request, spark):
    return Registry.load(spark, request.getfixturevalue(request.param))


def flag_of(row):
    return None if row.sell_surr_flag is None else row.sell_surr_flag.rstrip(" ").lower()


def pay_one_by_one(apps, movements, max_days):
    """(application, movement) ids, NULL where a side is missing."""
    open_apps, pairs = defaultdict(list), set()
    known = lambda *values: None not in values
    for a in sorted((a for a in apps if known(a.investor_account_id, a.total_amount, a.business_date)), key=lambda a: (a.business_date, a.investor_unit_app_id)):
        open_apps[a.investor_account_id, a.total_amount].append(a)
    todo = {m.transaction_details_id: m for m in movements}
    dated = [m for m in todo.values() if known(m.investor_account_id, m.transaction_amount, m.business_date)]
    for m in sorted(dated, key=lambda m: (m.business_date, m.transaction_details_id)):
        line = open_apps[m.investor_account_id, m.transaction_amount]
        for a in line:
            if 0 <= (m.business_date - a.business_date).days <= max_days:
                line.remove(a)
                pairs.add((a.investor_unit_app_id, todo.pop(m.transaction_details_id).transaction_details_id))
                break
    paid = {a for a, _ in pairs}
    return pairs | {(None, m) for m in todo} | {(a.investor_unit_app_id, None) for a in apps if a.investor_unit_app_id not in paid}


def check_payments(apps, txns, max_days):
    rows = reconciliation.money_movement_reconciliation(apps, txns, max_days).collect()
    found = Counter((r.investor_unit_app_id, r.transaction_details_id) for r in rows)
    assert found == Counter(pay_one_by_one(apps.collect(), txns.collect(), max_days))
    return rows


def test_every_payment_is_matched_in_order(registry):
    rows = check_payments(registry.unit_applications, registry.transactions, 3)
    assert {"matched", "application_only", "movement_only"} == {r.status for r in rows}


def test_slots_are_numbered_alike_in_any_batches():
    slots = pa.RecordBatch.from_pydict({
        "investor_account_id": [1, 1, 1, 1, 2, 2],
        "amount": pa.array([D(50)] * 5 + [D(60)], pa.decimal128(18, 2)),
        "day": pa.array([0, 0, 2, 4, 4, 4], pa.int32()),
        "is_movement": [False, True, False, True, True, False],
        "block": [0] * 6,
        "n": [3, 1, 2, 9, 1, 1],
    })
    for size in (6, 4, 1):
        batches = [slots[:0], *(slots[i : i + size] for i in range(0, 6, size))]
        found = pa.Table.from_batches(reconciliation.number_slots(iter(batches), max_days=3))
        assert found["before"].to_pylist() == [0, 0, 3, 3, 0, 0]
        assert found["numbered"].to_pylist() == [3, 1, 2, 2, 0, 1]


def gains_step_by_step(apps, start, end):
    lots, out = defaultdict(list), {}
    usable = [a for a in apps if None not in (a.investor_account_id, a.business_date, a.no_of_units) and a.no_of_units > 0]
    for a in sorted(usable, key=lambda a: (a.business_date, a.investor_unit_app_id)):
        line, flag = lots[a.investor_account_id], flag_of(a)
        if flag in ("sell", "div"):
            price = None if a.total_amount is None else (a.total_amount / a.no_of_units).quantize(D("1e-8"), ROUND_HALF_UP)
            line.append([a.no_of_units, price])
        elif flag == "surr":
            need, cost, free = a.no_of_units, D(0), D(0)
            while need and line:
                taken = min(need, line[0][0])
                cost, free = (cost, free + taken) if line[0][1] is None else (cost + taken * line[0][1], free)
                need, line[0][0] = need - taken, line[0][0] - taken
                if not line[0][0]:
                    line.pop(0)
            if start <= a.business_date <= end:
                sums = out.setdefault(a.investor_account_id, [D(0), D(0), 0, D(0), D(0)])
                for i, x in enumerate((a.no_of_units, a.total_amount or D(0), a.total_amount is None, cost, free + need)):
                    sums[i] += x
    return {
        (k, units, money, missing, c := cost.quantize(D("0.01"), ROUND_HALF_UP), free, money - c)
        for k, (units, money, missing, cost, free) in out.items()
    }


@pytest.mark.parametrize("start, end", [("2024-12-01", "2024-12-31"), ("2021-01-01", "2024-06-30")])
def test_gains_equal_a_simulation(registry, start, end):
    found = gains.capital_gains_statement(registry.unit_applications, d(start), d(end)).collect()
    assert len(found) == len({r.investor_account_id for r in found}) > 0
    assert {tuple(r) for r in found} == gains_step_by_step(registry.unit_applications.collect(), d(start), d(end))


def audit_one_by_one(t, tolerance):
    funds = {a.investor_account_id: a.portfolio_id for a in t.accounts.collect()}
    prices = defaultdict(lambda: defaultdict(set))
    for n in t.nav.collect():
        for flag, price in (("sell", n.sell_price), ("surr", n.surrender_price_less)):
            if price is not None:
                prices[n.portfolio_id, flag][n.nav_date].add(price)
    for a in t.unit_applications.collect():
        status, flag = (a.msg_status or "").rstrip(" ").lower(), flag_of(a)
        if status != "approved" or flag not in ("sell", "surr") or None in (a.business_date, a.no_of_units, a.total_amount):
            continue
        fund = funds.get(a.investor_account_id)
        of_fund = prices[fund, flag]
        day = max((x for x in of_fund if x <= a.business_date), default=None)
        if day is None:
            yield (a.investor_unit_app_id, a.investor_account_id, fund, "no_price", None, None, a.total_amount, None, None)
            continue
        _, _, price = min((abs(a.total_amount - a.no_of_units * p), -p, p) for p in of_fund[day])
        expected = a.no_of_units * price
        if abs(a.total_amount - expected) > tolerance * abs(expected):
            yield (a.investor_unit_app_id, a.investor_account_id, fund, "amount_differs", day, price, a.total_amount, expected, a.total_amount - expected)


def test_allotments_at_fault(registry):
    found = [tuple(r) for r in reconciliation.unit_allotment_audit(registry).collect()]
    assert sorted(found, key=str) and set(found) == set(audit_one_by_one(registry, D("0.01")))
    assert len(found) == len(set(found))


def test_allotment_price_ties_and_late_applications(spark):
    day = d("2024-05-02")
    nav = [(1, day, D(10), None), (1, day, D(12), None), (1, d("2024-05-01"), D(5), D(4)), (2, d("2024-06-01"), D(1), D(1))]
    apps = [
        # Halfway between two prices; priced by an older redemption price; after the last price; before the first.
        (1, 7, day, "sell", D(10), D(110), "approved", "h"), (2, 7, d("2024-07-01"), "SURR", D(10), D(39), "approved", "h"),
        (3, 7, d("2024-07-01"), "sell", D(10), D(121), "approved", "h"), (4, 7, d("2024-04-30"), "sell", D(1), D(1), "approved", "h"),
    ]
    t = make_registry(spark, nav=nav, accounts=[(7, 1, 1, None, 1, day)], unit_applications=apps)
    found = {r.investor_unit_app_id: (r.issue, r.price) for r in reconciliation.unit_allotment_audit(t).collect()}
    assert found == {1: ("amount_differs", D(12)), 2: ("amount_differs", D(4)), 4: ("no_price", None)}
