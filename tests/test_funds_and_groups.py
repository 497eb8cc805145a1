"""Returns that reports read back, holders of equal size, chains of investors, and change logs."""

from __future__ import annotations

from decimal import Decimal as D

from navbook.operators import changes, investor_groups
from tests.conftest import d, make_registry
from tests.rows import normalise

DAY = d("2024-03-01")


def purchase(i, account, units, amount=D(100), flag="sell"):
    return (i, account, DAY, flag, D(units), amount, "approved", "h")


def investor(i, code=None, mobile=None, email=None):
    blank = {"investor_details_id": i, "portfolio_code": code, "mobile": mobile, "email": email}
    return tuple(blank.get(name) for name in (
        "investor_details_id", "portfolio_code", "investor_name", "institution_name", "dob", "gender", "mailing_address",
        "occupation_id", "mobile", "email", "employee_code", "agent_id", "business_date", "msg_status",
    ))


def test_long_chain_and_large_group_of_investors(spark):
    # Made-up contacts: 1-40 form a chain, each sharing a number with the next; 100-299 share one e-mail.
    chain = [investor(i, mobile=f"+999 {i:04d}; 999-{i + 1:04d}") for i in range(1, 41)]
    crowd = [investor(i, email=" Desk@Example.com" if i % 2 else "desk@example.com") for i in range(100, 300)]
    alone = [investor(500, " ", ";;", ""), investor(501, None, "none", " "), investor(502, "c1"), investor(503, "C1")]
    t = make_registry(spark, investors=chain + crowd + alone)
    rows = {tuple(row) for row in investor_groups.related_investor_groups(t.investors).collect()}
    assert rows == {(i, 1, 40) for i in range(1, 41)} | {(i, 100, 200) for i in range(100, 300)} | {(i, i, 1) for i in range(500, 504)}


def test_change_log_names_changed_columns(spark):
    payment = lambda i, amount, account=1: (i, account, DAY, amount)
    before = make_registry(spark, transactions=[payment(1, D(5)), payment(2, None), payment(2, None), payment(3, D(1)), payment(4, D(1))])
    after = make_registry(spark, transactions=[payment(1, D(5)), payment(1, D(5)), payment(2, None), payment(3, None, 2), payment(5, D(1))])
    assert normalise(changes.registry_change_log(before, after).collect()) == normalise([
        ("transactions", 3, "changed", ["investor_account_id", "transaction_amount"]),
        ("transactions", 4, "removed", None), ("transactions", 5, "added", None),
    ])
    assert not changes.registry_change_log(before, before).collect()
