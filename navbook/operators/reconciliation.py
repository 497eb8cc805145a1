"""Checks of the ledger's money: against the money movements, and against the published prices."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navbook.functions.codes import SELL, SURR, code, is_approved
from navbook.operators.ledger import ACCOUNT, APP
from navbook.operators.prefix import id_block
from navbook.sources.files import Registry

# Workers need not have this package installed: the Python function run
# inside Spark tasks here is shipped by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TXN = "transaction_details_id"

# Where rows of one account and amount stand in line: posting day, applications
# before movements, and block of ids.
LINE = [ACCOUNT, "amount"]
SLOT = [*LINE, "day", "is_movement", "block"]


def number_slots(slots: Iterator[pa.RecordBatch], max_days: int) -> Iterator[pa.RecordBatch]:
    """Where the numbers of each slot's rows begin, and how many of its rows get one.

    ``slots`` have the columns of SLOT and ``n``, their number of rows, and come
    in the order of SLOT. Applications of one account and amount are numbered in
    line. A movement gets the number of the application that it pays: the first
    one not yet paid that is at most ``max_days`` older, if there is any.
    """
    line, asked, gone, recent = None, 0, 0, deque()
    for batch in slots:
        if not batch.num_rows:
            continue
        keys = [batch.column(name) for name in LINE]
        changes = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys)).to_pylist()
        starts_line = [line != [key[0].as_py() for key in keys], *changes]
        line = [key[-1].as_py() for key in keys]
        days = batch.column("day").cast(pa.int32()).to_pylist()
        before, numbered = [], []
        for new, day, is_movement, n in zip(
            starts_line, days, batch.column("is_movement").to_pylist(), batch.column("n").to_pylist()
        ):
            if new:
                asked, gone, recent = 0, 0, deque()
            # Applications up to number ``gone`` are paid or too old.
            while recent and recent[0][0] < day - max_days:
                gone = max(gone, recent.popleft()[1])
            if is_movement:
                before.append(gone)
                n = min(n, asked - gone)
                gone += n
            else:
                before.append(asked)
                asked += n
                recent.append((day, asked))
            numbered.append(n)
        columns = [batch.column(name) for name in SLOT] + [pa.array(before, pa.int64()), pa.array(numbered, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*SLOT, "before", "numbered"])


def money_movement_reconciliation(apps: DataFrame, txns: DataFrame, max_days: int = 3) -> DataFrame:
    """Each application with the money movement that paid it, and what is left over on either side.

    Movements are taken by date and id; each pays the first unpaid application
    of the same account and amount that is dated 0 to ``max_days`` days before it.
    Repeated movements count once. Every application and every movement is
    in exactly one row; those without account, amount or date are left over.

    The order of payment depends only on how many rows each day has, so a small
    function numbers the days' rows per account and amount, and rows with the same
    number are partners. A busy account is thus spread over its days.
    """
    def ledger(rows: DataFrame, is_movement: bool, id_col: str, amount: str) -> DataFrame:
        return rows.select(
            F.lit(is_movement).alias("is_movement"), F.col(id_col).alias("id"), ACCOUNT,
            F.col(amount).alias("amount"), F.unix_date("business_date").alias("day"),
        )

    rows = ledger(apps, False, APP, "total_amount").unionByName(
        ledger(txns.dropDuplicates([TXN]), True, TXN, "transaction_amount")
    )
    complete = F.col("id").isNotNull() & F.col(ACCOUNT).isNotNull() & F.col("amount").isNotNull() & F.col("day").isNotNull()

    # A slot never has more rows than a block has ids. Its last row tells how many there are.
    in_slot = Window.partitionBy(*SLOT).orderBy("id")
    placed = rows.where(complete).withColumn("block", id_block("id")).withColumns({
        "place": F.row_number().over(in_slot).cast("long"), "is_last": F.lead("id").over(in_slot).isNull(),
    })
    slots = placed.where("is_last").select(*SLOT, F.col("place").alias("n"))
    types = {field.name: field.dataType.simpleString() for field in slots.schema}
    numbers = slots.repartition(*LINE).sortWithinPartitions(*SLOT).mapInArrow(
        lambda batches: number_slots(batches, max_days),
        ", ".join(f"{name} {types[name]}" for name in SLOT) + ", before long, numbered long",
    )

    # A movement that pays nothing stands alone under its own id.
    has_number = F.col("place") <= F.col("numbered")
    number = F.when(has_number, F.col("before") + F.col("place")).otherwise(F.col("id"))
    partners = placed.join(numbers, SLOT, "left").select(
        "is_movement", "id", *LINE, "day", has_number.alias("has_number"), number.alias("number")
    )

    def side(is_movement: bool, value: str):
        return F.when(F.col("is_movement") == is_movement, F.col(value))

    sides = {APP: side(False, "id"), TXN: side(True, "id"), "asked_day": side(False, "day"), "paid_day": side(True, "day")}
    paired = partners.groupBy(*LINE, "has_number", "number").agg(*(F.max(value).alias(name) for name, value in sides.items()))
    alone = rows.where(~complete).select(*LINE, *(value.alias(name) for name, value in sides.items()))
    status = F.when(F.col(TXN).isNull(), "application_only").when(F.col(APP).isNull(), "movement_only").otherwise("matched")
    return paired.drop("has_number", "number").unionByName(alone).select(
        APP, TXN, *LINE, F.date_from_unix_date("asked_day").alias("application_date"),
        F.date_from_unix_date("paid_day").alias("movement_date"), status.alias("status"),
    )


def _prices_by_day(nav: DataFrame) -> DataFrame:
    """Per fund, kind of application and day, the latest price date and all prices of that date.

    There is a row for every day from a fund's first price to the last price
    date of all funds, so an application finds its price by equality. The
    result grows with funds and days only.
    """
    [(last_day,)] = nav.agg(F.max("nav_date")).collect()
    kinds = F.array(
        F.struct(F.lit(SELL).alias("flag"), F.col("sell_price").alias("price")),
        F.struct(F.lit(SURR).alias("flag"), F.col("surrender_price_less").alias("price")),
    )
    dated = (
        nav.select("portfolio_id", "nav_date", F.inline(kinds)).where(F.col("price").isNotNull())
        .groupBy("portfolio_id", "flag", F.col("nav_date").alias("price_date"))
        .agg(F.collect_set("price").alias("prices"))
    )
    following = F.lead("price_date").over(Window.partitionBy("portfolio_id", "flag").orderBy("price_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date"))
    return dated.withColumn("_until", until).select(
        "portfolio_id", "flag", "price_date", "prices", F.explode(F.sequence("price_date", "_until")).alias("_day")
    )


def unit_allotment_audit(t: Registry, tolerance: Decimal | str = "0.01") -> DataFrame:
    """Approved purchases and redemptions whose money doesn't fit their units at the fund's price.

    The price is that of the latest price date on or before the application. If
    that date has several, the one counts that fits best, and of equally
    good ones the greater. ``no_price`` marks applications without a known fund or price.
    """
    flag = code("sell_surr_flag")
    apps = t.unit_applications.where(
        is_approved() & flag.isin(SELL, SURR) & F.col("business_date").isNotNull()
        & F.col("no_of_units").isNotNull() & F.col("total_amount").isNotNull()
    ).select(APP, ACCOUNT, flag.alias("flag"), "business_date", "no_of_units", "total_amount")
    [(last_day,)] = t.nav.agg(F.max("nav_date")).collect()
    day = F.least("business_date", F.lit(last_day).cast("date")).alias("_day")
    priced = (
        apps.join(t.accounts.select(ACCOUNT, "portfolio_id"), ACCOUNT, "left")
        .select("*", day).join(_prices_by_day(t.nav), ["portfolio_id", "flag", "_day"], "left")
    )

    def fit(price):
        # Precision to spare, or differences would lose their last decimal.
        expected = (F.col("no_of_units") * price).cast("decimal(30,8)")
        return F.struct(F.abs(F.col("total_amount") - expected), -price, price.alias("price"), expected.alias("expected"))

    best = priced.withColumn("_best", F.array_min(F.transform("prices", fit)))
    expected = F.col("_best.expected")
    difference = F.col("total_amount") - expected
    allowed = F.abs(expected) * F.lit(Decimal(str(tolerance))).cast("decimal(7,6)")
    issue = F.when(expected.isNull(), "no_price").when(F.abs(difference) > allowed, "amount_differs")
    return best.select(
        APP, ACCOUNT, "portfolio_id", issue.alias("issue"), "price_date", F.col("_best.price").alias("price"),
        "total_amount", expected.cast("decimal(38,8)").alias("expected_amount"),
        difference.cast("decimal(38,8)").alias("difference"),
    ).where(F.col("issue").isNotNull())
