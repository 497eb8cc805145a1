"""Realised gains of redemptions against the first-in first-out cost of their units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.functions.codes import DIV, SELL, SURR, code
from navbook.functions.dates import date_lit
from navbook.operators.ledger import ACCOUNT, APP, attach_by_day
from navbook.operators.prefix import running_totals


def unit_cost() -> Column:
    """total_amount / no_of_units, rounded half up to 8 decimals in one step of whole numbers."""
    return F.expr("""
        CAST((20000000000BD * CAST(total_amount * 100 AS DECIMAL(18, 0)) + CAST(no_of_units * 10000 AS DECIMAL(18, 0)))
            DIV (2 * CAST(no_of_units * 10000 AS DECIMAL(18, 0))) AS DECIMAL(19, 0)) * 0.00000001BD
    """)


def _within(value: Column, top: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0)), top)


def capital_gains_statement(apps: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per account with redemptions in the period: proceeds, cost of the units redeemed, and gain.

    Purchases and dividends open lots, and redemptions use up the oldest first.
    Units beyond all open lots, and units of lots without an amount, cost
    nothing and are reported as ``uncosted_units``.

    Lots used first in, first out are used from one end, so all that matters is how
    far the redemptions before the period and those up to its end have come. With L
    units opened and Q redeemed up to a redemption, that is Q + min(0, least L - Q so
    far), as redemptions beyond the open lots use nothing. What the period used
    of a lot is the part of it between those two points, so no redemption has to be
    matched with single lots. Only accounts with a redemption in the period are read in order.
    """
    flag = code("sell_surr_flag")
    rows = apps.where(
        F.col(ACCOUNT).isNotNull() & (F.col("business_date") <= date_lit(end)) & (F.col("no_of_units") > 0)
        & flag.isin(SELL, DIV, SURR)
    ).select(ACCOUNT, APP, "business_date", "no_of_units", "total_amount", (flag == SURR).alias("_redeems"))
    redeems, before = F.col("_redeems"), F.col("business_date") < date_lit(start)
    sellers = rows.where(redeems & ~before).select(ACCOUNT).distinct()
    none = F.lit(0).cast("decimal(18,4)")
    # Dealt anew by day, as the join may leave a busy account's rows in one task.
    theirs = rows.join(sellers, ACCOUNT, "left_semi").repartition(ACCOUNT, "business_date")
    line = running_totals(
        theirs.withColumns({
            "_lot": F.when(redeems, none).otherwise(F.col("no_of_units")),
            "_out": F.when(redeems, F.col("no_of_units")).otherwise(none),
        }),
        ACCOUNT, "business_date", APP, {"_L": "_lot", "_Q": "_out"},
    )

    def used(when: Column) -> Column:
        short = F.min(F.when(redeems & when, F.col("_L") - F.col("_Q")))
        return F.coalesce(F.sum(F.when(when, F.col("_out"))), none) + F.least(F.coalesce(short, none), none)

    in_period = redeems & ~before
    sold = line.groupBy(ACCOUNT).agg(
        used(before).alias("_from"), used(F.lit(True)).alias("_to"),
        F.sum(F.when(in_period, F.col("no_of_units"))).cast("decimal(28,4)").alias("redeemed_units"),
        F.coalesce(F.sum(F.when(in_period, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias("proceeds"),
        F.count_if(in_period & F.col("total_amount").isNull()).alias("missing_amounts"),
    )
    lots = attach_by_day(line.where(~redeems), sold.select(ACCOUNT, "_from", "_to"))
    opened, size = F.col("_L") - F.col("_lot"), F.col("_lot")
    taken = (_within(F.col("_to") - opened, size) - _within(F.col("_from") - opened, size)).cast("decimal(18,4)")
    costs = lots.withColumn("_taken", taken).where(F.col("_taken") > 0).groupBy(ACCOUNT).agg(
        F.sum(F.col("_taken") * unit_cost()).alias("_cost"),
        F.sum(F.when(F.col("total_amount").isNull(), F.col("_taken"))).alias("_free"),
    )
    cost = F.round(F.coalesce("_cost", F.lit(0)), 2).cast("decimal(28,2)")
    beyond = F.col("redeemed_units") - (F.col("_to") - F.col("_from"))
    return sold.join(costs, ACCOUNT, "left").select(
        ACCOUNT, "redeemed_units", "proceeds", "missing_amounts", cost.alias("cost"),
        (beyond + F.coalesce("_free", none)).cast("decimal(28,4)").alias("uncosted_units"),
        (F.col("proceeds") - cost).cast("decimal(29,2)").alias("realised_gain"),
    )
