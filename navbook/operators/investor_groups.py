"""Investor registrations that belong together: joint holders, families, double registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.operators.components import components
from navbook.operators.ledger import INVESTOR

BLANK_ENDS = r"(?U)^\s+|\s+$"


def _shared_details() -> Column:
    """What links an investor to others, as texts marked by kind; NULL and blank values are left out."""

    def stripped(value: str | Column) -> Column:
        return F.regexp_replace(value, BLANK_ENDS, "")

    code = F.when(stripped("portfolio_code") != "", F.concat(F.lit("code:"), "portfolio_code"))
    email = F.when(stripped("email") != "", F.concat(F.lit("email:"), F.lower(stripped("email"))))
    digits = F.transform(F.split("mobile", ";"), lambda number: F.regexp_replace(number, "[^0-9]", ""))
    mobiles = F.transform(digits, lambda number: F.when(number != "", F.concat(F.lit("mobile:"), number)))
    return F.array_compact(F.concat(F.array(code, email), F.coalesce(mobiles, F.array().cast("array<string>"))))


def related_investor_groups(investors: DataFrame) -> DataFrame:
    """Every investor's group: all that a chain of shared codes, e-mails or mobile numbers connects.

    A group is named by its least investor id. Investors who share a detail are linked to
    the least of them, not to each other, so links never outnumber the details.
    """
    details = investors.select(INVESTOR, F.explode(_shared_details()).alias("detail"))
    first = details.groupBy("detail").agg(F.min(INVESTOR).alias("first"), F.max(INVESTOR).alias("last"))
    links = details.join(first.where("first < last").drop("last"), "detail").select(INVESTOR, "first")
    found = components(links).withColumnRenamed("id", INVESTOR)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return (
        investors.select(INVESTOR).distinct()
        .join(found.join(sizes, "component"), INVESTOR, "left")
        .select(
            INVESTOR, F.coalesce("component", INVESTOR).alias("group_id"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        )
    )
