"""Text formatting of report cells as native Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indian_grouping(x: str | Column) -> Column:
    """Format a number the way the Indian locale writes it: 1,23,45,678.5.

    The last three integer digits form one group and the rest go in pairs.
    At most three decimals are kept (half away from zero) and trailing zeros
    are dropped. A value that rounds to zero has no sign.
    """
    v = F.round(_col(x).cast("decimal(38,6)"), 3).cast("decimal(38,3)")
    text = F.abs(v).cast("string")
    int_part = F.substring_index(text, ".", 1)
    frac = F.regexp_replace(F.substring_index(text, ".", -1), "0+$", "")
    grouped = F.regexp_replace(int_part, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    body = F.concat(grouped, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body))


def round_half_up(x: str | Column) -> Column:
    """Round to a whole number with halves going up: 2.5 to 3 and -2.5 to -2.

    This is floor(x + 0.5); Spark's ``round`` sends -2.5 to -3.
    """
    return F.floor(_col(x) + F.lit("0.5").cast("decimal(2,1)"))


def na_if_blank(x: str | Column) -> Column:
    """NULL or the empty string become 'N/A'; anything else, blanks included, stays."""
    c = _col(x)
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def report_day(today: dt.date | Column) -> Column:
    """A run day written as dd-MM-yyyy."""
    d = today if isinstance(today, Column) else F.lit(today).cast("date")
    return F.date_format(d, "dd-MM-yyyy")
