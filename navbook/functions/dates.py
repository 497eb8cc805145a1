"""Calendar arithmetic as native Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str | Column) -> Column:
    """A DATE literal from a ``date``, an ISO string or an existing column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def months_crossed(start: str | Column, end: str | Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    30 November to 1 December is 1; the reverse direction is negative. This
    is neither ``months_between`` (fractional) nor ``timestampdiff`` (whole
    elapsed months).
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def age_years(dob: str | Column, today: str | Column) -> Column:
    """Whole years from ``dob`` to ``today``.

    Counts year boundaries crossed and takes one off while this year's
    birthday is still ahead. A 29 February birthday falls on 28 February in
    other years because ``add_months`` clamps to the month end.
    """
    b, t = _col(dob), _col(today)
    n = F.year(t) - F.year(b)
    return (n - (F.add_months(b, n * 12) > t).cast("int")).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(d), "month")
