"""Code-column normalisation.

The registry stores flags and statuses as free text with case and trailing
blank variants ('Sell', 'SELL ', 'approved '). Reports compare them ignoring
case and trailing blanks, while a leading blank still makes a different
code. All helpers are native Column expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code values the reports test for.
SELL = "sell"
DIV = "div"
SURR = "surr"
APPROVED = "approved"
HONOURED = "h"
VALID_FLAGS = (SELL, DIV, SURR)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Lower-case and strip trailing blanks; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def flag_is(value: str, c: str | Column = "sell_surr_flag") -> Column:
    return code(c) == F.lit(value)


def is_sell(c: str | Column = "sell_surr_flag") -> Column:
    return flag_is(SELL, c)


def is_surr(c: str | Column = "sell_surr_flag") -> Column:
    return flag_is(SURR, c)


def is_div(c: str | Column = "sell_surr_flag") -> Column:
    return flag_is(DIV, c)


def is_approved(c: str | Column = "msg_status") -> Column:
    return code(c) == F.lit(APPROVED)


def is_honoured(c: str | Column = "honor_dishonor_cancel") -> Column:
    return code(c) == F.lit(HONOURED)


def signed_units(
    flag: str | Column = "sell_surr_flag",
    units: str | Column = "no_of_units",
    with_div: bool = True,
) -> Column:
    """Units an application adds to the account: + sell (and div), - surr, else 0.

    NULL units count as 0. ``with_div=False`` gives the purchase-minus-
    redemption measure used for exit detection, where dividends add nothing.
    """
    u = F.coalesce(_col(units), F.lit(0).cast("decimal(18,4)"))
    adds = code(flag).isin(SELL, DIV) if with_div else is_sell(flag)
    return (
        F.when(adds, u)
        .when(is_surr(flag), -u)
        .otherwise(F.lit(0).cast("decimal(18,4)"))
        .cast("decimal(18,4)")
    )


def sell_amount(c: str | Column = "total_amount") -> Column:
    """Amount of an approved, honoured purchase; NULL for anything else."""
    return F.when(is_sell() & is_approved() & is_honoured(), _col(c))


def surrender_amount(c: str | Column = "total_amount") -> Column:
    """Amount of an approved redemption, whatever the honour code; else NULL."""
    return F.when(is_surr() & is_approved(), _col(c))
