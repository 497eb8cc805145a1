"""Pseudonyms for the investors' personal data, so that a copy of the registry can be shared."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that name or reach an investor, in whichever table they stand.
PERSONAL = (
    "investor_details_id", "investor_account_id", "portfolio_code", "investor_reg_no", "investor_name",
    "institution_name", "mailing_address", "mobile", "email",
)


def pseudonym(column: str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of the column's name and value, as 64 hexadecimal digits.

    Equal values of columns with the same name get equal pseudonyms, whatever their
    table. NULL and text of white space only stay as they are.
    """
    key = sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    value = F.col(column).cast("string")
    message = F.concat(inner, F.lit(f"{column}\0".encode()), value.cast("binary"))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)
    return F.when(value.rlike(r"\S"), digest).otherwise(value).alias(column)


def mask_table(df: DataFrame, secret: str) -> DataFrame:
    """The table with personal columns replaced by pseudonyms, and birth dates by their year's first day.

    Rows, their number and all other columns stay the same, so joins, groups and distinct
    counts give what they gave before. Whoever knows the secret can test guesses, and the
    query plan contains a key made from it: keep event logs as safe as the secret.
    """
    def masked(name: str) -> Column:
        if name in PERSONAL:
            return pseudonym(name, secret)
        return F.trunc(name, "year").alias(name) if name == "dob" else F.col(name)

    return df.select(*map(masked, df.columns))
