"""Declared schemas of the unit-fund registry tables.

Every table is read with its schema so that no job infers types from data
and so that a file whose columns do not fit fails at read time instead of
producing silently different results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

UNITS = DecimalType(18, 4)
MONEY = DecimalType(18, 2)
PRICE = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVESTORS = _schema(
    ("investor_details_id", LongType()),
    ("portfolio_code", StringType()),
    ("investor_name", StringType()),
    ("institution_name", StringType()),
    ("dob", DateType()),
    ("gender", StringType()),
    ("mailing_address", StringType()),
    ("occupation_id", LongType()),
    ("mobile", StringType()),
    ("email", StringType()),
    ("employee_code", StringType()),
    ("agent_id", LongType()),
    ("business_date", DateType()),
    ("msg_status", StringType()),
)

ACCOUNTS = _schema(
    ("investor_account_id", LongType()),
    ("investor_details_id", LongType()),
    ("portfolio_id", LongType()),
    ("investor_reg_no", StringType()),
    ("investment_type_id", IntegerType()),
    ("business_date", DateType()),
)

UNIT_APPLICATIONS = _schema(
    ("investor_unit_app_id", LongType()),
    ("investor_account_id", LongType()),
    ("business_date", DateType()),
    ("sell_surr_flag", StringType()),
    ("no_of_units", UNITS),
    ("total_amount", MONEY),
    ("msg_status", StringType()),
    ("honor_dishonor_cancel", StringType()),
)

UNIT_STOCK = _schema(
    ("investor_unit_stock_id", LongType()),
    ("investor_unit_app_id", LongType()),
    ("portfolio_id", LongType()),
    ("business_date", DateType()),
    ("remaining_units", UNITS),
    ("free_units", UNITS),
)

TRANSACTIONS = _schema(
    ("transaction_details_id", LongType()),
    ("investor_account_id", LongType()),
    ("business_date", DateType()),
    ("transaction_amount", MONEY),
)

NAV = _schema(
    ("portfolio_id", LongType()),
    ("nav_date", DateType()),
    ("sell_price", PRICE),
    ("surrender_price_less", PRICE),
)

FUNDS = _schema(("portfolio_id", LongType()), ("portfolio_name", StringType()))

STAFF = _schema(
    ("user_id", LongType()),
    ("user_name", StringType()),
    ("employee_code", StringType()),
)

OCCUPATIONS = _schema(("occupation_id", LongType()), ("occupation", StringType()))

BUSINESS_CALENDAR = _schema(("business_date", DateType()))

FUND_RETURNS = _schema(
    ("portfolio_code", StringType()),
    ("fund_name", StringType()),
    ("total_return", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "investors": INVESTORS,
    "accounts": ACCOUNTS,
    "unit_applications": UNIT_APPLICATIONS,
    "unit_stock": UNIT_STOCK,
    "transactions": TRANSACTIONS,
    "nav": NAV,
    "funds": FUNDS,
    "staff": STAFF,
    "occupations": OCCUPATIONS,
    "business_calendar": BUSINESS_CALENDAR,
    "fund_returns": FUND_RETURNS,
}

# Columns that must be present for a row to be usable; rows missing any of
# them are quarantined on load.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "investors": ("investor_details_id",),
    "accounts": ("investor_account_id",),
    "unit_applications": ("investor_unit_app_id",),
    "unit_stock": ("investor_unit_stock_id",),
    "transactions": ("transaction_details_id",),
    "nav": ("portfolio_id", "nav_date"),
    "funds": ("portfolio_id",),
    "staff": ("user_id",),
    "occupations": ("occupation_id",),
    "business_calendar": ("business_date",),
    "fund_returns": ("portfolio_code", "fund_name"),
}

# Free-form code columns that reports compare after lower-casing and
# removing trailing blanks.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "investors": ("msg_status",),
    "unit_applications": ("sell_surr_flag", "msg_status", "honor_dishonor_cancel"),
}
