"""Conforming raw registry files to the declared schemas.

Rows that cannot be used are set aside with a reason instead of failing the
load: a missing key, or a value that does not fit its declared type. Code
columns are lower-cased and stripped of trailing blanks so that later
comparisons need no normalisation; every other value is kept as read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructType

from navbook.functions.codes import code
from navbook.sources.schemas import CODE_COLUMNS, KEY_COLUMNS, SCHEMAS


def _survives(src: Column, kind: DataType, typed: Column) -> Column:
    """Whether a cast kept the value: 1.9 does not fit a whole number, nor 0.001 two decimals."""
    if not isinstance(kind, StringType):
        return typed.cast(kind).eqNullSafe(src)
    exact = src.try_cast("decimal(38,18)")
    return exact.isNull() | exact.eqNullSafe(typed.try_cast("decimal(38,18)"))


def _typed(raw: DataFrame, schema: StructType) -> tuple[list[Column], list[Column]]:
    """Typed columns, and for each a reason that is NULL when its value fits."""
    absent = [name for name in schema.names if name not in raw.columns]
    if absent:
        raise ValueError(f"declared columns are missing: {', '.join(absent)}")
    columns, misfits = [], []
    for field in schema.fields:
        src, kind = F.col(field.name), raw.schema[field.name].dataType
        typed = src.try_cast(field.dataType)
        if kind != field.dataType:
            lost = typed.isNull()
            if isinstance(field.dataType, NumericType):
                lost = lost | ~_survives(src, kind, typed)
            elif isinstance(field.dataType, DateType):
                # A date column has no room for a time of day.
                whole_day = typed.cast("timestamp_ntz")
                lost = lost | ~src.try_cast("timestamp_ntz").eqNullSafe(whole_day)
            misfits.append(F.when(src.isNotNull() & lost, F.lit(f"type:{field.name}")))
        columns.append(typed.alias(field.name))
    return columns, misfits


def conform_table(raw: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema, normalise codes, and add ``_reason`` and ``_raw``.

    ``_reason`` is NULL for usable rows, ``key_null`` when a key column is
    missing and ``type:<column>`` when a value does not fit its type. ``_raw`` has
    such rows as they were read, as JSON. A declared column that ``raw`` lacks is an
    error.
    """
    schema = SCHEMAS[name]
    columns, misfits = _typed(raw, schema)
    key_null = reduce(
        lambda a, b: a | b,
        [F.col(k).isNull() for k in KEY_COLUMNS[name]],
    )
    reason = F.when(key_null, F.lit("key_null")).otherwise(
        F.coalesce(*misfits, F.lit(None).cast("string"))
    )
    unread = F.when(reason.isNotNull(), F.to_json(F.struct(*raw.columns)))
    out = raw.select(*columns, reason.alias("_reason"), unread.alias("_raw"))
    for c in CODE_COLUMNS.get(name, ()):
        out = out.withColumn(c, code(c))
    return out


def usable(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("_reason").isNull()).drop("_reason", "_raw")


def quarantined(conformed: DataFrame, name: str) -> DataFrame:
    """Rejected rows as (table_name, reason, row as read, in JSON)."""
    return conformed.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("row")
    )
