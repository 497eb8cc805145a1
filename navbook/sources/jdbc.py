"""Reading the registry tables from the operational database over JDBC.

Each table is read in parallel slices of its key: Spark issues one range query
per partition, so the extract scales with the number of executors instead of
pulling one result set through a single connection. Numeric keys are cut into
equal ranges between their least and greatest value, text keys where the
database itself says that equal numbers of rows lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navbook.sources.schemas import KEY_COLUMNS, SCHEMAS


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key of a table, read with one aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def slice_query(table: str, key: str, slices: int) -> str:
    """A query for the least key of each of ``slices`` equal parts of a table, numbered in order."""
    parts = f"SELECT {key} AS k, NTILE({slices}) OVER (ORDER BY {key}) AS slice FROM {table} WHERE {key} IS NOT NULL"
    return f"(SELECT slice, MIN(k) AS first_key FROM ({parts}) parts GROUP BY slice) bounds"


def slice_predicates(key: str, first_keys: list[str]) -> list[str]:
    """Conditions of which every row of the table meets exactly one.

    ``first_keys`` are the least keys of the slices, in the database's order. Slices that begin
    with the same key become one, as a key's rows can't be parted; NULL keys are in the first.
    """
    cuts = ["'" + k.replace("'", "''") + "'" for k in dict.fromkeys(first_keys)][1:]
    if not cuts:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *between, f"{key} >= {cuts[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one registry table, split into ``num_partitions`` key ranges.

    The business calendar, keyed by date, is read in one slice. Columns are cast to the
    declared schema so the result matches the file source exactly.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    table = source_table or name
    key = KEY_COLUMNS[name][0]
    schema = SCHEMAS[name]
    kind = schema[key].dataType.typeName()
    if kind in ("long", "integer"):
        lo, hi = key_bounds(spark, url, table, key, props)
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=lo, upperBound=hi + 1,
            numPartitions=num_partitions, properties=props,
        )
    elif kind == "string":
        bounds = spark.read.jdbc(url, slice_query(table, key, num_partitions), properties=props).collect()
        first_keys = [first_key for _, first_key in sorted(bounds, key=lambda row: row[0])]
        df = spark.read.jdbc(url, table, predicates=slice_predicates(key, first_keys), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(lower[f.name]) if f.name in lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def extract_registry(
    spark: SparkSession,
    url: str,
    target_root: str,
    table_names: dict[str, str] | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> list[str]:
    """Copy every registry table from the database into Parquet files under ``target_root``.

    ``table_names`` maps our table names to the database's when they differ.
    Each table replaces its previous extract. Returns the tables written.
    """
    names = table_names or {}
    written = []
    for name in SCHEMAS:
        df = read_jdbc(spark, url, name, names.get(name), num_partitions, properties)
        df.write.mode("overwrite").parquet(f"{target_root.rstrip('/')}/{name}.parquet")
        written.append(name)
    return written
