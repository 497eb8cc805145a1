"""Reading the registry tables from files."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from navbook.sources.schemas import SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under a registry folder: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one registry table with its declared schema.

    The schema is given explicitly, so the scan needs no inference pass and a
    projection or date filter applied later is pushed into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


def _located(spark: SparkSession, path: str):
    """(Hadoop file system, path on it) of a path that Spark can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    system, hpath = _located(spark, path)
    return bool(system.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file, on any file system Spark can reach."""
    system, hpath = _located(spark, path)
    return bool(system.exists(hpath) and system.getFileStatus(hpath).isFile())


@dataclass(frozen=True)
class Registry:
    """The registry tables as lazy DataFrames, one attribute per table."""

    investors: DataFrame
    accounts: DataFrame
    unit_applications: DataFrame
    unit_stock: DataFrame
    transactions: DataFrame
    nav: DataFrame
    funds: DataFrame
    staff: DataFrame
    occupations: DataFrame
    business_calendar: DataFrame
    fund_returns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Registry":
        """Read every table found under ``root``; fail when one is missing."""
        missing = [f.name for f in fields(cls) if not path_exists(spark, table_path(root, f.name, fmt))]
        if missing:
            raise FileNotFoundError(f"registry tables missing under {root}: {', '.join(missing)}")
        return cls(**{f.name: read_table(spark, root, f.name, fmt) for f in fields(cls)})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Registry":
        """Build a registry from DataFrames that already carry the declared columns."""
        return cls(**{f.name: frames[f.name] for f in fields(cls)})

    def replace(self, **frames: DataFrame) -> "Registry":
        """A copy with some tables swapped, e.g. a filtered or conformed version."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(frames)
        return Registry(**current)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}
