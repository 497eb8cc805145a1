"""Streaming sources and the per-batch upsert table the streaming jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navbook.sources.files import is_file
from navbook.sources.schemas import SCHEMAS

BATCH = "batch_id"


def read_feed(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A registry table as a stream of Parquet files with the declared schema.

    ``path`` is a folder that receives new files, or a single file. Each
    micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # The file source watches folders; a one-character glob class turns
        # a single file into a pattern that matches only itself.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<target>/batch_id=<n>``.

    A micro-batch that is re-run after a failure replaces its own folder,
    so every batch lands exactly once.
    """
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH}={batch_id}")


BASE = "_base"


def _listing(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(hpath)) if fs.exists(hpath) else []


def _committed(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the committed ``<prefix>=<n>`` folders under ``path``."""
    out = []
    for st in _listing(spark, path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{prefix}="):
            folder = st.getPath().toString()
            if any(f.getPath().getName() == "_SUCCESS" for f in _listing(spark, folder)):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current table: per key, the row from the latest batch that wrote it.

    Reads the newest compacted base (see ``compact``) and only the batch
    folders written after it.
    """
    root = target.rstrip("/")
    spark.catalog.refreshByPath(root)
    bases = _committed(spark, f"{root}/{BASE}", "upto")
    upto = bases[-1] if bases else -1
    batches = [b for b in _committed(spark, root, BATCH) if b > upto]
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{root}/{BASE}/upto={upto}").withColumn(BATCH, F.lit(upto)))
    if batches:
        paths = [f"{root}/{BATCH}={b}" for b in batches]
        parts.append(spark.read.option("basePath", root).parquet(*paths))
    if not parts:
        raise FileNotFoundError(f"no committed batches under {root}")
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1].select(*parts[0].columns))
    values = [c for c in df.columns if c not in keys and c != BATCH]
    best = df.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH).cast("long").alias(BATCH), *values)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, target: str, keys: list[str]) -> int:
    """Write the current table as a new base covering every committed batch.

    Later reads start from this base instead of every batch folder. Nothing
    is deleted; older folders can be removed by a retention policy once no
    reader needs them. Returns the last batch id the base covers.
    """
    root = target.rstrip("/")
    batches = _committed(spark, root, BATCH)
    if not batches:
        return -1
    upto = batches[-1]
    current = latest_rows(spark, root, keys)
    current.write.mode("overwrite").parquet(f"{root}/{BASE}/upto={upto}")
    return upto
