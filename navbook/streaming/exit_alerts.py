"""Alerts for accounts that redeemed all they had bought, right in whatever order rows arrive.

An account is alerted at its first redemption, by application id, after which its
purchased less redeemed units are exactly 0. An application that arrives late with a
smaller id can move that point or remove it, so an alert can be replaced or withdrawn.

Each micro-batch stores its rows and settles the accounts it touches again, over all their
rows so far; running totals are split by blocks of ids, so that a busy account is shared by
many tasks. Only what changed is written, and a batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navbook.functions.codes import is_surr, signed_units
from navbook.operators.ledger import ACCOUNT, APP
from navbook.operators.prefix import id_block, running_totals
from navbook.sources.files import path_exists
from navbook.streaming.feeds import BATCH, write_batch
from navbook.streaming.jobs import start_batches

ROWS = f"{ACCOUNT} long, {APP} long, business_date date, units decimal(18,4), redeems boolean, {BATCH} long"
ALERTS = f"{ACCOUNT} long, {APP} long, business_date date, {BATCH} long"


def first_exits(rows: DataFrame) -> DataFrame:
    """Per account that ever gets there, the first redemption that leaves a total of 0."""
    line = running_totals(rows, ACCOUNT, None, APP, {"_total": "units"})
    exits = line.where(F.col("redeems") & (F.col("_total") == 0))
    return exits.groupBy(ACCOUNT).agg(F.min(F.struct(APP, "business_date")).alias("_first")).select(ACCOUNT, "_first.*")


def _newest(alerts: DataFrame) -> DataFrame:
    """Each account's alert as last written; one without an application was withdrawn."""
    newest = alerts.groupBy(ACCOUNT).agg(F.max_by(F.struct(APP, "business_date"), BATCH).alias("_last"))
    return newest.select(ACCOUNT, "_last.*").where(F.col(APP).isNotNull())


def full_exit_alerts_stream(
    apps: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts under ``target`` current as applications arrive, in any order and batches."""
    rows_path, alerts_path = f"{target.rstrip('/')}/rows", f"{target.rstrip('/')}/alerts"
    rows = apps.where(F.col(ACCOUNT).isNotNull()).select(
        ACCOUNT, APP, "business_date", signed_units(with_div=False).alias("units"),
        F.coalesce(is_surr(), F.lit(False)).alias("redeems"),
    )

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, rows_path, batch_id)
        so_far = spark.read.schema(ROWS).parquet(rows_path).where(F.col(BATCH) <= batch_id)
        touched = so_far.where(F.col(BATCH) == batch_id).select(ACCOUNT).distinct()
        # Dealt anew by blocks of ids, as the join may leave a busy account's rows in one task.
        theirs = so_far.join(touched, ACCOUNT, "left_semi").repartition(F.col(ACCOUNT), id_block(APP))
        found = first_exits(theirs)
        if path_exists(spark, alerts_path):
            alerts = spark.read.schema(ALERTS).parquet(alerts_path).where(F.col(BATCH) < batch_id)
            known = _newest(alerts).select(ACCOUNT, F.col(APP).alias("_known"))
            found = touched.join(found, ACCOUNT, "left").join(known, ACCOUNT, "left")
            found = found.where(~F.col(APP).eqNullSafe(F.col("_known"))).drop("_known")
        write_batch(found, alerts_path, batch_id)

    return start_batches(rows, "append", checkpoint, settle, available_now)


def standing_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand now: one row per account."""
    return _newest(spark.read.schema(ALERTS).parquet(f"{target.rstrip('/')}/alerts"))
