"""Structured Streaming jobs over the registry feeds.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it left off without reading a row twice. Aggregating
jobs run in update mode and write each micro-batch's changed keys under a
folder per batch id; ``latest_rows`` reads the current table. Appending
jobs use the Parquet file sink, whose commit log makes output exactly-once.

Aggregation state is kept per key by Spark's state store. Without a
watermark it grows with the number of keys (accounts, funds × days,
months, or distinct transactions for de-duplication); on a cluster the
RocksDB state store provider keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navbook.functions.codes import (
    VALID_FLAGS,
    code,
    sell_amount,
    signed_units,
    surrender_amount,
)
from navbook.functions.dates import month_start
from navbook.operators.ledger import ACCOUNT, APP, STOCK
from navbook.sources.schemas import UNIT_APPLICATIONS
from navbook.streaming.feeds import latest_rows, write_batch

ZERO_MONEY = "CAST(0 AS DECIMAL(28,2))"


def _upsert(target: str, shape):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(shape(batch), target, batch_id)

    return handle


def start_batches(df: DataFrame, mode: str, checkpoint: str, handler=None, trigger_once: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(handler).start()


def net_units_stream(
    apps: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per account, purchased less redeemed units, upserted as applications arrive."""
    agg = (
        apps.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.sum(signed_units(with_div=False)).cast("decimal(28,4)").alias("net_units"))
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.withColumn(
            "status",
            F.when(F.col("net_units") == 0, "zero").when(F.col("net_units") > 0, "positive").otherwise("negative"),
        )

    return start_batches(agg, "update", checkpoint, _upsert(target, shape), available_now)


def monthly_flows_stream(
    apps: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Approved purchase and redemption money per calendar month, kept current."""
    agg = (
        apps.where(F.col("business_date").isNotNull())
        .groupBy(month_start("business_date").alias("month"))
        .agg(F.sum(sell_amount()).alias("sell_amount"), F.sum(surrender_amount()).alias("surrender_amount"))
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.select(
            "month",
            F.coalesce("sell_amount", F.expr(ZERO_MONEY)).cast("decimal(28,2)").alias("sell_amount"),
            F.coalesce("surrender_amount", F.expr(ZERO_MONEY)).cast("decimal(28,2)").alias("surrender_amount"),
        )

    return start_batches(agg, "update", checkpoint, _upsert(target, shape), available_now)


def fund_daily_flows_stream(
    apps: DataFrame, accounts: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Approved money per fund and posting date; late rows update their own date.

    ``accounts`` is joined to every micro-batch; pass a persisted
    (account, portfolio_id) lookup to avoid reading the table each time.
    """
    funds = accounts.select(ACCOUNT, "portfolio_id")
    agg = (
        apps.where(F.col("business_date").isNotNull())
        .join(funds, ACCOUNT)
        .groupBy("portfolio_id", "business_date")
        .agg(F.sum(sell_amount()).alias("sell_amount"), F.sum(surrender_amount()).alias("surrender_amount"))
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.select(
            "portfolio_id",
            "business_date",
            F.coalesce("sell_amount", F.expr(ZERO_MONEY)).cast("decimal(28,2)").alias("sell_amount"),
            F.coalesce("surrender_amount", F.expr(ZERO_MONEY)).cast("decimal(28,2)").alias("surrender_amount"),
        )

    return start_batches(agg, "update", checkpoint, _upsert(target, shape), available_now)


def first_last_transactions_stream(
    txns: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per account, first movement by (date, id) and last by id; repeats change nothing."""
    agg = (
        txns.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.min(
                F.struct(
                    F.col("business_date").isNull().alias("undated"),
                    F.col("business_date"),
                    F.col("transaction_details_id"),
                )
            ).alias("_first"),
            F.max(F.struct("transaction_details_id", "transaction_amount")).alias("_last"),
        )
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.select(
            ACCOUNT,
            F.col("_first.transaction_details_id").alias("first_id"),
            F.col("_first.business_date").alias("first_date"),
            F.col("_last.transaction_details_id").alias("last_id"),
            F.col("_last.transaction_amount").alias("last_amount"),
        )

    return start_batches(agg, "update", checkpoint, _upsert(target, shape), available_now)


def latest_snapshot_stream(
    stock: DataFrame, apps: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per account, the snapshot with the highest id seen so far, whatever its date.

    Applications are a static lookup from snapshot to account; snapshots
    whose application is missing are skipped. The lookup is joined to every
    micro-batch, so pass a persisted (application, account) frame to avoid
    reading the applications table each time.
    """
    owners = apps.where(F.col(ACCOUNT).isNotNull()).select(APP, ACCOUNT)
    agg = (
        stock.join(owners, APP)
        .groupBy(ACCOUNT)
        .agg(F.max(F.struct(STOCK, "business_date", "remaining_units", "free_units")).alias("_s"))
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.select(ACCOUNT, "_s.*")

    return start_batches(agg, "update", checkpoint, _upsert(target, shape), available_now)


def transaction_dedup_stream(
    txns: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct money movement once, whichever batches its copies arrive in."""
    distinct = txns.dropDuplicates(list(txns.columns))
    writer = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _quarantine_reason():
    flag = code("sell_surr_flag")
    return (
        F.when(F.col(ACCOUNT).isNull(), "account_null")
        .when(flag.isNull() | ~flag.isin(*VALID_FLAGS), "flag")
        .when(code("msg_status").isNull(), "status")
        .when(F.col("no_of_units").isNull() | (F.col("no_of_units") <= 0), "units")
    )


def application_quarantine_stream(
    apps: DataFrame, valid_target: str, quarantine_target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Conform arriving applications; valid rows to one table, unusable rows with a reason to another."""
    tagged = apps.withColumn("reason", _quarantine_reason())
    columns = [f.name for f in UNIT_APPLICATIONS.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("reason").isNull()).select(
            *[code(c).alias(c) if c in ("sell_surr_flag", "msg_status", "honor_dishonor_cancel") else F.col(c)
              for c in columns]
        )
        write_batch(valid, valid_target, batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()), quarantine_target, batch_id)

    return start_batches(tagged, "append", checkpoint, handle, available_now)


def read_upserts(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current rows of a table written by an update-mode job."""
    return latest_rows(spark, target, keys)
