"""Streaming jobs fed in several batches, stopped and resumed from their checkpoints."""

from __future__ import annotations

import os
import re
from decimal import Decimal

from pyspark.sql import functions as F

from navbook.operators import ledger
from navbook.sources.files import Registry
from navbook.sources.schemas import SCHEMAS
from navbook.streaming import exit_alerts
from navbook.streaming import jobs as streams
from navbook.streaming.feeds import read_feed
from tests.conftest import d
from tests.rows import normalise

PARTS = 5


def _split_feed(df, folder, key):
    """Write a table as numbered files, one id range each, in posting order."""
    bounds = df.approxQuantile(key, [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(PARTS):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _feed_in_two_runs(spark, table, name, key, tmp_path, start_job, read):
    staged = str(tmp_path / "staged")
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = _split_feed(table, staged, key)
    ckpt = str(tmp_path / "ckpt")

    def deliver(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), feed / f"{i:03d}-{f}")

    for i in range(2):
        deliver(i)
    start_job(read_feed(spark, str(feed), name, max_files_per_trigger=1), ckpt).awaitTermination()
    mid = read().count()
    for i in range(2, PARTS):
        deliver(i)
    start_job(read_feed(spark, str(feed), name, max_files_per_trigger=1), ckpt).awaitTermination()
    return mid, read()


def test_net_units_stream_resumes_without_double_counting(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    target = str(tmp_path / "out")
    mid, got = _feed_in_two_runs(
        spark, t.unit_applications, "unit_applications", "investor_unit_app_id", tmp_path,
        lambda feed, ckpt: streams.net_units_stream(feed, target, ckpt),
        lambda: streams.read_upserts(spark, target, ["investor_account_id"]),
    )
    assert 0 < mid
    assert normalise(got.collect()) == normalise(ledger.net_units(t.unit_applications).collect())


def test_dedup_stream_writes_each_row_once(spark, odd_dir, tmp_path):
    t = Registry.load(spark, odd_dir)
    target = str(tmp_path / "out")
    _, got = _feed_in_two_runs(
        spark, t.transactions, "transactions", "transaction_details_id", tmp_path,
        lambda feed, ckpt: streams.transaction_dedup_stream(feed, target, ckpt),
        lambda: spark.read.parquet(target),
    )
    assert normalise(got.collect()) == normalise(t.transactions.distinct().collect())


def test_exit_alerts_are_emitted_once_across_restarts(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    target = str(tmp_path / "out")
    _, got = _feed_in_two_runs(
        spark, t.unit_applications, "unit_applications", "investor_unit_app_id", tmp_path,
        lambda feed, ckpt: exit_alerts.full_exit_alerts_stream(feed, target, ckpt),
        lambda: exit_alerts.standing_alerts(spark, target),
    )
    rows = got.collect()
    assert len(rows) == len({r["investor_account_id"] for r in rows}) > 0
    # Batch check: running sell-minus-surr in id order reaches zero at a redemption.
    apps = sorted(
        (r for r in t.unit_applications.collect() if r["investor_account_id"] is not None),
        key=lambda r: r["investor_unit_app_id"],
    )
    totals, first = {}, {}
    for r in apps:
        flag = (r["sell_surr_flag"] or "").rstrip(" ").lower()
        units = r["no_of_units"] or 0
        a = r["investor_account_id"]
        totals[a] = totals.get(a, 0) + (units if flag == "sell" else -units if flag == "surr" else 0)
        if flag == "surr" and totals[a] == 0 and a not in first:
            first[a] = r["investor_unit_app_id"]
    assert {r["investor_account_id"]: r["investor_unit_app_id"] for r in rows} == first


def test_exit_alerts_are_the_same_in_any_order(spark, tmp_path):
    day, kinds = d("2024-01-05"), {"b": "Sell ", "r": "surr", "v": "div"}
    # Account 1 reaches 0 at 5 until its purchase 2 arrives, then at 7; account 2 never does once
    # its purchase 1 is there; account 3 does at 12.
    story = {1: "3b10 5r10 2b4 7r4 9b1 10r1", 2: "4b6 6r6 1b5", 3: "11b2 12r2 8v9"}
    rows = {
        (account, int(app[0])): (int(app[0]) + 100 * account, account, day, kinds[app[1]], Decimal(app[2]), None, None, None)
        for account, apps in story.items() for app in (re.split("([a-z])", a) for a in apps.split())
    }
    late_last = [[(1, 3), (1, 5), (2, 4), (2, 6), (3, 12)], [(1, 7), (3, 8)], [(1, 2), (2, 1), (3, 11)], [(1, 9), (1, 10)]]
    orders = [late_last, late_last[::-1], [[key] for key in sorted(rows, key=lambda k: -k[1])], [list(rows)]]
    wanted = {(1, 107), (3, 312)}
    for n, batches in enumerate(orders):
        assert sorted(key for batch in batches for key in batch) == sorted(rows)
        feed, target, seen = str(tmp_path / f"feed{n}"), str(tmp_path / f"out{n}"), []
        for batch in batches:
            part = spark.createDataFrame([rows[key] for key in batch], SCHEMAS["unit_applications"])
            part.coalesce(1).write.mode("append").parquet(feed)
            stream = read_feed(spark, feed, "unit_applications")
            exit_alerts.full_exit_alerts_stream(stream, target, str(tmp_path / f"ckpt{n}")).awaitTermination()
            seen.append({tuple(r)[:2] for r in exit_alerts.standing_alerts(spark, target).collect()})
        assert seen[-1] == wanted
        if batches is late_last:
            assert seen[0] == {(1, 105), (2, 206)}
            written = spark.read.parquet(f"{target}/alerts").collect()
            # One alert replaced, one withdrawn, and none written twice.
            assert sorted((r[0], r[1] or 0) for r in written) == [(1, 105), (1, 107), (2, 0), (2, 206), (3, 312)]


def test_a_single_file_is_a_feed_by_any_kind_of_path(spark, small_dir, tmp_path):
    for n, path in enumerate((small_dir, f"file://{small_dir}")):
        feed = read_feed(spark, f"{path}/transactions.parquet", "transactions")
        target = str(tmp_path / f"out{n}")
        streams.transaction_dedup_stream(feed, target, str(tmp_path / f"ckpt{n}")).awaitTermination()
        assert spark.read.parquet(target).count() == Registry.load(spark, small_dir).transactions.distinct().count()


def test_monthly_flows_stream_counts_late_rows_in_their_month(spark, odd_dir, tmp_path):
    t = Registry.load(spark, odd_dir)
    target = str(tmp_path / "out")
    _, got = _feed_in_two_runs(
        spark, t.unit_applications, "unit_applications", "investor_unit_app_id", tmp_path,
        lambda feed, ckpt: streams.monthly_flows_stream(feed, target, ckpt),
        lambda: streams.read_upserts(spark, target, ["month"]),
    )
    from navbook.functions.codes import sell_amount, surrender_amount

    want = (
        t.unit_applications.where(F.col("business_date").isNotNull())
        .groupBy(F.trunc("business_date", "month").alias("month"))
        .agg(F.coalesce(F.sum(sell_amount()), F.lit(0)).alias("s"), F.coalesce(F.sum(surrender_amount()), F.lit(0)).alias("r"))
    )
    assert normalise(got.collect()) == normalise(want.collect())


def test_latest_snapshot_keeps_the_highest_id_across_batches(spark, tmp_path):
    from decimal import Decimal as D

    from navbook.sources.schemas import UNIT_APPLICATIONS, UNIT_STOCK
    from tests.conftest import d

    apps = spark.createDataFrame(
        [(100, 10, d("2024-01-01"), "sell", D("5"), D("50"), "approved", "h"),
         (101, 10, d("2024-02-01"), "sell", D("5"), D("50"), "approved", "h")],
        UNIT_APPLICATIONS,
    )
    staged, feed = tmp_path / "staged", tmp_path / "feed"
    feed.mkdir()
    # Made-up snapshots: the higher id arrives first, a lower id later.
    spark.createDataFrame([(9, 101, 1, d("2024-02-01"), D("10"), D("10"))], UNIT_STOCK) \
        .coalesce(1).write.parquet(str(staged / "a"))
    spark.createDataFrame([(5, 100, 1, d("2024-03-01"), D("1"), D("1")), (7, 999, 1, None, D("3"), D("3"))], UNIT_STOCK) \
        .coalesce(1).write.parquet(str(staged / "b"))
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in ("a", "b"):
        for f in os.listdir(staged / part):
            if f.endswith(".parquet"):
                os.link(staged / part / f, feed / f"{part}-{f}")
        stream = read_feed(spark, str(feed), "unit_stock")
        streams.latest_snapshot_stream(stream, apps, target, ckpt).awaitTermination()
    rows = streams.read_upserts(spark, target, ["investor_account_id"]).collect()
    assert [(r["investor_account_id"], r["investor_unit_stock_id"]) for r in rows] == [(10, 9)]


def test_compacted_upsert_table_reads_the_same(spark, odd_dir, tmp_path):
    from navbook.streaming.feeds import compact

    t = Registry.load(spark, odd_dir)
    target = str(tmp_path / "out")
    keys = ["investor_account_id"]
    calls = []

    def read():
        calls.append(compact(spark, target, keys))
        return streams.read_upserts(spark, target, keys)

    _, got = _feed_in_two_runs(
        spark, t.unit_applications, "unit_applications", "investor_unit_app_id", tmp_path,
        lambda feed, ckpt: streams.net_units_stream(feed, target, ckpt),
        read,
    )
    assert len(calls) == 2 and calls[0] < calls[1]
    assert os.path.isdir(os.path.join(target, "_base", f"upto={calls[0]}"))
    assert normalise(got.collect()) == normalise(ledger.net_units(t.unit_applications).collect())
