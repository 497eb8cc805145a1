"""Scheduled registry jobs: loads, daily reports, backfills and merges.

Jobs write their results and are safe to stop and start again: each one
decides what is still missing from what is already committed in its output
folder, and re-running a finished step either replaces it atomically or
does nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navbook.functions.codes import signed_units
from navbook.functions.dates import date_lit
from navbook.operators import history, kpis, reports
from navbook.operators.ledger import ACCOUNT
from navbook.plans.sinks import export_report
from navbook.sources.conform import conform_table, quarantined, usable
from navbook.sources.files import Registry, path_exists, table_path
from navbook.sources.masking import mask_table
from navbook.sources.schemas import SCHEMAS


def _committed_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of a partition column whose folders were committed under ``path``."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    return {
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    }


# Registry load ---------------------------------------------------------------------


def registry_load(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Load every registry table, conform it, and write usable and quarantined rows.

    Usable rows go to ``<target>/<table>.parquet`` and rejected rows, with
    table name and reason, to ``<target>/_quarantine``; both replace the
    last run. A missing table fails the job before anything is written.
    Returns per-table counts read back from what was written.
    """
    raw = {}
    for name in SCHEMAS:
        path = table_path(source_root, name)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"registry table {name} missing at {path}")
        raw[name] = spark.read.parquet(path)
    rejected = []
    for name, df in raw.items():
        conformed = conform_table(df, name)
        usable(conformed).write.mode("overwrite").parquet(table_path(target_root, name))
        rejected.append(quarantined(conformed, name))
    quarantine_path = f"{target_root.rstrip('/')}/_quarantine"
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(quarantine_path)
    return load_counts(spark, source_root, target_root)


def load_counts(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """rows_read, rows_written and rows_quarantined per table of a finished load.

    Each is counted in its own files, so a row that a load lost would show.
    """
    spark.catalog.refreshByPath(target_root)

    def rows(root: str, column: str) -> DataFrame:
        counts = [
            spark.read.parquet(table_path(root, name)).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(column)
            )
            for name in SCHEMAS
        ]
        return reduce(DataFrame.unionByName, counts)

    written = rows(source_root, "rows_read").join(rows(target_root, "rows_written"), "table_name")
    rejected = (
        spark.read.parquet(f"{target_root.rstrip('/')}/_quarantine")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
    )
    return written.join(rejected, "table_name", "left").select(
        "table_name",
        "rows_read",
        "rows_written",
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
    )


# Daily KPI report ------------------------------------------------------------------


def run_daily_kpi_job(t: Registry, today: dt.date, target_root: str) -> bool:
    """Write the day's KPI row and its summary sheet, replacing the last run.

    Writes nothing and returns False when the calendar has no business day
    before ``today``. The one KPI row is computed once and both outputs are
    built from it.
    """
    period = kpis.resolve_period(t, today)
    if period is None:
        return False
    computed = kpis.period_kpis(t, *period)
    spark = computed.sparkSession
    row = spark.createDataFrame(computed.collect(), computed.schema)
    root = target_root.rstrip("/")
    export_report(row, f"{root}/daily_kpi_report", fmt="parquet", single_file=True)
    export_report(kpis.kpi_summary_sheet(row, today), f"{root}/kpi_summary_sheet", fmt="csv",
                  single_file=True)
    return True


# KPI history backfill --------------------------------------------------------------


def backfill_kpi_history(
    t: Registry, first_day: dt.date, last_day: dt.date, target: str, rerun: bool = False
) -> list[dt.date]:
    """Write the daily KPI row of every business date in the range, partitioned by period_end.

    Only dates without a committed partition are computed, all in one job,
    unless ``rerun`` recomputes the whole range. Partitions are replaced
    with dynamic overwrite, so a re-run date replaces its rows and a
    stopped run leaves no partial partition behind. Returns the dates written.
    """
    spark = t.business_calendar.sparkSession
    days = [
        r["business_date"]
        for r in t.business_calendar.where(
            F.col("business_date").between(date_lit(first_day), date_lit(last_day))
        )
        .select("business_date")
        .distinct()
        .collect()
    ]
    done = set() if rerun else _committed_partitions(spark, target, "period_end")
    todo = sorted(d for d in days if d.isoformat() not in done)
    if not todo:
        return []
    ends = spark.createDataFrame([(d,) for d in todo], "period_end date")
    rows = history.kpi_history(t, todo[0], todo[-1], ends=ends)
    (
        rows.repartition("period_end").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period_end").parquet(target)
    )
    return todo


def read_kpi_history(spark: SparkSession, target: str) -> DataFrame:
    """The written KPI history with its columns in report order."""
    spark.catalog.refreshByPath(target)
    df = spark.read.parquet(target)
    return df.select(
        "period_start",
        F.col("period_end").cast("date").alias("period_end"),
        *kpis.KPI_COLUMNS,
    )


# Daily holdings merge --------------------------------------------------------------


def _merge_dates(t: Registry, end: dt.date) -> DataFrame:
    """For each application date, the business date whose merge applies it.

    That is the first business date on or after the application date, among
    business dates up to ``end``; later applications get none. The result
    has one row per distinct date, so it is small.
    """
    calendar = (
        t.business_calendar.where(F.col("business_date") <= date_lit(end))
        .select(F.col("business_date").alias("d"), F.col("business_date").alias("_bd"))
        .distinct()
    )
    app_days = (
        t.unit_applications.where(F.col("business_date").isNotNull())
        .select(F.col("business_date").alias("d"), F.lit(None).cast("date").alias("_bd"))
        .distinct()
    )
    ahead = Window.orderBy("d", F.col("_bd").asc_nulls_first()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        app_days.unionByName(calendar)
        .withColumn("merge_date", F.first("_bd", ignorenulls=True).over(ahead))
        .where(F.col("_bd").isNull() & F.col("merge_date").isNotNull())
        .select(F.col("d").alias("business_date"), "merge_date")
    )


def daily_holdings_merge(
    t: Registry, end: dt.date, target: str, dates_per_job: int | None = None, files_per_date: int = 1
) -> list[dt.date]:
    """Merge each business date's applications into the per-account holdings table.

    The table keeps one committed folder of per-account unit changes for
    every merged business date; the folders are the record of merged dates, so
    a date without applications has one too, with a row that names no account.
    Dates are merged in calendar order, ``dates_per_job`` at a time (all
    pending dates in one job by default). A merged date is never applied
    again, and a stopped run continues from the first unmerged date.
    ``files_per_date`` spreads the accounts of a busy date over several tasks.
    Returns the dates merged by this call.
    """
    spark = t.unit_applications.sparkSession
    mapping = _merge_dates(t, end)
    merged = _committed_partitions(spark, target, "merge_date")
    days = t.business_calendar.where(F.col("business_date") <= date_lit(end)).select("business_date").distinct()
    pending = sorted(r[0] for r in days.collect() if r[0].isoformat() not in merged)
    if not pending:
        return []
    per_day = (
        t.unit_applications.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT, "business_date")
        .agg(F.sum(signed_units()).alias("units"))
    )
    changes = (
        per_day.join(F.broadcast(mapping), "business_date")
        .groupBy("merge_date", ACCOUNT)
        .agg(F.sum("units").cast("decimal(28,4)").alias("units"))
    )
    step = dates_per_job or len(pending)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        records = spark.createDataFrame([(day, None, 0) for day in chunk], f"merge_date date, {ACCOUNT} long, units int")
        (
            changes.where(F.col("merge_date").between(date_lit(chunk[0]), date_lit(chunk[-1])))
            .where(F.col("merge_date").isin(*chunk))
            .unionByName(records.withColumn("units", F.col("units").cast("decimal(28,4)")))
            .repartition("merge_date", F.pmod(F.xxhash64(ACCOUNT), F.lit(files_per_date)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("merge_date")
            .parquet(target)
        )
    return pending


def read_holdings(spark: SparkSession, target: str) -> DataFrame:
    """Units per account over all merged dates."""
    spark.catalog.refreshByPath(target)
    return (
        spark.read.parquet(target)
        .where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.sum("units").cast("decimal(28,4)").alias("units"))
    )


# Report sheets ---------------------------------------------------------------------

# Each report's sheet: the columns it shows (all by default) and their labels
# (the names in capitals by default).
SHEETS = {
    "sip_surrender": (None, reports.SIP_SURRENDER_LABELS),
    "investor_demographics": (None, None),
    "rm_sip_ranking": (("serial_no", "name", "conversion", "amount_text"), reports.RM_RANKING_LABELS),
    "full_surrender": (None, None),
    "investor_contacts": (None, reports.CONTACT_LABELS),
}


def publish_report(df: DataFrame, target_root: str, name: str, fmt: str = "csv") -> DataFrame:
    """Write a report's rows and the labelled sheet people read; return the rows as written.

    Both replace the last run's. The report is computed once: its rows go to
    ``<target>/rows/<name>``, and the sheet in ``<target>/<name>`` is made from them.
    """
    root = target_root.rstrip("/")
    df.write.mode("overwrite").parquet(f"{root}/rows/{name}")
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{root}/rows/{name}")
    columns, labels = SHEETS[name]
    sheet = rows.select(*columns) if columns else rows
    export_report(sheet, f"{root}/{name}", fmt=fmt, labels=labels or tuple(c.upper() for c in sheet.columns))
    return rows


def export_report_sheets(
    t: Registry,
    target_root: str,
    period: tuple[dt.date, dt.date],
    as_of: dt.date,
    today: dt.date,
    exit_week: tuple[dt.date, dt.date],
    contacts_period: tuple[dt.date, dt.date],
    fmt: str = "csv",
) -> None:
    """Write the five labelled report sheets, each replacing its last run."""
    found = {
        "sip_surrender": reports.sip_surrender_report(t, *period),
        "investor_demographics": reports.investor_demographics_report(t, as_of, today),
        "rm_sip_ranking": reports.rm_sip_ranking_report(t, *period),
        "full_surrender": reports.full_surrender_report(t, *exit_week),
        "investor_contacts": reports.investor_contacts_report(t, *contacts_period),
    }
    for name, df in found.items():
        publish_report(df, target_root, name, fmt)


def publish_fund_returns(returns: DataFrame, target_root: str) -> DataFrame:
    """Write the clients' returns per fund, in place of the last run's; return the rows as written.

    The same returns also become ``<target>/fund_returns.parquet``, a registry table that
    ``full_surrender_report`` takes its return column from.
    """
    root = target_root.rstrip("/")
    returns.write.mode("overwrite").parquet(f"{root}/rows/client_fund_returns")
    rows = returns.sparkSession.read.schema(returns.schema).parquet(f"{root}/rows/client_fund_returns")
    table = SCHEMAS["fund_returns"]
    supplied = rows.select(*(F.col(f.name).cast(f.dataType) for f in table.fields))
    supplied.write.mode("overwrite").parquet(table_path(root, "fund_returns"))
    return rows


# Masked copy -----------------------------------------------------------------------


def masked_copy(t: Registry, target_root: str, secret: str) -> DataFrame:
    """Write all tables with the investors' personal data replaced by pseudonyms; return the investors.

    The copy replaces the last one. The same ``secret`` gives the same pseudonyms.
    """
    for name, df in t.as_dict().items():
        mask_table(df, secret).write.mode("overwrite").parquet(table_path(target_root, name))
    spark = t.investors.sparkSession
    spark.catalog.refreshByPath(target_root)
    return spark.read.parquet(table_path(target_root, "investors"))
