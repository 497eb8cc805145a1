"""Restartable jobs: what they write, what a rerun changes, and how they resume."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from navbook.operators import history, ledger
from navbook.plans import catalog, jobs
from navbook.sources.files import Registry
from navbook.sources.schemas import SCHEMAS
from tests.conftest import make_registry
from tests.rows import normalise

FIRST, LAST = dt.date(2024, 12, 1), dt.date(2024, 12, 31)


def _partitions(path, column):
    return sorted(p.split("=", 1)[1] for p in os.listdir(path) if p.startswith(f"{column}="))


def test_backfill_resumes_and_reruns(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    target = str(tmp_path / "history")
    first_part = jobs.backfill_kpi_history(t, FIRST, dt.date(2024, 12, 10), target)
    assert first_part and all(x <= dt.date(2024, 12, 10) for x in first_part)
    rest = jobs.backfill_kpi_history(t, FIRST, LAST, target)
    assert rest and min(rest) > dt.date(2024, 12, 10)
    assert jobs.backfill_kpi_history(t, FIRST, LAST, target) == []
    written = jobs.read_kpi_history(spark, target)
    n = written.count()
    assert n == len(first_part) + len(rest)
    assert written.select("period_end").distinct().count() == n
    want = history.kpi_history(t, FIRST, LAST)
    assert normalise(written.collect()) == normalise(want.collect())
    again = jobs.backfill_kpi_history(t, FIRST, LAST, target, rerun=True)
    assert len(again) == n and jobs.read_kpi_history(spark, target).count() == n


def test_daily_job_writes_report_and_sheet_or_nothing(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    out = str(tmp_path / "daily")
    assert jobs.run_daily_kpi_job(t, dt.date(2025, 1, 1), out)
    assert spark.read.parquet(f"{out}/daily_kpi_report").count() == 1
    sheet = spark.read.option("header", True).csv(f"{out}/kpi_summary_sheet")
    assert sorted(r["item"] for r in sheet.collect()) == ["Sale", "Total Client", "Total SIP"]
    empty = str(tmp_path / "early")
    assert not jobs.run_daily_kpi_job(t, dt.date(2019, 1, 1), empty)
    assert not os.path.exists(empty)


def test_holdings_merge_is_idempotent_and_resumes(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    target = str(tmp_path / "holdings")
    early = jobs.daily_holdings_merge(t, dt.date(2020, 6, 30), target, dates_per_job=200)
    assert early and max(early) <= dt.date(2020, 6, 30)
    later = jobs.daily_holdings_merge(t, dt.date(2024, 12, 31), target)
    assert later and min(later) > max(early)
    assert jobs.daily_holdings_merge(t, dt.date(2024, 12, 31), target) == []
    got = jobs.read_holdings(spark, target)
    want = ledger.units_held(t.unit_applications, dt.date(2024, 12, 31))
    assert normalise(got.collect()) == normalise(want.collect())


def test_holdings_merge_stops_between_dates_and_keeps_merged_ones(spark, tmp_path):
    days = [dt.date(2024, 3, n) for n in (3, 4, 5, 6)]

    def registry(*apps):
        rows = [(n, account, day, flag, Decimal(units), None, None, None) for n, (account, day, flag, units) in enumerate(apps)]
        return make_registry(spark, business_calendar=[(day,) for day in days], unit_applications=rows)

    def holdings():
        return {tuple(r) for r in jobs.read_holdings(spark, target).collect()}

    target = str(tmp_path / "holdings")
    known = [(1, dt.date(2024, 3, 1), "sell", 5), (1, days[2], "surr", 2), (2, days[2], "div", 3), (2, dt.date(2024, 3, 9), "sell", 1)]
    assert jobs.daily_holdings_merge(registry(*known), days[1], target, dates_per_job=1) == days[:2]
    assert holdings() == {(1, 5)}
    # An application for a merged date, even one that had none, comes too late.
    late = registry(*known, (3, days[1], "sell", 7))
    assert jobs.daily_holdings_merge(late, days[1], target) == []
    assert jobs.daily_holdings_merge(late, days[3], target, dates_per_job=1, files_per_date=2) == days[2:]
    assert holdings() == {(1, 3), (2, 3)}
    assert _partitions(target, "merge_date") == [day.isoformat() for day in days]


def test_registry_load_quarantines_unusable_rows(spark, small_dir, tmp_path):
    src = tmp_path / "raw"
    src.mkdir()
    for name in SCHEMAS:
        if name != "funds":
            os.symlink(os.path.join(small_dir, f"{name}.parquet"), src / f"{name}.parquet")
    # Made-up fund rows: one without a key, one whose key is not a number.
    pq.write_table(
        pa.table({"portfolio_id": ["1", None, "x7"], "portfolio_name": ["Fund A", "Fund B", "Fund C"]}),
        src / "funds.parquet",
    )
    out = str(tmp_path / "loaded")
    counts = {r["table_name"]: r for r in jobs.registry_load(spark, str(src), out).collect()}
    assert len(counts) == len(SCHEMAS)
    assert (counts["funds"]["rows_read"], counts["funds"]["rows_written"], counts["funds"]["rows_quarantined"]) == (3, 1, 2)
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/_quarantine").where("table_name = 'funds'").collect())
    assert reasons == ["key_null", "type:portfolio_id"]
    flags = {r[0] for r in spark.read.parquet(f"{out}/unit_applications.parquet").select("sell_surr_flag").distinct().collect()}
    assert flags <= {"sell", "div", "surr", None, " sell"}


def test_registry_load_fails_on_a_missing_table(spark, small_dir, tmp_path):
    src = tmp_path / "partial"
    src.mkdir()
    os.symlink(os.path.join(small_dir, "funds.parquet"), src / "funds.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.registry_load(spark, str(src), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_report_sheets_carry_their_labels(spark, small_dir, tmp_path):
    t = Registry.load(spark, small_dir)
    out = str(tmp_path / "sheets")
    jobs.export_report_sheets(
        t, out, (FIRST, LAST), LAST, dt.date(2025, 1, 1),
        (dt.date(2025, 2, 16), dt.date(2025, 2, 22)), (FIRST, dt.date(2025, 2, 18)),
    )
    header = spark.read.option("header", True).csv(f"{out}/sip_surrender").columns
    assert header == ["Reg", "Name", "Name of Fund", "First Date of Investment", "Duration in Month",
                      "Surrender Amount", "Unit Held", "RM"]
    assert spark.read.option("header", True).csv(f"{out}/rm_sip_ranking").columns == ["Serial No", "Name", "Conversion", "Amount"]
    assert spark.read.option("header", True).csv(f"{out}/investor_demographics").columns[0] == "INVESTOR_NAME"


SHEET_OF = {
    "sip_surrender_report": "sip_surrender", "investor_demographics_report": "investor_demographics",
    "rm_sip_ranking_report": "rm_sip_ranking", "full_surrender_report": "full_surrender",
    "investor_contacts_report": "investor_contacts",
}


@pytest.mark.parametrize("name", [*SHEET_OF, "daily_kpi_report"])
def test_report_entries_write_their_sheet_and_replace_the_last(spark, small_dir, odd_dir, name):
    def read_sheet():
        spark.catalog.refreshByPath(folder)
        return spark.read.options(header=True, multiLine=True, escape='"').csv(folder)

    folder = f"{catalog.reports_folder(spark)}/{SHEET_OF.get(name, 'kpi_summary_sheet')}"
    sizes = []
    for root in (small_dir, odd_dir):
        rows = getattr(catalog, name)(spark, root).collect()
        sheet = read_sheet()
        assert sheet.count() == (3 if name == "daily_kpi_report" else len(rows))
        sizes.append(sorted(map(str, sheet.collect())))
    assert sizes[0] != sizes[1]
    labels = jobs.SHEETS.get(SHEET_OF.get(name), (None, None))[1]
    assert tuple(sheet.columns) == (labels or tuple(sheet.columns))


def test_command_line_runs_the_daily_job_and_backfill(spark, small_dir, tmp_path, capsys):
    from navbook.plans import cli

    out = str(tmp_path / "daily")
    assert cli.main(["daily-kpi", "--registry", small_dir, "--out", out, "--today", "2025-01-01"]) == 0
    assert spark.read.parquet(f"{out}/daily_kpi_report").count() == 1
    hist = str(tmp_path / "hist")
    args = ["backfill", "--registry", small_dir, "--out", hist, "--first", "2024-12-01", "--last", "2024-12-05"]
    assert cli.main(args) == 0
    assert cli.main(args) == 0
    printed = capsys.readouterr().out
    assert "written" in printed and "0 business dates written" in printed


def test_command_line_load_and_reports(spark, small_dir, tmp_path, capsys):
    from navbook.plans import cli

    loaded = str(tmp_path / "loaded")
    assert cli.main(["load", "--registry", small_dir, "--out", loaded]) == 0
    assert "unit_applications: read" in capsys.readouterr().out
    sheets = str(tmp_path / "sheets")
    assert cli.main([
        "reports", "--registry", loaded, "--out", sheets, "--start", "2024-12-01", "--end", "2024-12-31",
        "--as-of", "2024-12-31", "--today", "2025-01-01", "--exit-start", "2025-02-16",
        "--exit-end", "2025-02-22", "--contacts-start", "2024-12-01", "--contacts-end", "2025-02-18",
    ]) == 0
    for name in ("sip_surrender", "investor_demographics", "rm_sip_ranking", "full_surrender", "investor_contacts"):
        assert os.path.isdir(os.path.join(sheets, name))
