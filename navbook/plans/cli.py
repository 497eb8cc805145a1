"""Command-line entry for the scheduled registry jobs.

Meant to be started by an orchestrator, e.g.::

    python -m navbook.plans.cli daily-kpi --registry /data/registry --out /data/kpi --today 2025-01-01
    spark-submit --py-files navbook.zip navbook/plans/cli.py --cluster backfill \\
        --registry /data/registry --out /data/kpi_history --first 2024-01-01 --last 2024-12-31

Every command reads the registry tables under ``--registry`` and writes
under ``--out``; each can be re-run safely (see ``navbook.plans.jobs``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from navbook.plans import jobs
from navbook.session import build_session
from navbook.sources.files import Registry


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="navbook", description="Unit-fund registry jobs on Spark")
    p.add_argument("--cluster", action="store_true", help="apply the sizing for large runs")
    sub = p.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-kpi", help="month-to-date KPI row and summary sheet for a run day")
    daily.add_argument("--today", type=_date, default=dt.date.today())

    backfill = sub.add_parser("backfill", help="KPI row for every business date of a range")
    backfill.add_argument("--first", type=_date, required=True)
    backfill.add_argument("--last", type=_date, required=True)
    backfill.add_argument("--rerun", action="store_true", help="recompute dates already written")

    merge = sub.add_parser("holdings-merge", help="merge business dates into the holdings table")
    merge.add_argument("--end", type=_date, required=True)
    merge.add_argument("--dates-per-job", type=int, default=None)

    sub.add_parser("load", help="conform the registry tables and quarantine unusable rows")

    sheets = sub.add_parser("reports", help="write the five labelled report sheets")
    sheets.add_argument("--start", type=_date, required=True)
    sheets.add_argument("--end", type=_date, required=True)
    sheets.add_argument("--as-of", type=_date, required=True)
    sheets.add_argument("--today", type=_date, default=dt.date.today())
    sheets.add_argument("--exit-start", type=_date, required=True)
    sheets.add_argument("--exit-end", type=_date, required=True)
    sheets.add_argument("--contacts-start", type=_date, required=True)
    sheets.add_argument("--contacts-end", type=_date, required=True)
    sheets.add_argument("--format", default="csv", choices=("csv", "parquet", "json"))

    for command in sub.choices.values():
        command.add_argument("--registry", required=True, help="folder with <table>.parquet files")
        command.add_argument("--out", required=True, help="folder the job writes under")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(cluster=args.cluster)
    if args.command == "load":
        counts = jobs.registry_load(spark, args.registry, args.out)
        for row in counts.orderBy("table_name").collect():
            print(f"{row['table_name']}: read {row['rows_read']}, written {row['rows_written']}, "
                  f"quarantined {row['rows_quarantined']}")
        return 0
    t = Registry.load(spark, args.registry)
    if args.command == "daily-kpi":
        wrote = jobs.run_daily_kpi_job(t, args.today, args.out)
        print("written" if wrote else "no business date before the run day; nothing written")
    elif args.command == "backfill":
        done = jobs.backfill_kpi_history(t, args.first, args.last, args.out, rerun=args.rerun)
        print(f"{len(done)} business dates written")
    elif args.command == "holdings-merge":
        done = jobs.daily_holdings_merge(t, args.end, args.out, args.dates_per_job)
        print(f"{len(done)} business dates merged")
    elif args.command == "reports":
        jobs.export_report_sheets(
            t, args.out, (args.start, args.end), args.as_of, args.today,
            (args.exit_start, args.exit_end), (args.contacts_start, args.contacts_end), args.format,
        )
        print("report sheets written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
