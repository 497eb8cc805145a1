"""Physical plans: filters reach the scan, no Python in the report paths, no row-pair joins."""

from __future__ import annotations

from navbook.operators import kpis, ledger, reports
from navbook.plans import defaults as d
from navbook.sources.files import Registry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_scan(spark, small_dir):
    t = Registry.load(spark, small_dir)
    plan = _plan(kpis.sale_amounts(t, d.PERIOD_START, d.PERIOD_END))
    assert "PushedFilters: [IsNotNull(business_date), GreaterThanOrEqual(business_date" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    t = Registry.load(spark, small_dir)
    plan = _plan(ledger.net_units(t.unit_applications))
    assert "ReadSchema: struct<investor_account_id:bigint,sell_surr_flag:string,no_of_units:decimal(18,4)>" in plan


def test_reports_run_without_python(spark, small_dir):
    t = Registry.load(spark, small_dir)
    frames = [
        kpis.period_kpis(t, d.PERIOD_START, d.PERIOD_END),
        reports.sip_surrender_report(t, d.PERIOD_START, d.PERIOD_END),
        reports.investor_demographics_report(t, d.AS_OF, d.RUN_DAY),
        reports.full_surrender_report(t, d.EXIT_WEEK_START, d.EXIT_WEEK_END),
        reports.investor_contacts_report(t, d.CONTACTS_START, d.CONTACTS_END),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_latest_snapshot_is_an_aggregate_not_a_window(spark, small_dir):
    t = Registry.load(spark, small_dir)
    plan = _plan(ledger.latest_snapshot(t.unit_applications, t.unit_stock, d.AS_OF))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
