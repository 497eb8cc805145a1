"""Ready-to-run registry queries: each takes (spark, registry folder).

Every function reads the registry tables under the folder with their
declared schemas and runs one operator with the standard run parameters
of ``navbook.plans.defaults``. They are the entry points a scheduler or a
notebook calls; the operators themselves take any parameters.
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from navbook.operators import (
    analytics, funds, gains, investor_groups, kpis, ledger, quality, reconciliation, reports, restatement,
)
from navbook.plans import defaults as d
from navbook.plans import jobs
from navbook.session import checkpoint_root, scratch_folder
from navbook.sources import sql_runner
from navbook.sources.files import table_path
from navbook.streaming import exit_alerts
from navbook.streaming import jobs as streams
from navbook.streaming.feeds import read_feed
from navbook.sources.files import Registry


def _t(spark: SparkSession, root: str) -> Registry:
    return Registry.load(spark, root)


# Ledger building blocks -------------------------------------------------


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.latest_snapshot(t.unit_applications, t.unit_stock, d.AS_OF)


def active_holdings(spark: SparkSession, root: str) -> DataFrame:
    return ledger.active_holdings(_t(spark, root), d.AS_OF)


def net_units(spark: SparkSession, root: str) -> DataFrame:
    return ledger.net_units(_t(spark, root).unit_applications)


def units_held(spark: SparkSession, root: str) -> DataFrame:
    return ledger.units_held(_t(spark, root).unit_applications, d.AS_OF)


def first_transaction(spark: SparkSession, root: str) -> DataFrame:
    return ledger.first_transaction(_t(spark, root).transactions)


def last_transaction(spark: SparkSession, root: str) -> DataFrame:
    return ledger.last_transaction(_t(spark, root).transactions)


def transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ledger.dedup_transactions(_t(spark, root).transactions)


def full_surrender_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.full_surrender_accounts(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def latest_nav(spark: SparkSession, root: str) -> DataFrame:
    return ledger.latest_nav(_t(spark, root).nav)


def current_valuation(spark: SparkSession, root: str) -> DataFrame:
    return ledger.current_valuation(_t(spark, root))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    return ledger.account_activity(_t(spark, root).unit_applications)


# KPIs ---------------------------------------------------------------------


def total_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def total_sip_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_sip_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def new_added_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.new_added_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def new_added_sip_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.new_added_sip_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def no_of_full_surrender_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.no_of_full_surrender_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def no_of_full_surrender_sip_investor(spark: SparkSession, root: str) -> DataFrame:
    return kpis.no_of_full_surrender_sip_investor(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def total_sell_amount(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_sell_amount(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def total_surrender_amount(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_surrender_amount(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def business_date_lookup(spark: SparkSession, root: str) -> DataFrame:
    return kpis.business_date_lookup(_t(spark, root).business_calendar, d.RUN_DAY)


def month_to_date_period(spark: SparkSession, root: str) -> DataFrame:
    return kpis.month_to_date_period(_t(spark, root).business_calendar, d.RUN_DAY)


def daily_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job: write the KPI row and its summary sheet; the row."""
    t, target = _t(spark, root), reports_folder(spark)
    if not jobs.run_daily_kpi_job(t, d.RUN_DAY, target):
        return kpis.daily_kpi_report(t, d.RUN_DAY)
    return spark.read.parquet(f"{target}/daily_kpi_report")


def kpi_summary_sheet(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return kpis.kpi_summary_sheet(kpis.daily_kpi_report(t, d.RUN_DAY), d.RUN_DAY)


# Reports --------------------------------------------------------------------
#
# Each writes its rows and its labelled sheet under the reports folder, in place
# of the last run's, and returns the rows.


def reports_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/reports"


def sip_surrender_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.sip_surrender_report(_t(spark, root), d.PERIOD_START, d.PERIOD_END)
    return jobs.publish_report(rows, reports_folder(spark), "sip_surrender")


def investor_demographics_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.investor_demographics_report(_t(spark, root), d.AS_OF, d.RUN_DAY)
    return jobs.publish_report(rows, reports_folder(spark), "investor_demographics")


def rm_sip_ranking_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.rm_sip_ranking_report(_t(spark, root), d.PERIOD_START, d.PERIOD_END)
    return jobs.publish_report(rows, reports_folder(spark), "rm_sip_ranking")


def full_surrender_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.full_surrender_report(_t(spark, root), d.EXIT_WEEK_START, d.EXIT_WEEK_END)
    return jobs.publish_report(rows, reports_folder(spark), "full_surrender")


def investor_contacts_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.investor_contacts_report(_t(spark, root), d.CONTACTS_START, d.CONTACTS_END)
    return jobs.publish_report(rows, reports_folder(spark), "investor_contacts")


def client_fund_returns(spark: SparkSession, root: str) -> DataFrame:
    """Write each client's return per fund for the full surrender report; the rows."""
    return jobs.publish_fund_returns(funds.client_fund_returns(_t(spark, root), d.AS_OF), reports_folder(spark))


def capital_gains_statement(spark: SparkSession, root: str) -> DataFrame:
    return gains.capital_gains_statement(_t(spark, root).unit_applications, d.PERIOD_START, d.PERIOD_END)


def kpi_restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return restatement.kpi_restatement_report(_t(spark, root), d.BACKFILL_FIRST, d.BACKFILL_LAST)


# Data quality -----------------------------------------------------------------


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_t(spark, root))


def nav_price_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.nav_price_conflicts(_t(spark, root).nav)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.balance_reconciliation(_t(spark, root))


def contact_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.contact_quality(_t(spark, root).investors)


def shared_client_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_client_codes(_t(spark, root).investors)


def code_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.code_value_profile(_t(spark, root))


def rm_link_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.rm_link_mismatch(_t(spark, root))


def late_applications(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_applications(_t(spark, root).unit_applications)


def closing_redemption_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.closing_redemption_check(_t(spark, root).unit_applications)


def money_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reconciliation.money_movement_reconciliation(t.unit_applications, t.transactions)


def unit_allotment_audit(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.unit_allotment_audit(_t(spark, root))


# Analytics ----------------------------------------------------------------------


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_statement(_t(spark, root).unit_applications)


def fund_aum_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fund_aum_daily(_t(spark, root), d.PERIOD_START, d.PERIOD_END)


def sip_missed_installments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sip_missed_installments(_t(spark, root))


def active_holdings_by_fund(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_holdings_by_fund(_t(spark, root), d.AS_OF)


def approx_investors_by_fund_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_investors_by_fund_month(_t(spark, root))


def application_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.application_amount_quantiles(_t(spark, root))


def fund_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fund_flows_monthly(_t(spark, root))


def fund_holdings_as_of(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fund_holdings_as_of(_t(spark, root), d.AS_OF)


def rm_book_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rm_book_summary(_t(spark, root), d.AS_OF)


def investor_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.investor_portfolio_summary(_t(spark, root), d.AS_OF)


def sip_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sip_cohort_retention(_t(spark, root), d.AS_OF)


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dormant_accounts(_t(spark, root).unit_applications, d.AS_OF)


def top_redemptions_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_redemptions_monthly(_t(spark, root).unit_applications)


def fund_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fund_monthly_returns(_t(spark, root).nav)


def fifo_lot_balances(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fifo_lot_balances(_t(spark, root).unit_applications)


def fund_holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    return funds.fund_holder_concentration(_t(spark, root), d.AS_OF)


def fund_switching_flows(spark: SparkSession, root: str) -> DataFrame:
    return funds.fund_switching_flows(_t(spark, root))


def related_investor_groups(spark: SparkSession, root: str) -> DataFrame:
    return investor_groups.related_investor_groups(_t(spark, root).investors)


def account_xirr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_xirr(_t(spark, root), d.AS_OF)


def active_investor_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_investor_age_bands(_t(spark, root), d.AS_OF, d.RUN_DAY)


# Jobs with written outputs ------------------------------------------------------------


def kpi_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the standard month into a fresh folder and read it back."""
    target = scratch_folder(spark, "kpi-history")
    jobs.backfill_kpi_history(_t(spark, root), d.BACKFILL_FIRST, d.BACKFILL_LAST, target)
    return jobs.read_kpi_history(spark, target)


def registry_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the registry into a fresh folder; the per-table counts."""
    return jobs.registry_load(spark, root, scratch_folder(spark, "registry"))


def registry_masked_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write a masked copy with a secret of its own, so that no two copies can be linked."""
    return jobs.masked_copy(_t(spark, root), f"{checkpoint_root(spark)}/masked-registry", secrets.token_hex(32))


def daily_holdings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge every business date up to the standard date into a fresh table; the holdings."""
    target = scratch_folder(spark, "holdings")
    jobs.daily_holdings_merge(_t(spark, root), d.AS_OF, target)
    return jobs.read_holdings(spark, target)


# Money raised and paid out per fund in a period: an example of a caller's query.
FUND_MONEY_SQL = """
SELECT a.portfolio_id,
       sum(CASE WHEN lower(rtrim(u.sell_surr_flag)) = 'sell' THEN u.total_amount END) AS sold,
       sum(CASE WHEN lower(rtrim(u.sell_surr_flag)) = 'surr' THEN u.total_amount END) AS redeemed
FROM unit_applications u JOIN accounts a ON a.investor_account_id = u.investor_account_id
WHERE u.business_date BETWEEN :start AND :end
GROUP BY a.portfolio_id
"""


def report_sql_runner(spark: SparkSession, root: str) -> DataFrame:
    return sql_runner.run_report_sql(
        spark, _t(spark, root), FUND_MONEY_SQL, {"start": d.PERIOD_START, "end": d.PERIOD_END}
    )


# Streams, run over the table files until caught up ------------------------------------


def _feed(spark: SparkSession, root: str, name: str):
    return read_feed(spark, table_path(root, name), name)


def _run(query) -> None:
    query.awaitTermination()


def stream_net_units(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "net-units"), scratch_folder(spark, "net-units-ckpt")
    _run(streams.net_units_stream(_feed(spark, root, "unit_applications"), target, ckpt))
    return streams.read_upserts(spark, target, [ledger.ACCOUNT])


def stream_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "monthly-flows"), scratch_folder(spark, "monthly-flows-ckpt")
    _run(streams.monthly_flows_stream(_feed(spark, root, "unit_applications"), target, ckpt))
    return streams.read_upserts(spark, target, ["month"])


def stream_fund_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "fund-flows"), scratch_folder(spark, "fund-flows-ckpt")
    # The account-to-fund lookup is kept for the life of the stream instead of
    # being read again for every micro-batch.
    accounts = _t(spark, root).accounts.select(ledger.ACCOUNT, "portfolio_id").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        _run(streams.fund_daily_flows_stream(_feed(spark, root, "unit_applications"), accounts, target, ckpt))
    finally:
        accounts.unpersist()
    return streams.read_upserts(spark, target, ["portfolio_id", "business_date"])


def stream_first_last_transactions(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "first-last"), scratch_folder(spark, "first-last-ckpt")
    _run(streams.first_last_transactions_stream(_feed(spark, root, "transactions"), target, ckpt))
    return streams.read_upserts(spark, target, [ledger.ACCOUNT])


def stream_latest_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "holdings-now"), scratch_folder(spark, "holdings-now-ckpt")
    # The snapshot-to-account lookup is kept for the life of the stream.
    apps = _t(spark, root).unit_applications.select(ledger.APP, ledger.ACCOUNT).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        _run(streams.latest_snapshot_stream(_feed(spark, root, "unit_stock"), apps, target, ckpt))
    finally:
        apps.unpersist()
    return streams.read_upserts(spark, target, [ledger.ACCOUNT])


def stream_transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "txn-dedup"), scratch_folder(spark, "txn-dedup-ckpt")
    _run(streams.transaction_dedup_stream(_feed(spark, root, "transactions"), target, ckpt))
    return spark.read.parquet(target)


def stream_full_exit_alerts(spark: SparkSession, root: str) -> DataFrame:
    target, ckpt = scratch_folder(spark, "exit-alerts"), scratch_folder(spark, "exit-alerts-ckpt")
    _run(exit_alerts.full_exit_alerts_stream(_feed(spark, root, "unit_applications"), target, ckpt))
    return exit_alerts.standing_alerts(spark, target)


def stream_application_quarantine(spark: SparkSession, root: str) -> DataFrame:
    valid, bad = scratch_folder(spark, "apps-valid"), scratch_folder(spark, "apps-quarantine")
    ckpt = scratch_folder(spark, "apps-ckpt")
    _run(streams.application_quarantine_stream(_feed(spark, root, "unit_applications"), valid, bad, ckpt))
    return spark.read.parquet(bad).drop("batch_id")


def rm_sip_ranking_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.rm_sip_ranking_history(_t(spark, root), d.HISTORY_FIRST_MONTH, d.PERIOD_END)


def rm_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rm_monthly_flows(_t(spark, root))
