"""Data-quality checks over the registry tables.

These reports find the dirt the KPI rules must cope with: dangling
references, conflicting prices, balances that disagree with the ledger,
unusable contact data, code spellings and late postings. Large tables are
aggregated by key before they meet another table, so a hot key arrives at a
join as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navbook.functions.codes import APPROVED, HONOURED, VALID_FLAGS, code, is_surr, signed_units
from navbook.operators.ledger import ACCOUNT, APP, INVESTOR, STOCK, net_units, units_held
from navbook.operators.prefix import running_totals
from navbook.sources.files import Registry


def _reference_check(
    child: DataFrame, table: str, column: str, parent: DataFrame, key: str
) -> DataFrame:
    counts = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    nulls = counts.where(F.col(column).isNull()).agg(F.sum("_n").alias("null_rows"))
    keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = (
        counts.where(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .agg(F.sum("_n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    )
    # Both sides are single aggregate rows.
    return nulls.crossJoin(orphans).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.col("orphan_values").cast("bigint").alias("orphan_values"),
    )


def orphan_references(t: Registry) -> DataFrame:
    """For each reference column: NULL rows, rows pointing nowhere, and such distinct values."""
    checks = [
        (t.accounts, "accounts", INVESTOR, t.investors, INVESTOR),
        (t.accounts, "accounts", "portfolio_id", t.funds, "portfolio_id"),
        (t.unit_applications, "unit_applications", ACCOUNT, t.accounts, ACCOUNT),
        (t.unit_stock, "unit_stock", APP, t.unit_applications, APP),
        (t.unit_stock, "unit_stock", "portfolio_id", t.funds, "portfolio_id"),
        (t.transactions, "transactions", ACCOUNT, t.accounts, ACCOUNT),
        (t.investors, "investors", "occupation_id", t.occupations, "occupation_id"),
        (t.investors, "investors", "agent_id", t.staff, "user_id"),
    ]
    parts = [_reference_check(*c) for c in checks]
    return reduce(DataFrame.unionByName, parts)


def nav_price_conflicts(nav: DataFrame) -> DataFrame:
    """Fund price dates with repeated rows, flagging those whose prices disagree."""
    pair = F.concat_ws(
        "|",
        F.coalesce(F.col("sell_price").cast("string"), F.lit("NULL")),
        F.coalesce(F.col("surrender_price_less").cast("string"), F.lit("NULL")),
    )
    return (
        nav.groupBy("portfolio_id", "nav_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct(pair).cast("bigint").alias("distinct_prices"),
            F.min("sell_price").alias("min_sell_price"),
            F.max("sell_price").alias("max_sell_price"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflict", F.col("distinct_prices") > 1)
    )


def balance_reconciliation(t: Registry) -> DataFrame:
    """Snapshots whose balance differs from the ledger balance at their application.

    The ledger balance is the account's running sell + div - surr units in
    (date, id) order with undated applications last, computed with the
    day-split running total so the omnibus account is spread over tasks.
    """
    apps = t.unit_applications.where(F.col(ACCOUNT).isNotNull()).select(
        APP, ACCOUNT, "business_date", signed_units().alias("_units")
    )
    ledger = running_totals(
        apps, ACCOUNT, "business_date", APP, {"ledger_units": "_units"}, nulls_last=True
    ).select(APP, ACCOUNT, F.col("ledger_units").cast("decimal(28,4)").alias("ledger_units"))
    stock = t.unit_stock.where(F.col("remaining_units").isNotNull()).select(
        STOCK, APP, "remaining_units"
    )
    floor0 = F.greatest(F.col("ledger_units"), F.lit(0).cast("decimal(28,4)"))
    return (
        stock.join(ledger, APP)
        .where(F.col("remaining_units") != floor0)
        .select(
            STOCK,
            ACCOUNT,
            "remaining_units",
            "ledger_units",
            (F.col("remaining_units") - F.col("ledger_units")).cast("decimal(29,4)").alias("difference"),
        )
    )


def _missing(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def contact_quality(investors: DataFrame) -> DataFrame:
    """Counts of investors with missing mobile or e-mail, or a malformed e-mail."""
    well_formed = F.trim(F.col("email")).rlike(r"^[^@]+@[^@]*\.[^@]*$")
    return investors.agg(
        F.count(F.lit(1)).cast("bigint").alias("investors"),
        F.count_if(_missing("mobile")).cast("bigint").alias("missing_mobile"),
        F.count_if(_missing("email")).cast("bigint").alias("missing_email"),
        F.count_if(~_missing("email") & ~well_formed).cast("bigint").alias("malformed_email"),
        F.count_if(_missing("mobile") & _missing("email")).cast("bigint").alias("both_missing"),
    )


def shared_client_codes(investors: DataFrame) -> DataFrame:
    """Client codes, exactly as stored, held by two or more investor rows."""
    return (
        investors.where(F.col("portfolio_code").isNotNull())
        .groupBy("portfolio_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("investors"),
            F.sort_array(F.collect_list(INVESTOR)).alias("investor_ids"),
        )
        .where(F.col("investors") >= 2)
    )


def code_value_profile(t: Registry) -> DataFrame:
    """Every raw spelling of the code columns, its normalised value and row count."""
    profiled = [
        (t.unit_applications, "unit_applications", "sell_surr_flag", VALID_FLAGS),
        (t.unit_applications, "unit_applications", "msg_status", (APPROVED,)),
        (t.unit_applications, "unit_applications", "honor_dishonor_cancel", (HONOURED,)),
        (t.investors, "investors", "msg_status", (APPROVED,)),
        (t.investors, "investors", "gender", ()),
    ]
    parts = []
    for df, table, column, known in profiled:
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        norm = code("raw_value")
        known_col = norm.isin(*known) if known else F.lit(False)
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                norm.alias("normalised_value"),
                "rows",
                F.coalesce(known_col, F.lit(False)).alias("known"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rm_link_mismatch(t: Registry) -> DataFrame:
    """Investors whose employee code and agent id point to different or missing RMs."""
    staff = (
        t.staff.select(F.col("user_id").alias("agent_id"), F.col("employee_code").alias("agent_code"))
    )
    rows = t.investors.select(INVESTOR, "employee_code", "agent_id").join(
        staff.withColumn("_known", F.lit(True)), "agent_id", "left"
    )
    issue = (
        F.when(F.col("agent_id").isNull(), "agent_missing")
        .when(F.col("_known").isNull(), "agent_unknown")
        .when(F.col("employee_code").isNull(), "code_missing")
        .when(~code("employee_code").eqNullSafe(code("agent_code")), "mismatch")
    )
    return (
        rows.select(INVESTOR, "employee_code", "agent_id", "agent_code", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def _block_of(value, bounds: list[int]):
    """Index of the block a value falls in, by binary search over sorted bounds.

    Block i holds values v with bounds[i-1] <= v < bounds[i]; the expression
    is a balanced CASE tree, so its depth is log2(len(bounds)).
    """

    def build(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def late_applications(apps: DataFrame, blocks: int | None = None) -> DataFrame:
    """Applications dated before an application recorded earlier (lower id).

    The running maximum of dates in id order is computed without a single
    global window. Ids are cut into ``blocks`` contiguous ranges at
    approximate quantiles (a list of ``blocks`` numbers read once), the
    maxima of earlier blocks come from a per-block table of ``blocks`` rows,
    and the running maximum inside a block is a window over that block.
    """
    dated = apps.where(F.col("business_date").isNotNull() & F.col(APP).isNotNull()).select(
        APP, ACCOUNT, "business_date"
    )
    if blocks is None:
        # As many blocks as the session's shuffle partitions, so the block
        # size follows the cluster sizing.
        blocks = max(16, int(apps.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / blocks for i in range(1, blocks)]
    cuts = sorted({int(b) for b in dated.approxQuantile(APP, probs, 1.0 / (4 * blocks))})
    ranged = dated.withColumn("_block", _block_of(F.col(APP), cuts))
    per_block = ranged.groupBy("_block").agg(F.max("business_date").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``blocks`` rows by construction, so broadcasting it is safe.
    offsets = F.broadcast(
        per_block.select("_block", F.max("_block_max").over(earlier).alias("_before"))
    )
    inside = Window.partitionBy("_block").orderBy(APP).rowsBetween(Window.unboundedPreceding, -1)
    with_prior = ranged.withColumn("_inside", F.max("business_date").over(inside)).join(
        offsets, "_block"
    )
    prior = F.greatest(F.col("_inside"), F.col("_before"))
    return (
        with_prior.withColumn("prior_max", prior)
        .where(F.col("business_date") < F.col("prior_max"))
        .select(
            APP,
            ACCOUNT,
            "business_date",
            "prior_max",
            F.datediff("prior_max", "business_date").cast("int").alias("days_late"),
        )
    )


def closing_redemption_check(apps: DataFrame) -> DataFrame:
    """Accounts closed by a redemption that leaves a tiny residue or overshoots.

    Reports accounts whose latest dated application is a redemption and
    whose balance with dividends is a nonzero residue under 0.01 units, or
    whose balance without dividends is negative (dividend units redeemed).
    """
    last = (
        apps.where(F.col(ACCOUNT).isNotNull() & F.col("business_date").isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.max(F.struct("business_date", APP, "sell_surr_flag")).alias("_last"))
        .where(is_surr(F.col("_last.sell_surr_flag")))
        .select(ACCOUNT)
    )
    without_div = net_units(apps).select(ACCOUNT, F.col("net_units").alias("net_without_div"))
    with_div = units_held(apps, None).select(ACCOUNT, F.col("units_held").alias("net_with_div"))
    residue = (F.col("net_with_div") != 0) & (F.abs(F.col("net_with_div")) < F.lit(0.01).cast("decimal(28,4)"))
    return (
        last.join(without_div, ACCOUNT)
        .join(with_div, ACCOUNT)
        .where(residue | (F.col("net_without_div") < 0))
        .select(ACCOUNT, "net_without_div", "net_with_div")
    )
