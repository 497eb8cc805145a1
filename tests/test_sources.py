"""Sources and helpers: SQL runner, conform, written reports, feeds."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from navbook.plans.sinks import export_report
from navbook.sources.conform import conform_table, quarantined, usable
from navbook.sources.files import Registry
from navbook.sources.jdbc import slice_predicates, slice_query
from navbook.sources.schemas import SCHEMAS
from navbook.sources.sql_runner import run_report_sql
from tests.conftest import duck_for


def test_sql_runner_binds_parameters(spark, small_dir):
    t = Registry.load(spark, small_dir)
    sql = "SELECT count(*) AS n FROM unit_applications WHERE business_date BETWEEN :start AND :end"
    got = run_report_sql(spark, t, sql, {"start": dt.date(2024, 12, 1), "end": dt.date(2024, 12, 31)}).first()["n"]
    want = t.unit_applications.where(F.col("business_date").between("2024-12-01", "2024-12-31")).count()
    assert got == want


def test_sql_runner_refuses_statements_that_are_not_queries(spark, small_dir):
    t = Registry.load(spark, small_dir)
    with pytest.raises(ValueError):
        run_report_sql(spark, t, "DROP TABLE investors")


def test_sql_runner_refuses_a_query_that_writes(spark, small_dir):
    t = Registry.load(spark, small_dir)
    with pytest.raises(ValueError):
        run_report_sql(spark, t, "WITH x AS (SELECT 1 AS a) INSERT INTO investors SELECT a FROM x")


def test_sql_runner_takes_comments_and_a_closing_semicolon(spark, small_dir):
    t = Registry.load(spark, small_dir)
    assert run_report_sql(spark, t, "-- how many\nSELECT 7 AS n -- seven\n;").first()["n"] == 7


def raw_applications(spark, *rows):
    """Applications as (id, units, flag), units as text; all other columns NULL."""
    columns = [f.name for f in SCHEMAS["unit_applications"].fields]
    given = spark.createDataFrame(rows, "investor_unit_app_id double, no_of_units string, sell_surr_flag string")
    return given.select(*(F.col(c) if c in given.columns else F.lit(None).cast("string").alias(c) for c in columns))


def test_conform_normalises_codes(spark):
    good = usable(conform_table(raw_applications(spark, (1.0, "2.50", " Sell ")), "unit_applications")).first()
    assert (good["investor_unit_app_id"], str(good["no_of_units"]), good["sell_surr_flag"]) == (1, "2.5000", " sell")


def test_quarantine_keeps_what_was_read(spark):
    raw = raw_applications(spark, (None, "1", "surr"), (1.9, "1", "x"), (2.0, "x7", "y"), (3.0, "0.00001", "z"))
    rejected = quarantined(conform_table(raw, "unit_applications"), "unit_applications").collect()
    found = {r["reason"] + " " + json.loads(r["row"])["sell_surr_flag"]: json.loads(r["row"]) for r in rejected}
    assert set(found) == {
        "key_null surr", "type:investor_unit_app_id x", "type:no_of_units y", "type:no_of_units z",
    }
    assert found["type:investor_unit_app_id x"]["investor_unit_app_id"] == 1.9
    assert found["type:no_of_units y"]["no_of_units"] == "x7"


def test_a_date_with_a_time_of_day_is_quarantined(spark):
    days = ["2024-01-05", "2024-1-5", "2024-01-05 00:00:00", "2024-01-05 13:00", "5 January", None]
    for kind in ("string", "timestamp_ntz", "timestamp"):
        given = spark.createDataFrame([(day,) for day in days], "business_date string")
        typed = given.select(F.col("business_date").try_cast(kind))
        conformed = conform_table(typed, "business_calendar")
        reasons = [r._reason for r in conformed.collect()]
        unread = "type:business_date" if kind == "string" else "key_null"
        assert reasons == [None, None, None, "type:business_date", unread, "key_null"]


@pytest.mark.parametrize("slices", [1, 2, 7, 500])
def test_extract_slices_hold_every_row_once(odd_dir, slices):
    con = duck_for(odd_dir)
    # Made-up codes that need quoting, repeat often, or are missing.
    con.execute("CREATE TABLE codes AS SELECT portfolio_code AS code FROM fund_returns")
    con.execute("INSERT INTO codes VALUES ('O''Hara'), (''), (NULL), (NULL)")
    con.execute("INSERT INTO codes SELECT 'P''1' FROM range(300)")
    total = con.execute("SELECT count(*) FROM codes").fetchone()[0]
    bounds = con.execute(f"SELECT * FROM {slice_query('codes', 'code', slices)} ORDER BY slice").fetchall()
    clauses = slice_predicates("code", [first_key for _, first_key in bounds])
    sizes = [con.execute(f"SELECT count(*) FROM codes WHERE {clause}").fetchone()[0] for clause in clauses]
    assert sum(sizes) == total and len(sizes) <= slices
    assert max(sizes) <= total / slices + 303
    assert con.execute(f"SELECT count(*) FROM codes WHERE {' OR '.join(f'({c})' for c in clauses)}").fetchone()[0] == total


def test_extract_of_an_empty_table_is_one_slice():
    assert slice_predicates("code", []) == ["1 = 1"]


def test_conform_refuses_a_table_without_a_declared_column(spark):
    with pytest.raises(ValueError, match="no_of_units"):
        conform_table(raw_applications(spark, (1.0, "1", "x")).drop("no_of_units"), "unit_applications")


def test_csv_keeps_blanks_and_quotes(spark, tmp_path):
    texts = ["  ", " A1 ", 'say "hi", then go', "plain"]
    export_report(spark.createDataFrame([(t,) for t in texts], "t string"), str(tmp_path / "out"), single_file=True)
    with next((tmp_path / "out").glob("*.csv")).open(newline="") as lines:
        assert [row[0] for row in csv.reader(lines)] == ["t", *texts]


def test_registry_load_fails_when_a_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Registry.load(spark, str(tmp_path))
