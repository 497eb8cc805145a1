"""Restated KPIs against the daily report over the tables as they were, and the masked copy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from navbook.operators import kpis, restatement
from navbook.plans import jobs
from navbook.sources.files import Registry, read_table, table_path
from navbook.sources.masking import PERSONAL
from navbook.sources.schemas import SCHEMAS
from tests.conftest import d


def known_by(df, id_col, day):
    """Rows whose table had no later date up to them, found by reading it in the order of ids."""
    latest, known = None, []
    for row_id, date in sorted(((r[id_col], r["business_date"]) for r in df.select(id_col, "business_date").collect()), key=lambda r: r[0]):
        latest = max(filter(None, (latest, date)), default=None)
        if latest is None or latest <= day:
            known.append(row_id)
    return df.where(F.col(id_col).isin(known))


def test_kpis_as_reported_and_as_they_stand(spark, odd_dir):
    t = Registry.load(spark, odd_dir)
    found = defaultdict(dict)
    for r in restatement.kpi_restatement_report(t, d("2021-03-10"), d("2021-05-20")).collect():
        assert r.change == r.restated - r.first_reported
        found[r.month_end][r.kpi] = (r.first_reported, r.restated)
    assert [day.month for day in sorted(found)] == [3, 4, 5] and max(found) <= d("2021-05-20")
    for day, values in found.items():
        then = t.replace(**{name: known_by(getattr(t, name), key, day) for name, key in restatement.RECORDED.items()})
        reports = [kpis.daily_kpi_report(tables, day + dt.timedelta(1)).first() for tables in (then, t)]
        assert values == {kpi: tuple(report[kpi] for report in reports) for kpi in kpis.KPI_COLUMNS}
    assert any(first != now for values in found.values() for first, now in values.values())


def test_range_without_business_dates(spark, small_dir):
    t = Registry.load(spark, small_dir)
    assert restatement.kpi_restatement_report(t, d("1999-01-01"), d("1999-12-31")).collect() == []


def test_masked_copy_keeps_joins_and_hides_values(spark, odd_dir, tmp_path):
    out = str(tmp_path / "masked")
    t = Registry.load(spark, odd_dir)
    jobs.masked_copy(t, out, "first")
    first = {name: spark.read.parquet(table_path(out, name)).collect() for name in SCHEMAS}
    secrets, names = defaultdict(dict), defaultdict(set)
    for name, rows in first.items():
        before = read_table(spark, odd_dir, name)
        kept = [c for c in before.columns if c not in PERSONAL and c != "dob"]
        assert sorted(map(str, before.select(kept).collect())) == sorted(str(spark_row(r, kept)) for r in rows)
        for c in set(before.columns) & set(PERSONAL):
            values = [None if r[0] is None else str(r[0]) for r in before.select(c).collect()]
            hidden = [r[c] for r in rows]
            assert len(set(values)) == len(set(hidden))
            clear = {v for v in values if v and v.strip()}
            assert not clear & set(hidden)
            assert {v for v in values if v not in clear} == {v for v in hidden if v is None or not v.strip()}
            names[c] |= clear
            secrets[c].update(dict.fromkeys(v for v in hidden if v and v.strip()))
    # Equal values of one column name have one pseudonym in all tables.
    assert all(len(names[c]) == len(secrets[c]) for c in names)
    joined = t.accounts.join(t.investors, "investor_details_id").count()
    masked = {name: spark.read.parquet(table_path(out, name)) for name in ("accounts", "investors")}
    assert masked["accounts"].join(masked["investors"], "investor_details_id").count() == joined
    assert {(r.dob.month, r.dob.day) for r in first["investors"] if r.dob} == {(1, 1)}

    jobs.masked_copy(t, out, "first")
    again = spark.read.parquet(table_path(out, "investors")).collect()
    assert sorted(map(str, again)) == sorted(map(str, first["investors"]))
    jobs.masked_copy(t, out, "second")
    other = {r.investor_details_id for r in spark.read.parquet(table_path(out, "investors")).collect()}
    assert not other & set(secrets["investor_details_id"])


def spark_row(row, columns):
    from pyspark.sql import Row

    return Row(**{c: row[c] for c in columns})
