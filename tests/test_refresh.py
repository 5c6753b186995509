"""What a refresh does when something is wrong: refused loads, stopped streams, the report."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from orderhouse import jobs
from orderhouse.functions import parse_timestamp
from orderhouse.operators.rules import run_rules
from orderhouse.plans import audit, quality, refresh
from orderhouse.sources import store as store_module
from orderhouse.sources.raw import read_raw
from orderhouse.sources.store import TableStore
from orderhouse.streaming import StreamingMonthlyRevenue


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="refresh-store-"))


def test_dates_with_a_newline_are_rejected(spark):
    texts = ["2017-01-01", "2017-01-01\n", "2017-01-01 10:00:00\n", "\n2017-01-01", "2017-01-01 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(parse_timestamp(F.col("t"))).collect()]
    assert found == [dt.datetime(2017, 1, 1), None, None, None, None]
    orders = rows.select(F.col("t").alias("order_purchase_timestamp"))
    broken = run_rules({"shop_orders": orders}, quality.parseable_date_rules()).collect()
    assert [r.violations for r in broken] == [4]


def test_same_contents_counts_repeats_and_tells_null_from_empty(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b double").repartition(3)
    first = table(("x", 1.0), ("x", 1.0), (None, 2.0), ("", None))
    assert refresh.same_contents(first, table(("", None), ("x", 1.0), (None, 2.0), ("x", 1.0)))
    assert not refresh.same_contents(first, table(("", None), ("x", 1.0), (None, 2.0), (None, 2.0)))
    assert not refresh.same_contents(first, table(("x", 1.0), ("x", 1.0), ("", 2.0), ("", None)))
    assert refresh.same_contents(first.limit(0), first.limit(0))


def test_a_refused_load_leaves_the_earlier_one(spark, sf0001, store):
    jobs.clean_layer_build(spark, sf0001, store=store)
    clean = refresh.read_clean(store)
    refresh.warehouse_load(clean, store)
    before = {name: rows_of(df) for name, df in refresh.read_warehouse(store).items()}

    long_state = F.when(F.col("_ord.pos") == 0, "STATE NAME IN FULL").otherwise(
        F.col("customer_state"))
    bad = {**clean, "customers": clean["customers"].withColumn("customer_state", long_state)}
    with pytest.raises(audit.ConstraintViolation, match="dim_customer.customer_state max_length=1"):
        refresh.warehouse_load(bad, store)
    assert {name: rows_of(df) for name, df in refresh.read_warehouse(store).items()} == before


def test_broken_keys_are_counted(spark, store, sf0001):
    jobs.clean_layer_build(spark, sf0001, store=store)
    refresh.warehouse_load(refresh.read_clean(store), store)
    tables = refresh.read_warehouse(store)
    tables["dim_product"] = tables["dim_product"].filter("product_key > 1")
    tables["dim_date"] = tables["dim_date"].withColumn(
        "date_key", F.greatest("date_key", F.lit(2)))
    lost = tables["fact_sales"].filter("product_key = 1").count()
    undated = tables["fact_sales"].filter("date_key = 1").count()
    broken = {(r.table_name, r.column_name, r.check_name): r.violations
              for r in audit.constraint_checks(tables).collect() if r.violations}
    expected = {("dim_date", "date_key", "primary_key"): 1,
                ("fact_sales", "product_key", "foreign_key"): lost,
                ("fact_sales", "date_key", "foreign_key"): undated}
    assert broken == {k: n for k, n in expected.items() if n}
    with pytest.raises(audit.ConstraintViolation):
        audit.require_constraints(audit.constraint_checks(tables))


def test_report_names_the_broken_rules(spark):
    schema = "table_name string, rule string, columns string, violations long, passed boolean"
    rows = spark.createDataFrame([
        ("products", "nulls", "product_id", 3, False), ("products", "range", "weight", 1200, False),
        ("customers", "nulls", "customer_id", 0, True)], schema).collect()
    text = quality.report_text(rows, dt.datetime(2018, 5, 7, 22, 5, 9))
    assert "07 May 2018 at 22:05:09" in text and "2 of 3 rules are broken." in text
    assert text.index("1,200 rows  range (weight)") < text.index("3 rows  nulls (product_id)")
    assert "customer_id" not in text
    clear = quality.report_text(rows[2:], dt.datetime(2018, 5, 7))
    assert "All 1 rules hold." in clear and "rows" not in clear


def test_revenue_after_a_stop_between_publishing_and_refresh(spark, sf0001, store, monkeypatch):
    """The batch that was published comes again under its number, as after a restart."""
    items, orders = (read_raw(spark, sf0001, t, normalize=False).drop("_ord")
                     for t in ("order_items", "shop_orders"))

    def stream():
        return StreamingMonthlyRevenue(spark, store, read_raw(spark, sf0001, "customers"))

    first = stream()
    first.on_orders(orders, 0)
    monkeypatch.setattr(first, "refresh", lambda months: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        first.on_items(items, 0)
    restarted = stream()
    restarted.on_items(items, 0)
    assert rows_of(restarted.current()) == rows_of(jobs.monthly_revenue(spark, sf0001))


def test_another_process_loads_the_same_table(spark, store, monkeypatch):
    store.write("t", spark.range(3))
    with monkeypatch.context() as other:
        other.setattr(store_module, "_PUBLISHED", {})
        other.setattr(store_module, "_OWN_RECORDS", {})
        TableStore(spark, store.root).write("t", spark.range(5))
    assert store.read("t").count() == 5
