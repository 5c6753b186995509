"""A twenty-row fixture with every edge case, and its hand-derived results.

The rows are made up for the test.  They exercise letter-run title case
(D'Oeste), a missing city with an unknown state, a customer who moved, a
missing category, a zero and a missing weight, an unparseable purchase time, a
delivery before purchase, a purchase exactly on the upper date bound, a
too-old purchase, an unknown product, a missing price and a negative freight.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from orderhouse import jobs

EST = "2017-02-01 00:00:00"


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def fixture_dir():
    folder = tempfile.mkdtemp(prefix="edge-")
    s = pa.string()
    _write(folder, "customers", pa.schema([("customer_id", s), ("customer_unique_id", s),
                                           ("customer_zip_code_prefix", s),
                                           ("customer_city", s), ("customer_state", s)]), [
        ("c1", "u1", "01000", "sao paulo", "sp"),
        ("c2", "u2", "13450", "santa barbara d'oeste", "SP"),
        ("c3", "u3", "99999", None, "XX"),
        ("c4", "u4", "50000", "recife", "PE"),
        ("c4", "u4", "53000", "olinda", "PE"),
    ])
    _write(folder, "products", pa.schema([
        ("product_id", s), ("product_category_name", s), ("product_name_length", pa.int32()),
        ("product_description_length", pa.int32()), ("product_photos_qty", pa.int32()),
        ("product_weight_g", pa.float64()), ("product_length_cm", pa.float64()),
        ("product_height_cm", pa.float64()), ("product_width_cm", pa.float64())]), [
        ("p1", "toys", 10, 100, 1, 500.0, 10.0, 10.0, 10.0),
        ("p2", None, None, None, None, 5000.0, 10.0, 10.0, 10.0),
        ("p3", "toys", 10, 100, 1, 0.0, 10.0, 10.0, 10.0),
        ("p4", "books", 10, 100, 1, None, None, None, None),
    ])
    _write(folder, "shop_orders", pa.schema([
        ("order_id", s), ("customer_id", s), ("order_status", s),
        ("order_purchase_timestamp", s), ("order_approved_at", s),
        ("order_delivered_carrier_date", s), ("order_delivered_customer_date", s),
        ("order_estimated_delivery_date", s)]), [
        ("o1", "c1", "delivered", "2017-01-01 23:00:00", None, None, "2017-01-04 01:00:00", EST),
        ("o2", "c2", "delivered", "2017-01-15 12:00:00", None, None, "2017-01-15 11:00:00", EST),
        ("o3", "c3", "delivered", "not a date", None, None, None, EST),
        ("o4", "c4", "delivered", "2019-01-01 00:00:00", None, None, "2019-01-06 00:00:00", EST),
        ("o5", "c1", "in_transit", "2015-12-31 23:59:59", None, None, None, EST),
    ])
    _write(folder, "order_items", pa.schema([
        ("order_id", s), ("order_item_id", pa.int32()), ("product_id", s), ("seller_id", s),
        ("shipping_limit_date", s), ("price", pa.float64()), ("freight_value", pa.float64())]), [
        ("o1", 1, "p1", "s1", EST, 50.0, 10.0),
        ("o1", 2, "p2", "s1", EST, 200.0, 0.0),
        ("o2", 1, "p3", "s2", EST, 500.0, 5.0),
        ("o3", 1, "p4", "s2", EST, None, 7.0),
        ("o4", 1, "p1", "s3", EST, 600.0, 20.0),
        ("o5", 1, "p9", "s3", EST, 0.0, -1.0),
    ])
    return folder


def test_clean_customers(spark, fixture_dir):
    rows = rows_of(jobs.clean_customers(spark, fixture_dir).select(
        "customer_id", "customer_city", "customer_state", "customer_region"))
    assert rows == [("c1", "Sao Paulo", "SP", "Southeast"),
                    ("c2", "Santa Barbara D'Oeste", "SP", "Southeast"),
                    ("c3", None, "XX", "Other"),
                    ("c4", "Recife", "PE", "Northeast"),
                    ("c4", "Olinda", "PE", "Northeast")]


def test_clean_products(spark, fixture_dir):
    rows = rows_of(jobs.clean_products(spark, fixture_dir).select(
        "product_id", "product_category_name", "product_weight_g", "weight_category"))
    assert rows == [("p1", "toys", 500.0, "Light"), ("p2", "Unknown", 5000.0, "Medium"),
                    ("p3", "toys", 2750.0, "Medium"), ("p4", "books", None, "Heavy")]


def test_clean_orders(spark, fixture_dir):
    rows = rows_of(jobs.clean_orders(spark, fixture_dir).select(
        "order_id", "order_status", "delivery_time_days"))
    assert rows == [("o1", "Delivered", 2.0), ("o2", "Delivered", -1.0),
                    ("o3", "Delivered", None), ("o4", "Delivered", 5.0),
                    ("o5", "In_Transit", None)]


def test_clean_order_items(spark, fixture_dir):
    rows = rows_of(jobs.clean_order_items(spark, fixture_dir).select(
        "order_id", "order_item_id", "total_amount", "price_category"))
    assert rows == [("o1", 1, 60.0, "Budget"), ("o1", 2, 200.0, "Mid-Range"),
                    ("o2", 1, 505.0, "Premium"), ("o3", 1, None, "Luxury"),
                    ("o4", 1, 620.0, "Luxury"), ("o5", 1, -1.0, "Budget")]


def test_quality_report(spark, fixture_dir):
    rows = jobs.data_quality_report(spark, fixture_dir).collect()
    failed = {(r["table_name"], r["rule"]): r["violations"] for r in rows if not r["passed"]}
    assert len(rows) == 24
    assert failed == {
        ("customers", "null_customer_city"): 1,
        ("products", "null_product_category_name"): 1,
        ("order_items", "null_price"): 1,
        ("customers", "duplicate_key"): 1,
        ("products", "weight_not_positive"): 1,
        ("shop_orders", "status_not_allowed"): 1,
        ("order_items", "price_not_positive"): 1,
        ("order_items", "freight_negative"): 1,
        ("shop_orders", "purchase_unparseable"): 1,
        ("shop_orders", "purchase_before_2016"): 1,
    }


def test_dimensions(spark, fixture_dir):
    customers = rows_of(jobs.dim_customer(spark, fixture_dir).orderBy("customer_key"))
    assert [r[:3] for r in customers] == [(1, "c1", "Sao Paulo"), (2, "c2", "Santa Barbara D'Oeste"),
                                          (3, "c3", None), (4, "c4", "Recife")]
    dates = rows_of(jobs.dim_date(spark, fixture_dir).orderBy("date_key"))
    assert [(r[0], r[1]) for r in dates] == [
        (1, dt.datetime(2015, 12, 31, 23, 59, 59)), (2, dt.datetime(2017, 1, 1, 23)),
        (3, dt.datetime(2017, 1, 15, 12)), (4, dt.datetime(2019, 1, 1))]
    assert dates[1][6] == "January" and dates[0][6] == "December"
    locations = rows_of(jobs.dim_location(spark, fixture_dir).orderBy("location_key"))
    assert locations == [(1, "Olinda", "PE", "Northeast"), (2, "Recife", "PE", "Northeast"),
                         (3, "Santa Barbara D'Oeste", "SP", "Southeast"),
                         (4, "Sao Paulo", "SP", "Southeast"), (5, None, "XX", "Other")]


def test_fact_sales(spark, fixture_dir):
    fact = jobs.fact_sales(spark, fixture_dir).collect()
    assert len(fact) == 7
    assert sorted(r["sales_key"] for r in fact) == list(range(1, 8))
    assert sum(1 for r in fact if r["product_key"] is None) == 1
    assert sum(1 for r in fact if r["date_key"] is None) == 1
    assert all(r["location_key"] is not None for r in fact)
    assert sum(1 for r in fact if r["order_id"] == "o4") == 2


def test_reports(spark, fixture_dir):
    assert rows_of(jobs.monthly_revenue(spark, fixture_dir)) == [
        (2017, 1, "January", 765.0, 2, 255.0, 3), (2019, 1, "January", 1240.0, 1, 620.0, 2)]
    assert rows_of(jobs.top_products(spark, fixture_dir)) == [
        ("p4", "books", "Heavy", None, 1, None), ("p1", "toys", "Light", 1300.0, 3, 416.67),
        ("p3", "toys", "Medium", 505.0, 1, 500.0), ("p2", "Unknown", "Medium", 200.0, 1, 200.0)]
    assert rows_of(jobs.revenue_by_region(spark, fixture_dir)) == [
        ("Other", "XX", None, 1, 1, None), ("Northeast", "PE", 1240.0, 1, 1, 620.0),
        ("Southeast", "SP", 765.0, 2, 2, 255.0)]
    assert rows_of(jobs.revenue_by_category(spark, fixture_dir)) == [
        ("books", None, 1, 1, None), ("toys", 1805.0, 3, 4, 437.5),
        ("Unknown", 200.0, 1, 1, 200.0)]
    assert rows_of(jobs.delivery_performance(spark, fixture_dir)) == [
        ("Southeast", 2.0, 2.0, 2.0, 2), ("Northeast", 5.0, 5.0, 5.0, 2)]


def test_warehouse_reload_replaces(spark, fixture_dir):
    rows = {r["table_name"]: r for r in jobs.truncate_reload(spark, fixture_dir).collect()}
    assert rows["fact_sales"]["rows_after_first"] == 7
    assert all(r["same_rows"] and r["rows_after_first"] == r["rows_after_second"]
               for r in rows.values())


def test_full_refresh(spark, fixture_dir):
    counts = {r["table_name"]: r["rows"] for r in jobs.full_refresh_run(spark, fixture_dir).collect()}
    assert counts["stg_customers"] == 5 and counts["clean_order_items"] == 6
    assert counts["dim_location"] == 5 and counts["fact_sales"] == 7
    assert counts["monthly_revenue"] == 2 and counts["top_products"] == 4
    assert len(counts) == 18


def test_no_weight_column_leaves_the_weight_rule_out(spark, fixture_dir):
    folder = tempfile.mkdtemp(prefix="edge-noweight-")
    for table in ("customers", "shop_orders", "order_items"):
        pq.write_table(pq.read_table(os.path.join(fixture_dir, f"{table}.parquet")),
                       os.path.join(folder, f"{table}.parquet"))
    products = pq.read_table(os.path.join(fixture_dir, "products.parquet"))
    pq.write_table(products.drop(["product_weight_g"]), os.path.join(folder, "products.parquet"))
    rules = [r["rule"] for r in jobs.check_numeric_range(spark, folder).collect()]
    assert rules == ["price_not_positive", "freight_negative"]
    assert jobs.data_quality_report(spark, folder).count() == 23
    shapes = {r["table_name"]: r for r in jobs.extract_preview(spark, folder, show=False).collect()}
    assert shapes["products"]["column_count"] == 8
    assert "product_weight_g" not in shapes["products"]["column_names"]
