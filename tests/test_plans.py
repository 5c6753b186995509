"""Physical plans: JVM-only expressions, pushed filters, one scan per table."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from orderhouse import jobs
from orderhouse.plans import refresh, reports
from orderhouse.sources.store import TableStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "clean_customers", "clean_products", "clean_orders", "clean_order_items",
    "monthly_revenue", "top_products", "revenue_by_region", "revenue_by_category",
    "delivery_performance", "data_quality_report", "check_duplicates", "late_arrival_report",
    "duplicate_key_details", "dim_customer", "dim_date", "fact_fanout",
])
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_quality_rules_scan_each_table_once(spark, sf0001):
    text = plan_text(jobs.check_nulls(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 4


def test_report_filter_reaches_written_fact(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-store-"))
    jobs.clean_layer_build(spark, sf0001, store=store)
    refresh.warehouse_load(refresh.read_clean(store), store)
    warehouse = refresh.read_warehouse(store)
    report = reports.monthly_revenue(warehouse["fact_sales"], warehouse["dim_date"])
    text = plan_text(report)
    assert "EqualTo(order_status,Delivered)" in text
    assert "ReadSchema: struct<order_id:string,date_key:bigint,total_amount:double," \
           "order_status:string>" in text


def test_clean_orders_prunes_columns(spark, sf0001):
    df = jobs.clean_orders(spark, sf0001).select("order_id", "order_status")
    text = plan_text(df)
    assert "ReadSchema: struct<order_id:string,order_status:string>" in text


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from helpers import assert_same_rows, duck, rows_of, sql_rows
    from orderhouse.plans import quality
    from orderhouse.plans import reports as report_sql
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        checks = [(jobs.check_date_range, quality.CHECK_DATE_RANGE_SQL),
                  (jobs.check_future_dates, quality.CHECK_FUTURE_DATES_SQL),
                  (jobs.monthly_revenue, report_sql.MONTHLY_REVENUE_SQL)]
        for job, sql in checks:
            assert_same_rows(rows_of(job(spark, sf001)), sql_rows(duck(sf001), sql), True)
        late = jobs.late_arrival_report(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert late == jobs.late_arrival_report(spark, sf001).count()
