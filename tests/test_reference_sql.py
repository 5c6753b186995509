"""Jobs against their reference SQL in DuckDB, on a scale folder and on odd rows."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, rows_of, sql_rows
from orderhouse import jobs
from orderhouse.plans import buyers, clean, quality, reports, star

CASES = [
    ("clean_customers", clean.CLEAN_CUSTOMERS_SQL, False),
    ("clean_products", clean.CLEAN_PRODUCTS_SQL, False),
    ("clean_orders", clean.CLEAN_ORDERS_SQL, False),
    ("clean_order_items", clean.CLEAN_ORDER_ITEMS_SQL, False),
    ("dim_date", star.DIM_DATE_SQL, False),
    ("dim_location", star.DIM_LOCATION_SQL, False),
    ("monthly_revenue", reports.MONTHLY_REVENUE_SQL, True),
    ("revenue_by_region", reports.REVENUE_BY_REGION_SQL, True),
    ("delivery_performance", reports.DELIVERY_PERFORMANCE_SQL, True),
    ("products_bought_together", buyers.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("data_quality_report", quality.DATA_QUALITY_REPORT_SQL, True),
    ("check_nulls", quality.CHECK_NULLS_SQL, True),
    ("check_duplicates", quality.CHECK_DUPLICATES_SQL, True),
    ("check_numeric_range", quality.CHECK_NUMERIC_RANGE_SQL, True),
    ("check_accepted_values", quality.CHECK_ACCEPTED_VALUES_SQL, True),
    ("check_parseable_dates", quality.CHECK_PARSEABLE_DATES_SQL, True),
    ("check_future_dates", quality.CHECK_FUTURE_DATES_SQL, True),
    ("check_date_range", quality.CHECK_DATE_RANGE_SQL, True),
    ("invalid_status_values", quality.INVALID_STATUS_VALUES_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_scale_folder(spark, sf001, name, sql, ordered):
    actual = rows_of(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, sql_rows(duck(sf001), sql), ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql, ordered):
    actual = rows_of(getattr(jobs, name)(spark, odd_dir))
    assert_same_rows(actual, sql_rows(duck(odd_dir), sql), ordered)
