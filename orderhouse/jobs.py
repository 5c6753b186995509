"""Job entry points: each reads a folder of raw extracts and returns a DataFrame.

Every function takes ``(spark, source_dir)`` plus keyword parameters with the
documented defaults, reads the four extracts (``customers``, ``products``,
``shop_orders``, ``order_items``) from ``source_dir`` and returns the job's
result as a lazy DataFrame; nothing runs until it is used, except where a job
writes tables.  Jobs that write tables take a ``store`` (a ``TableStore``);
without one they write under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import file_positions, keep_first
from orderhouse.plans import (approx, audit, buyers, clean, daily, places, prices, profile,
                              quality, refresh, risk, star)
from orderhouse.plans import orders as orders_plan
from orderhouse.plans import reports as report_plan
from orderhouse.plans.model import RetailModel
from orderhouse.session import saved
from orderhouse.sources.raw import (ORDER_COLUMN, RAW_TABLES, normalize_missing, read_stored,
                                    stored_columns)
from orderhouse.sources.store import TableStore

# ----------------------------------------------------------------- clean layer


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with title-case city, upper-case state and region; every row kept."""
    return RetailModel(spark, source_dir).clean_table("customers")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with category filled, impossible weights imputed and a weight band."""
    return RetailModel(spark, source_dir).clean_table("products")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with title-case status, parsed dates, purchase parts and delivery days."""
    return RetailModel(spark, source_dir).clean_table("shop_orders")


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with exact total amount and price band."""
    return RetailModel(spark, source_dir).clean_table("order_items")


# ------------------------------------------------------------------ star schema


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: first address per id, keyed in order of first appearance."""
    return RetailModel(spark, source_dir).dims["dim_customer"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: first version per id, keyed in order of first appearance."""
    return RetailModel(spark, source_dir).dims["dim_product"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per distinct purchase time, keyed chronologically."""
    return RetailModel(spark, source_dir).dims["dim_date"]


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: distinct (city, state), keyed by state then city."""
    return RetailModel(spark, source_dir).dims["dim_location"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: every order line with its four dimension keys and amounts."""
    return RetailModel(spark, source_dir).fact


# ---------------------------------------------------------------------- reports


def _report(name: str, spark: SparkSession, source_dir: str, **params) -> DataFrame:
    model = RetailModel(spark, source_dir)
    build, dim_name = report_plan.REPORTS[name]
    lines = model.report_lines(with_product=(dim_name == "dim_product"))
    return build(lines, model.report_dims[dim_name], **params)


def monthly_revenue(spark: SparkSession, source_dir: str,
                    status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Revenue, orders, mean line value and lines sold per purchase month."""
    lines = RetailModel(spark, source_dir).report_lines(with_product=False)
    return report_plan.monthly_revenue_of_lines(lines, status)


def top_products(spark: SparkSession, source_dir: str,
                 status: str = report_plan.DEFAULT_STATUS, k: int = 10) -> DataFrame:
    """The k products with the highest revenue from lines of the given status."""
    return _report("top_products", spark, source_dir, status=status, k=k)


def revenue_by_region(spark: SparkSession, source_dir: str,
                      status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Revenue, orders, distinct customers and mean line value per region and state."""
    lines = RetailModel(spark, source_dir).report_lines(with_product=False)
    return report_plan.revenue_by_region_of_lines(lines, status)


def revenue_by_category(spark: SparkSession, source_dir: str,
                        status: str = report_plan.DEFAULT_STATUS, k: int = 15) -> DataFrame:
    """The k categories with the highest revenue from lines of the given status."""
    return _report("revenue_by_category", spark, source_dir, status=status, k=k)


def delivery_performance(spark: SparkSession, source_dir: str,
                         status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Whole-day delivery time per region, fastest region first."""
    lines = RetailModel(spark, source_dir).report_lines(with_product=False)
    return report_plan.delivery_performance_of_lines(lines, status)




# --------------------------------------------------------------------- quality


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return RetailModel(spark, source_dir).plain


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the columns each extract must fill (12 rules)."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.null_rules())


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first for each extract's key (4 rules)."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.duplicate_rules())


def check_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impossible weights, prices and freight values (3 rules; no weight rule without weights)."""
    tables = _raw_tables(spark, source_dir)
    has_weight = "product_weight_g" in stored_columns(spark, source_dir, "products")
    return quality.rule_counts(tables, quality.numeric_range_rules(include_weight=has_weight))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is not one of the eight accepted values."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.accepted_values_rules())


def check_parseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose purchase time is missing or not a date and time."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.parseable_date_rules())


def check_future_dates(spark: SparkSession, source_dir: str,
                       as_of: _dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Orders purchased after ``as_of``."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.future_date_rules(as_of))


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders purchased before 2016 or after the first instant of 2019."""
    return quality.rule_counts(_raw_tables(spark, source_dir), quality.date_range_rules())


def data_quality_report(spark: SparkSession, source_dir: str,
                        as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """All 24 rules in order, saved with a readable report; failures never stop anything."""
    store = store or TableStore.in_warehouse_dir(spark)
    has_weight = "product_weight_g" in stored_columns(spark, source_dir, "products")
    report, _ = refresh.run_quality_report(_raw_tables(spark, source_dir), store, as_of,
                                           include_weight=has_weight)
    return report


def quality_report_text(spark: SparkSession, source_dir: str,
                        as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """Write the readable quality report and return its lines."""
    store = store or TableStore.in_warehouse_dir(spark)
    has_weight = "product_weight_g" in stored_columns(spark, source_dir, "products")
    rows = quality.quality_report(_raw_tables(spark, source_dir), as_of,
                                  include_weight=has_weight).collect()
    path = refresh.save_report_text(spark, rows, store)
    return spark.read.text(path)


def invalid_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-accepted statuses as stored, with their row counts."""
    return quality.invalid_status_values(RetailModel(spark, source_dir).stored["shop_orders"])


def duplicate_key_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repeated key, telling exact repeats from conflicting versions."""
    return quality.duplicate_key_details(_raw_tables(spark, source_dir))


def check_unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension lookup found nothing, per key."""
    return audit.unmatched_keys(RetailModel(spark, source_dir).report_lines())


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and length checks of the warehouse rows as they would be loaded.

    All five tables are saved before they are checked, as every check reads
    its table again.
    """
    model = RetailModel(spark, source_dir)
    dims = {name: saved(df) for name, df in model.dims.items()}
    clean = model.clean
    lines = star.fact_lines(clean["order_items"], clean["shop_orders"], clean["customers"], dims)
    return audit.constraint_checks({**dims, "fact_sales": saved(star.fact_sales(lines))})


# --------------------------------------------------------------------- profiles


def extract_preview(spark: SparkSession, source_dir: str, show: bool = True,
                    n: int = 2) -> DataFrame:
    """Shape of each extract; also prints its first rows in file order."""
    stored = {t: read_stored(spark, source_dir, t) for t in RAW_TABLES}
    if show:
        for name, df in stored.items():
            print(f"--- {name}: first {n} rows ---")
            profile.first_rows(df, n).drop("_ord").show(truncate=False)
    return profile.table_shapes(stored)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """The first n rows of each extract in file order, values as text."""
    return profile.preview_rows({t: read_stored(spark, source_dir, t) for t in RAW_TABLES}, n)


def clean_layer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and mean line value; count and mean of delivery days."""
    model = RetailModel(spark, source_dir)
    return profile.clean_layer_stats(model.clean_plain["order_items"],
                                     model.clean_plain["shop_orders"])


def category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per weight band, order status, price band and region of the clean layer."""
    return profile.category_frequencies(RetailModel(spark, source_dir).clean_plain)


def dimension_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase time range, years present and number of distinct states."""
    model = RetailModel(spark, source_dir)
    return profile.dimension_profile(model.clean_plain["shop_orders"],
                                     model.clean_plain["customers"])


def row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after each deduplication and join of the warehouse build."""
    model = RetailModel(spark, source_dir)
    return audit.row_reconciliation(model.clean_plain, model.report_lines(with_product=False))


def fact_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines the fact multiplies through repeated orders or customers."""
    model = RetailModel(spark, source_dir)
    return audit.fact_fanout(model.plain["order_items"], model.report_lines(with_product=False))


# --------------------------------------------------------------------- pipeline


def stage_raw_tables(spark: SparkSession, source_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Copy the four extracts into staging tables with declared types."""
    store = store or TableStore.in_warehouse_dir(spark)
    return refresh.stage_raw_tables(spark, source_dir, store)


def clean_layer_build(spark: SparkSession, source_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Clean the four extracts and write them as the clean layer."""
    store = store or TableStore.in_warehouse_dir(spark)
    return refresh.clean_layer_build(RetailModel(spark, source_dir).raw, store)


def warehouse_load(spark: SparkSession, source_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Full refresh of the star schema from the extracts; row counts per table."""
    store = store or TableStore.in_warehouse_dir(spark)
    return refresh.warehouse_load(RetailModel(spark, source_dir).clean, store)


def truncate_reload(spark: SparkSession, source_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """Two consecutive warehouse loads leave what one load leaves."""
    store = store or TableStore.in_warehouse_dir(spark)
    return refresh.truncate_reload(spark, RetailModel(spark, source_dir).clean, store)


def full_refresh_run(spark: SparkSession, source_dir: str,
                     as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                     status: str = report_plan.DEFAULT_STATUS,
                     store: TableStore | None = None) -> DataFrame:
    """The nightly refresh: stage, quality report, clean, warehouse and five reports."""
    store = store or TableStore.in_warehouse_dir(spark)
    return refresh.full_refresh(spark, source_dir, store, as_of, status)


# ----------------------------------------------------------------- order rows


def order_status_upsert(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Merge the order exports into a table keyed by order id, later rows replacing earlier.

    The rows are merged into an empty keyed table and then merged again, which
    must leave the table as it was; the result is the table after both.
    """
    store = store or TableStore.in_warehouse_dir(spark)
    batch = RetailModel(spark, source_dir).stored["shop_orders"]
    store.write("orders_current", orders_plan.merge_latest(None, batch))
    store.write("orders_current", orders_plan.merge_latest(store.read("orders_current"), batch))
    return store.read("orders_current").select(*orders_plan.ORDER_COLUMNS)


def late_arrival_report(spark: SparkSession, source_dir: str, lag_hours: float = 72.0) -> DataFrame:
    """Order rows bought more than lag_hours before the latest purchase received before them."""
    return orders_plan.late_arrivals(RetailModel(spark, source_dir).stored["shop_orders"],
                                     lag_hours)


def quarantine_invalid_orders(spark: SparkSession, source_dir: str,
                              as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                              store: TableStore | None = None) -> DataFrame:
    """Write accepted and quarantined order rows to separate tables; return the quarantined."""
    store = store or TableStore.in_warehouse_dir(spark)
    model = RetailModel(spark, source_dir)
    accepted, quarantined = orders_plan.quarantine_split(
        model.stored["shop_orders"], model.plain["customers"], as_of)
    store.write("orders_accepted", accepted)
    store.write("orders_quarantined", quarantined)
    return store.read("orders_quarantined")


# ------------------------------------------------------------------- estimates


def approx_unique_customers_by_region(spark: SparkSession, source_dir: str,
                                      status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Distinct customers per region and state of delivered lines, within 5%."""
    lines = RetailModel(spark, source_dir).report_lines(with_product=False)
    return approx.approx_unique_customers_by_region(report_plan.located_lines(lines, status))


def approx_delivery_quantiles(spark: SparkSession, source_dir: str,
                              status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Median and 90th-percentile delivery days per region, within a 1% rank error."""
    lines = RetailModel(spark, source_dir).report_lines(with_product=False)
    return approx.approx_delivery_quantiles(report_plan.located_lines(lines, status))


def approx_top_products(spark: SparkSession, source_dir: str,
                        status: str = report_plan.DEFAULT_STATUS, share: float = 0.01) -> DataFrame:
    """Products taking at least ``share`` of the delivered lines, with their line counts."""
    model = RetailModel(spark, source_dir)
    return approx.approx_top_products(model.report_lines(), model.report_dims["dim_product"],
                                      status, share)


# ------------------------------------------------------------ delivery outlook


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders scored by the risk of delivery after the promised date."""
    model = RetailModel(spark, source_dir)
    return risk.late_delivery_risk(model.clean["shop_orders"], model.clean["order_items"],
                                   model.clean["customers"])


def delivery_estimate_accuracy(spark: SparkSession, source_dir: str,
                               status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Delivered orders against their promised date, per customer region."""
    model = RetailModel(spark, source_dir)
    return report_plan.delivery_estimate_accuracy(model.clean_plain["shop_orders"],
                                                  model.report_dims["dim_customer"], status)


def seller_shipping_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, order lines handed to the carrier after the shipping deadline."""
    model = RetailModel(spark, source_dir)
    return orders_plan.seller_shipping_delays(model.stored["shop_orders"],
                                              model.plain["order_items"])


# ---------------------------------------------------------------------- buyers


def customer_retention_cohorts(spark: SparkSession, source_dir: str,
                               status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Share of the buyers won in each month who buy again in later months."""
    model = RetailModel(spark, source_dir)
    return buyers.retention_cohorts(model.clean_plain["shop_orders"],
                                    buyers.account_buyers(model.raw["customers"]), status)


def customer_rfm_scores(spark: SparkSession, source_dir: str,
                        status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    model = RetailModel(spark, source_dir)
    return buyers.rfm_scores(model.report_lines(with_product=False),
                             buyers.account_buyers(model.raw["customers"]), status)


def customer_address_history(spark: SparkSession, source_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Every address of each customer account as numbered versions, written as a table.

    The extracts extend the history that ``store`` holds.  Without a store, or
    with one that holds none, a new history starts.
    """
    known = None
    if store is not None and store.exists("customer_address_history"):
        known = store.read("customer_address_history")
    store = store or TableStore.in_warehouse_dir(spark)
    customers = file_positions(RetailModel(spark, source_dir).clean["customers"])
    store.write("customer_address_history", buyers.extend_address_history(
        known, customers.withColumn(ORDER_COLUMN, F.col("position"))))
    return store.read("customer_address_history")


def products_bought_together(spark: SparkSession, source_dir: str,
                             min_orders: int = 2) -> DataFrame:
    """Products found in the same orders, and how far beyond chance they are."""
    return buyers.products_bought_together(RetailModel(spark, source_dir).plain["order_items"],
                                           min_orders)


def category_demand_forecast(spark: SparkSession, source_dir: str,
                             from_week: _dt.date = _dt.date(2018, 9, 17),
                             weeks: int = 4) -> DataFrame:
    """Items of each category expected in each of the coming weeks."""
    model = RetailModel(spark, source_dir)
    return buyers.category_demand_forecast(model.report_lines(), model.report_dims["dim_product"],
                                           from_week, weeks)


# ---------------------------------------------------------------- days and places


def active_buyers(spark: SparkSession, source_dir: str,
                  status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Buyers of the last 30 and 365 days, and new ones, for every day."""
    model = RetailModel(spark, source_dir)
    return daily.active_buyers(model.clean_plain["shop_orders"],
                               buyers.account_buyers(model.raw["customers"]), status)


def _latest_orders(model: RetailModel) -> DataFrame:
    """Each order once, cleaned, as its latest export has it."""
    latest = orders_plan.merge_latest(None, model.stored["shop_orders"])
    return clean.clean_orders(normalize_missing(latest, orders_plan.ORDER_COLUMNS))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for approval, handover and delivery, for every day and region."""
    model = RetailModel(spark, source_dir)
    accounts = model.clean["customers"].where(F.col("customer_id").isNotNull())
    regions = keep_first(accounts.select("customer_id", "customer_region", ORDER_COLUMN),
                         ["customer_id"]).drop(ORDER_COLUMN)
    return daily.order_backlog(_latest_orders(model), regions)


def price_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the price its product had before, to notice price changes."""
    model = RetailModel(spark, source_dir)
    return prices.price_before_order(model.clean_plain["order_items"], _latest_orders(model))


def unusual_sales_days(spark: SparkSession, source_dir: str, threshold: float = 4.0) -> DataFrame:
    """Days on which a category sold far more or less than in the weeks around."""
    model = RetailModel(spark, source_dir)
    return daily.unusual_sales_days(model.report_lines(), model.report_dims["dim_product"],
                                    threshold)


def city_spelling_corrections(spark: SparkSession, source_dir: str, max_edits: int = 1,
                              ratio: float = 10.0) -> DataFrame:
    """Rare city names that are probably slips for a common one in the same state."""
    return places.city_spelling_corrections(
        RetailModel(spark, source_dir).clean_plain["customers"], max_edits, ratio)


def anonymous_sales_export(spark: SparkSession, source_dir: str, k: int = 5,
                           store: TableStore | None = None) -> DataFrame:
    """Sales for outside analysts, written as a table: no ids, and places that buyers share.

    Rows are sorted by what they show, so their order tells nothing either.  The numbers
    of rows exported and withheld are printed and kept as ``anonymous_sales_counts``.
    """
    store = store or TableStore.in_warehouse_dir(spark)
    model = RetailModel(spark, source_dir)
    export, counts = places.anonymous_sales(model.report_lines(), model.report_dims,
                                            buyers.account_buyers(model.raw["customers"]), k)
    store.write("anonymous_sales_export", export.repartition("purchase_month", "customer_region"),
                sort_within=places.EXPORT_COLUMNS)
    store.write("anonymous_sales_counts", counts)
    total = store.read("anonymous_sales_counts").first()
    print(f"{total.rows_exported} sales exported, {total.rows_withheld} withheld")
    return store.read("anonymous_sales_export")
