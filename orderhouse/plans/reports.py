"""The five warehouse reports: one star join and one aggregate each.

Each report filters the fact on ``order_status`` (pushed into the fact scan),
inner-joins one dimension on its surrogate key and aggregates with a partial
(map-side) and a final hash aggregate.  Money is summed exactly on decimals
and means are rounded half away from zero (see ``functions.money``).  Null
order is explicit: revenue sorts descending with nulls first, and ties break
on the group key.

Two measure names are kept for the reports' existing readers although they
mislead: ``avg_order_value`` is the mean per order *line*, and
``total_deliveries`` counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import (
    exact_sum,
    floored_days,
    month_name,
    region_of_state,
    rounded_mean,
)
from orderhouse.plans.clean import REGION_SQL
from orderhouse.plans.star import FACT_LINES_SQL

DEFAULT_STATUS = "Delivered"


def _status_lines(fact: DataFrame, status: str, key: str) -> DataFrame:
    return fact.where((F.col("order_status") == F.lit(status)) & F.col(key).isNotNull())


def _rounded_total(col: str) -> F.Column:
    # The exact decimal sum of two-decimal amounts already has two places.
    return exact_sum(F.col(col))


def monthly_revenue(fact: DataFrame, dim_date: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """Revenue, orders, mean line value and lines sold per purchase month."""
    lines = _status_lines(fact, status, "date_key").join(
        dim_date.select("date_key", "year", "month", "month_name"), "date_key")
    return _monthly(lines)


def monthly_revenue_of_lines(lines: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """``monthly_revenue`` over natural-key lines: the month comes from the purchase time.

    A date dimension's attributes are functions of its key, so joining it is
    the same as deriving them on the line; this saves a fact-sized join
    against a dimension that grows with the number of distinct purchase times.
    """
    ts = F.col("purchase_time")
    dated = _status_lines(lines, status, "purchase_time").select(
        "*", F.year(ts).alias("year"), F.month(ts).alias("month"),
        month_name(ts).alias("month_name"))
    return _monthly(dated)


def _monthly(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("year", "month", "month_name")
            .agg(_rounded_total("total_amount").alias("total_revenue"),
                 F.count_distinct("order_id").alias("total_orders"),
                 rounded_mean(F.col("total_amount"), 2).alias("avg_order_value"),
                 F.count(F.lit(1)).alias("total_items_sold"))
            .orderBy("year", "month"))


def top_products(fact: DataFrame, dim_product: DataFrame, status: str = DEFAULT_STATUS,
                 k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; a null revenue sorts first."""
    lines = _status_lines(fact, status, "product_key").join(
        dim_product.select("product_key", "product_id", "product_category_name",
                           "weight_category"), "product_key")
    grouped = (lines.groupBy("product_key", "product_id", "product_category_name",
                             "weight_category")
               .agg(_rounded_total("total_amount").alias("total_revenue"),
                    F.count(F.lit(1)).alias("times_sold"),
                    rounded_mean(F.col("price"), 2).alias("avg_price")))
    return (grouped.orderBy(F.col("total_revenue").desc_nulls_first(),
                            F.col("product_id").asc_nulls_last(), F.col("product_key"))
            .limit(k)
            .select("product_id", "product_category_name", "weight_category", "total_revenue",
                    "times_sold", "avg_price"))


def revenue_by_region(fact: DataFrame, dim_location: DataFrame,
                      status: str = DEFAULT_STATUS) -> DataFrame:
    """Revenue, orders, distinct customers and mean line value per region and state."""
    lines = _status_lines(fact, status, "location_key").join(
        dim_location.select("location_key", "customer_region", "customer_state"), "location_key")
    return _by_region(lines)


def located_lines(lines: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """Natural-key lines with a known location, with its state and region.

    A location's region is a function of its state, so no dimension join is
    needed once the line carries the matched customer's state.
    """
    state = F.col("location_state")
    return _status_lines(lines, status, "location_key").select(
        "*", state.alias("customer_state"), region_of_state(state).alias("customer_region"))


def revenue_by_region_of_lines(lines: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """``revenue_by_region`` over natural-key lines."""
    return _by_region(located_lines(lines, status))


def _by_region(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_region", "customer_state")
            .agg(_rounded_total("total_amount").alias("total_revenue"),
                 F.count_distinct("order_id").alias("total_orders"),
                 F.count_distinct("customer_key").alias("unique_customers"),
                 rounded_mean(F.col("total_amount"), 2).alias("avg_order_value"))
            .orderBy(F.col("total_revenue").desc_nulls_first(),
                     F.col("customer_region").asc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


def revenue_by_category(fact: DataFrame, dim_product: DataFrame, status: str = DEFAULT_STATUS,
                        k: int = 15) -> DataFrame:
    """The ``k`` categories with the highest revenue; categories compare exactly."""
    lines = _status_lines(fact, status, "product_key").join(
        dim_product.select("product_key", "product_category_name"), "product_key")
    grouped = (lines.groupBy("product_category_name")
               .agg(_rounded_total("total_amount").alias("total_revenue"),
                    F.count_distinct("order_id").alias("total_orders"),
                    F.count(F.lit(1)).alias("items_sold"),
                    rounded_mean(F.col("price"), 2).alias("avg_price")))
    return (grouped.orderBy(F.col("total_revenue").desc_nulls_first(),
                            F.col("product_category_name").asc_nulls_last())
            .limit(k))


def delivery_performance(fact: DataFrame, dim_location: DataFrame,
                         status: str = DEFAULT_STATUS) -> DataFrame:
    """Mean, fastest and slowest whole-day delivery and lines delivered per region.

    Deliveries within 24 hours (0 days) and those dated before purchase are
    left out, as the day count must be above 0.
    """
    lines = (_status_lines(fact, status, "location_key")
             .join(dim_location.select("location_key", "customer_region"), "location_key"))
    return _delivery(lines)


def delivery_performance_of_lines(lines: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """``delivery_performance`` over natural-key lines."""
    return _delivery(located_lines(lines, status))


def _delivery(lines: DataFrame) -> DataFrame:
    lines = lines.where(F.col("delivery_time_days") > 0)
    return (lines.groupBy("customer_region")
            .agg(rounded_mean(F.col("delivery_time_days"), 1).alias("avg_delivery_days"),
                 F.min("delivery_time_days").alias("min_delivery_days"),
                 F.max("delivery_time_days").alias("max_delivery_days"),
                 F.count(F.lit(1)).alias("total_deliveries"))
            .orderBy(F.col("avg_delivery_days").asc_nulls_last(),
                     F.col("customer_region").asc_nulls_last()))


REPORTS = {
    "monthly_revenue": (monthly_revenue, "dim_date"),
    "top_products": (top_products, "dim_product"),
    "revenue_by_region": (revenue_by_region, "dim_location"),
    "revenue_by_category": (revenue_by_category, "dim_product"),
    "delivery_performance": (delivery_performance, "dim_location"),
}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts.  The reports that do not depend
# on which duplicate product row is first are stated here; averages round in
# integer units, half away from zero, so both engines agree to the last digit.


ROUNDED_MEAN_SQL = (
    "CASE WHEN count({c}) = 0 THEN NULL ELSE "
    "CAST(sign(sum(CAST(round({c} * {unit}) AS HUGEINT))) "
    "* ((2 * abs(sum(CAST(round({c} * {unit}) AS HUGEINT))) + count({c})) // (2 * count({c}))) "
    "AS DOUBLE) / {unit} END")

EXACT_SUM_SQL = "CAST(sum(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"

MONTHLY_REVENUE_SQL = f"""
WITH f AS ({FACT_LINES_SQL})
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       monthname(order_purchase_timestamp) AS month_name,
       {EXACT_SUM_SQL.format(c='total_amount')} AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       {ROUNDED_MEAN_SQL.format(c='total_amount', unit=100)} AS avg_order_value,
       count(*) AS total_items_sold
FROM f
WHERE order_status = 'Delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2
"""

REVENUE_BY_REGION_SQL = f"""
WITH f AS ({FACT_LINES_SQL})
SELECT {REGION_SQL.format(s='customer_state')} AS customer_region, customer_state,
       {EXACT_SUM_SQL.format(c='total_amount')} AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT CASE WHEN c_hit IS NOT NULL
                           THEN coalesce(matched_customer_id, chr(0)) END) AS unique_customers,
       {ROUNDED_MEAN_SQL.format(c='total_amount', unit=100)} AS avg_order_value
FROM f
WHERE order_status = 'Delivered' AND has_location
GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS FIRST, customer_region ASC NULLS LAST,
         customer_state ASC NULLS LAST
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_LINES_SQL})
SELECT {REGION_SQL.format(s='customer_state')} AS customer_region,
       {ROUNDED_MEAN_SQL.format(c='delivery_time_days', unit=10)} AS avg_delivery_days,
       min(delivery_time_days) AS min_delivery_days,
       max(delivery_time_days) AS max_delivery_days,
       count(*) AS total_deliveries
FROM f
WHERE order_status = 'Delivered' AND has_location AND delivery_time_days > 0
GROUP BY 1
ORDER BY avg_delivery_days ASC NULLS LAST, customer_region ASC NULLS LAST
"""


def delivery_estimate_accuracy(clean_orders: DataFrame, dim_customer: DataFrame,
                               status: str = DEFAULT_STATUS) -> DataFrame:
    """How delivered orders compare with their promised date, per customer region.

    One row per order row with the given status whose purchase, delivery and
    promised dates all parse.  ``days_vs_promise`` is whole 24-hour periods
    from the promised date to the delivery, floored (negative is early); an
    order is late when it arrives on a later calendar day than promised.
    The region is that of the customer's first recorded address
    (``dim_customer``); an unknown customer counts under Unknown.  Mean days
    are rounded half away from zero to 1 place, the late share to 4.
    """
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    orders = clean_orders.where((F.col("order_status") == F.lit(status))
                                & F.col("order_purchase_timestamp").isNotNull()
                                & delivered.isNotNull() & promised.isNotNull())
    regions = dim_customer.select("customer_id", "customer_region")
    joined = orders.join(regions, orders["customer_id"].eqNullSafe(regions["customer_id"]),
                         "left").select(
        F.coalesce(F.col("customer_region"), F.lit("Unknown")).alias("customer_region"),
        floored_days(promised, delivered).alias("days_vs_promise"),
        (F.to_date(delivered) > F.to_date(promised)).alias("late"))
    grouped = joined.groupBy("customer_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").alias("late_orders"),
        rounded_mean(F.col("days_vs_promise"), 1).alias("mean_days_vs_promise"),
        F.min("days_vs_promise").alias("earliest_days"),
        F.max("days_vs_promise").alias("latest_days"))
    share = F.round(F.col("late_orders").cast("decimal(20,0)") / F.col("orders"), 4)
    return (grouped.select("customer_region", "orders", "late_orders",
                           share.cast("double").alias("late_share"), "mean_days_vs_promise",
                           "earliest_days", "latest_days")
            .orderBy(F.col("late_share").desc(), F.col("customer_region")))
