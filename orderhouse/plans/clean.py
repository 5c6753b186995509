"""Clean layer: repair and enrich the four staged extracts, keeping every row.

Each cleaner is a narrow ``select`` over its input (no shuffle), so it fuses
into the scan.  The only cross-row value is the replacement weight in
``clean_products``, a scalar subquery over the same table.  Inputs are expected
with empty text and NaN already read as null (``read_raw`` does that); an
``_ord`` column, when present, is carried through for the star build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import (
    exact_add,
    floored_days,
    parse_timestamp,
    price_category,
    region_of_state,
    title_case,
    weight_category,
)

UNKNOWN_CATEGORY = "Unknown"

ORDER_DATE_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _replace(df: DataFrame, replacements: dict, added: dict | None = None) -> DataFrame:
    """Same columns in the same order, some replaced, then ``added`` appended."""
    added = added or {}
    cols = [replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns]
    tail = [expr.alias(name) for name, expr in added.items()]
    if "_ord" in df.columns:
        cols = [c for c, name in zip(cols, df.columns) if name != "_ord"]
        return df.select(*cols, *tail, F.col("_ord"))
    return df.select(*cols, *tail)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Title-case the city, upper-case the state, add the region of the state."""
    state = F.upper(F.col("customer_state"))
    return _replace(
        customers,
        {"customer_city": title_case(F.col("customer_city")), "customer_state": state},
        {"customer_region": region_of_state(state)},
    )


def clean_products(products: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Fill the category, replace impossible weights by the mean weight, band the weight.

    The replacement is the mean of all weights above 0 in the table, repeats
    included; a missing weight stays missing and is banded Heavy.  Products
    cleaned ``earlier`` count towards the mean when a table arrives in batches.
    """
    weight = F.col("product_weight_g")
    weights = products.select(weight)
    if earlier is not None:
        weights = weights.unionByName(earlier.select(weight))
    mean_weight = weights.where(weight > 0).agg(F.avg(weight)).scalar()
    repaired = F.when(weight <= 0, mean_weight).otherwise(weight)
    return _replace(
        products,
        {"product_category_name": F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN_CATEGORY)),
         "product_weight_g": repaired},
        {"weight_category": weight_category(repaired)},
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Title-case the status, parse the five dates, add purchase parts and delivery days."""
    parsed = {c: parse_timestamp(F.col(c)) for c in ORDER_DATE_COLUMNS if c in orders.columns}
    purchase = parsed["order_purchase_timestamp"]
    added = {
        "order_year": F.year(purchase),
        "order_month": F.month(purchase),
        "order_day": F.dayofmonth(purchase),
        "order_hour": F.hour(purchase),
    }
    if "order_delivered_customer_date" in parsed:
        added["delivery_time_days"] = floored_days(purchase, parsed["order_delivered_customer_date"])
    return _replace(orders, {"order_status": title_case(F.col("order_status")), **parsed}, added)


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """Add the exact line total and the price band."""
    return _replace(
        order_items,
        {},
        {"total_amount": exact_add(F.col("price"), F.col("freight_value")),
         "price_category": price_category(F.col("price"))},
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
}

CLEAN_TABLE_NAMES = {
    "customers": "clean_customers",
    "products": "clean_products",
    "shop_orders": "clean_orders",
    "order_items": "clean_order_items",
}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts registered as views under their
# table names.  It states each clean table independently of the Spark plan and
# is what the tests compare the cleaners with.

TITLE_CASE_SQL = ("CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
                  "regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
                  "lambda x: upper(x[1]) || lower(x[2:])), '') END")

PARSE_TIMESTAMP_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}"
                       "( \\d{{2}}:\\d{{2}}:\\d{{2}})?') THEN TRY_CAST({c} AS TIMESTAMP) END")

REGION_SQL = ("CASE WHEN {s} IN ('SP','RJ','MG','ES') THEN 'Southeast' "
              "WHEN {s} IN ('PR','SC','RS') THEN 'South' "
              "WHEN {s} IN ('BA','PE','CE','MA','PB','RN','AL','SE','PI') THEN 'Northeast' "
              "WHEN {s} IN ('AM','PA','RO','AC','AP','RR','TO') THEN 'North' "
              "WHEN {s} IN ('GO','MT','MS','DF') THEN 'Central-West' ELSE 'Other' END")

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {TITLE_CASE_SQL.format(c='customer_city')} AS customer_city,
       upper(customer_state) AS customer_state,
       {REGION_SQL.format(s='upper(customer_state)')} AS customer_region
FROM (SELECT nullif(customer_id, '') AS customer_id,
             nullif(customer_unique_id, '') AS customer_unique_id,
             nullif(customer_zip_code_prefix, '') AS customer_zip_code_prefix,
             nullif(customer_city, '') AS customer_city,
             nullif(customer_state, '') AS customer_state
      FROM customers)
"""

CLEAN_PRODUCTS_SQL = """
WITH p AS (
  SELECT nullif(product_id, '') AS product_id,
         nullif(product_category_name, '') AS product_category_name,
         product_name_length, product_description_length, product_photos_qty,
         CASE WHEN isnan(product_weight_g) THEN NULL ELSE product_weight_g END AS w,
         CASE WHEN isnan(product_length_cm) THEN NULL ELSE product_length_cm END AS product_length_cm,
         CASE WHEN isnan(product_height_cm) THEN NULL ELSE product_height_cm END AS product_height_cm,
         CASE WHEN isnan(product_width_cm) THEN NULL ELSE product_width_cm END AS product_width_cm
  FROM products),
m AS (SELECT avg(w) FILTER (WHERE w > 0) AS mean_w FROM p),
r AS (SELECT p.*, CASE WHEN w <= 0 THEN mean_w ELSE w END AS weight FROM p, m)
SELECT product_id, coalesce(product_category_name, 'Unknown') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty,
       weight AS product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       CASE WHEN weight <= 500 THEN 'Light' WHEN weight <= 5000 THEN 'Medium' ELSE 'Heavy' END
         AS weight_category
FROM r
"""

CLEAN_ORDERS_SQL = f"""
WITH o AS (
  SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
         nullif(order_status, '') AS order_status,
         {PARSE_TIMESTAMP_SQL.format(c='order_purchase_timestamp')} AS order_purchase_timestamp,
         {PARSE_TIMESTAMP_SQL.format(c='order_approved_at')} AS order_approved_at,
         {PARSE_TIMESTAMP_SQL.format(c='order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {PARSE_TIMESTAMP_SQL.format(c='order_delivered_customer_date')} AS order_delivered_customer_date,
         {PARSE_TIMESTAMP_SQL.format(c='order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders)
SELECT order_id, customer_id, {TITLE_CASE_SQL.format(c='order_status')} AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
       CAST(day(order_purchase_timestamp) AS INTEGER) AS order_day,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS order_hour,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                  / 86400000000.0) AS DOUBLE) AS delivery_time_days
FROM o
"""

CLEAN_ORDER_ITEMS_SQL = """
WITH i AS (
  SELECT nullif(order_id, '') AS order_id, order_item_id, nullif(product_id, '') AS product_id,
         nullif(seller_id, '') AS seller_id, nullif(shipping_limit_date, '') AS shipping_limit_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight_value
  FROM order_items)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(CAST(price AS DECIMAL(20,2)) + CAST(freight_value AS DECIMAL(20,2)) AS DOUBLE)
         AS total_amount,
       CASE WHEN price <= 50 THEN 'Budget' WHEN price <= 200 THEN 'Mid-Range'
            WHEN price <= 500 THEN 'Premium' ELSE 'Luxury' END AS price_category
FROM i
"""
