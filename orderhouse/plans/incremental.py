"""Incremental warehouse load: add a batch of new extracts to the current star.

A full refresh rebuilds every table.  The nightly batch, though, mostly adds
new orders, lines, customers and products, so this load only appends:

* the batch's clean rows to the clean layer;
* new dimension members: customer and product ids, purchase times and
  (city, state) pairs the dimension does not hold yet, numbered after the
  current largest key (in file order, time order and state-city order among
  themselves, so keys stay dense but new dates no longer sort with old ones);
* fact lines for the batch's order lines, matched against every order and
  customer received so far, with keys from the extended dimensions and
  ``sales_key`` continuing after the current largest.

Nothing already loaded is rewritten, and nothing is published when the new rows
break a key or a text limit.  Two effects therefore wait for the next
full refresh: an order that arrives after its lines leaves those earlier lines
without order details, and a repeated order or customer row does not multiply
lines loaded before it.  Existing members keep their first recorded
attributes, as in a full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.functions import month_name, region_of_state
from orderhouse.operators import dense_key, keep_first, null_safe_join
from orderhouse.operators.keys import numbered_order, position_bucket
from orderhouse.plans import audit, star
from orderhouse.plans.clean import CLEAN_TABLE_NAMES, CLEANERS, clean_products
from orderhouse.plans.refresh import WAREHOUSE_TABLES, read_clean
from orderhouse.sources.raw import ORDER_COLUMN, RAW_TABLES
from orderhouse.sources.store import APPEND, TableStore


def _after(current: DataFrame, key: str) -> F.Column:
    """Largest key of ``current`` (0 when empty), as a scalar subquery."""
    return current.agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def _shift(df: DataFrame, key: str, offset: F.Column) -> DataFrame:
    return df.withColumn(key, (F.col(key) + offset).cast("bigint"))


def new_members(dims: dict[str, DataFrame], clean_batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows to add to each dimension, keyed after its current largest key."""
    customers = keep_first(clean_batch["customers"].select(
        "customer_id", "customer_city", "customer_state", "customer_region", ORDER_COLUMN),
        ["customer_id"])
    customers = null_safe_join(customers, dims["dim_customer"].select("customer_id"),
                               ["customer_id"], "left_anti")
    customers = dense_key(customers, [ORDER_COLUMN], "customer_key", bucket=position_bucket())

    products = keep_first(clean_batch["products"].select(
        "product_id", "product_category_name", "product_weight_g", "weight_category",
        ORDER_COLUMN), ["product_id"])
    products = null_safe_join(products, dims["dim_product"].select("product_id"),
                              ["product_id"], "left_anti")
    products = dense_key(products, [ORDER_COLUMN], "product_key", bucket=position_bucket())

    times = (clean_batch["shop_orders"].select(F.col("order_purchase_timestamp").alias("full_date"))
             .where(F.col("full_date").isNotNull()).distinct()
             .join(dims["dim_date"].select("full_date"), "full_date", "left_anti"))
    times = dense_key(times, ["full_date"], "date_key",
                      bucket=F.unix_date(F.to_date("full_date")))
    ts = F.col("full_date")
    dates = times.select("date_key", "full_date", F.year(ts).alias("year"),
                         F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
                         F.hour(ts).alias("hour"), month_name(ts).alias("month_name"))

    pairs = clean_batch["customers"].select("customer_city", "customer_state").distinct()
    pairs = null_safe_join(pairs, dims["dim_location"].select("customer_city", "customer_state"),
                           ["customer_city", "customer_state"], "left_anti")
    pairs = dense_key(pairs, star.location_order(), "location_key", bucket=star.location_bucket())
    locations = pairs.select("location_key", "customer_city", "customer_state",
                             region_of_state(F.col("customer_state")).alias("customer_region"))

    added = {
        "dim_customer": customers.select(*star.DIM_CUSTOMER_COLUMNS),
        "dim_product": products.select(*star.DIM_PRODUCT_COLUMNS),
        "dim_date": dates,
        "dim_location": locations,
    }
    keys = {"dim_customer": "customer_key", "dim_product": "product_key",
            "dim_date": "date_key", "dim_location": "location_key"}
    return {name: _shift(df, keys[name], _after(dims[name], keys[name]))
            for name, df in added.items()}


def incremental_load(raw_batch: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Append a batch of raw extracts (empty text and NaN read as null) to the warehouse.

    The store must hold a clean layer and a warehouse from an earlier load.
    Returns table_name, rows_before, rows_added, rows_after.
    """
    spark = next(iter(raw_batch.values())).sparkSession
    clean_batch = {t: CLEANERS[t](raw_batch[t]) for t in RAW_TABLES}
    clean_batch["products"] = clean_products(raw_batch["products"],
                                             store.read(CLEAN_TABLE_NAMES["products"]))
    before_counts = {name: store.read(name).count() for name in WAREHOUSE_TABLES}
    clean_counts = {CLEAN_TABLE_NAMES[t]: store.read(CLEAN_TABLE_NAMES[t]).count()
                    for t in RAW_TABLES}

    dims = {name: store.read(name) for name in WAREHOUSE_TABLES[:-1]}
    added = new_members(dims, clean_batch)
    written = {name: store.write_unrecorded(name, df) for name, df in added.items()}
    extended = {name: dims[name].unionByName(store.read_location(written[name][0]))
                for name in dims}

    clean_written = {CLEAN_TABLE_NAMES[t]: store.write_unrecorded(CLEAN_TABLE_NAMES[t], df)
                     for t, df in clean_batch.items()}
    history = read_clean(store)
    every = {t: numbered_order(history[t].unionByName(
        store.read_location(clean_written[CLEAN_TABLE_NAMES[t]][0])))
        for t in ("shop_orders", "customers")}

    # Only what the batch's lines refer to goes into the joins, however long the history is.
    items = clean_batch["order_items"]
    orders = null_safe_join(every["shop_orders"], items.select("order_id").distinct(),
                            ["order_id"], "left_semi")
    # A line without an order has no customer either and meets the customers without an id.
    buyers = orders.select("customer_id").unionByName(
        spark.createDataFrame([(None,)], "customer_id string")).distinct()
    customers = null_safe_join(every["customers"], buyers, ["customer_id"], "left_semi")
    lines = star.fact_lines(items, orders, customers, extended)
    fact = _shift(star.fact_sales(lines), "sales_key",
                  _after(store.read("fact_sales"), "sales_key"))
    written["fact_sales"] = store.write_unrecorded("fact_sales", fact)

    audit.require_constraints(audit.constraint_checks(
        {**extended, "fact_sales": store.read_location(written["fact_sales"][0])}))
    store.record({**written, **clean_written}, mode=APPEND)
    rows = []
    for name in WAREHOUSE_TABLES:
        rows.append((name, before_counts[name], written[name][1],
                     before_counts[name] + written[name][1]))
    for name, (_, added_rows) in clean_written.items():
        rows.append((name, clean_counts[name], added_rows, clean_counts[name] + added_rows))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_before", T.LongType()),
                           T.StructField("rows_added", T.LongType()),
                           T.StructField("rows_after", T.LongType())])
    return spark.createDataFrame(rows, schema)

