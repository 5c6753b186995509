"""Buyers and what they buy: cohorts, scores, address history, baskets and demand.

A person may hold several customer accounts.  The buyer of an account is the
``customer_unique_id`` of its first row in file order, so a person's accounts
count together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import exact_sum, ntz_literal, region_of_state
from orderhouse.operators import keep_first
from orderhouse.plans.quality import PERIOD_END, PERIOD_START
from orderhouse.plans.star import natural_key
from orderhouse.sources.raw import ORDER_COLUMN

ADDRESS_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
HISTORY_COLUMNS = ["customer_id", "version", *ADDRESS_COLUMNS, "customer_region", "source_rows",
                   "is_current"]


def account_buyers(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_unique_id) of every known account."""
    accounts = customers.select("customer_id", "customer_unique_id", ORDER_COLUMN)
    return keep_first(accounts.where(F.col("customer_id").isNotNull()), ["customer_id"]).drop(
        ORDER_COLUMN)


def _in_period(ts: Column) -> Column:
    return ts.between(ntz_literal(PERIOD_START), ntz_literal(PERIOD_END))


def retention_cohorts(clean_orders: DataFrame, buyers: DataFrame, status: str) -> DataFrame:
    """Per cohort (month of a buyer's first purchase) and month, the buyers who bought again.

    Orders shrink to one row per account and month within each map task, so an
    account with a tenth of all orders costs no more than any other.
    """
    ts = F.col("order_purchase_timestamp")
    months = (clean_orders.where((F.col("order_status") == F.lit(status)) & _in_period(ts))
              .select("customer_id", F.trunc(F.to_date(ts), "month").alias("month")).distinct())
    bought = (months.join(buyers, "customer_id").groupBy("customer_unique_id")
              .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")))
    active = (bought.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_buyers")))
    first, month = F.col("cohort_month"), F.col("month")
    since = (F.year(month) - F.year(first)) * 12 + F.month(month) - F.month(first)
    size = F.max(F.when(month == first, F.col("active_buyers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.select("cohort_month", since.cast("int").alias("months_since"),
                          size.alias("cohort_size"), "active_buyers")
            .withColumn("retention", F.col("active_buyers") / F.col("cohort_size")))


def fifth_scores(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add a score from 1 to 5 for each whole-number measure, by exact fifths of the rows.

    A score is 1 plus five times the share of rows with a smaller value, rounded
    down, so equal values share it.  Rows are counted per distinct value, and the
    running counts are taken inside ranges of 65,536 values: no task sorts all
    rows.  What comes out are the four values of each measure beyond which the
    next score starts.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"))
                      for name, value in measures.items()])
    counts = (rows.select(F.explode(pairs).alias("pair")).select("pair.*")
              .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.shiftright("value", 16)))
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("held"))
    whole = Window.partitionBy("measure")
    ranges = ranges.select(
        "measure", "range", F.sum("held").over(whole).alias("rows"),
        (F.sum("held").over(whole.orderBy("range")) - F.col("held")).alias("before"))
    within = Window.partitionBy("measure", "range").orderBy("value")
    running = counts.join(ranges, ["measure", "range"]).select(
        "measure", "value", "rows", (F.col("before") + F.sum("n").over(within)).alias("up_to"))
    ends = running.agg(F.struct(*[
        F.min(F.when((F.col("measure") == name) & (F.col("up_to") * 5 >= F.col("rows") * fifth),
                     F.col("value"))).alias(f"{name}_{fifth}")
        for name in measures for fifth in range(1, 5)]).alias("ends"))
    scored = rows.withColumn("_ends", ends.scalar())
    for name, value in measures.items():
        beyond = [(value.cast("long") > F.col(f"_ends.{name}_{fifth}")).cast("int")
                  for fifth in range(1, 5)]
        scored = scored.withColumn(name, sum(beyond, F.lit(1)))
    return scored.drop("_ends")


def rfm_scores(lines: DataFrame, buyers: DataFrame, status: str) -> DataFrame:
    """Each buyer's last purchase, orders and revenue, each with a score from 1 to 5."""
    accounts = buyers.select(natural_key("customer_id").alias("customer_key"),
                             "customer_unique_id")
    bought = lines.where((F.col("order_status") == F.lit(status))
                         & _in_period(F.col("purchase_time")))
    totals = (bought.join(accounts, "customer_key").groupBy("customer_unique_id")
              .agg(F.max("purchase_time").alias("last_purchase"),
                   F.count_distinct("order_id").alias("orders"),
                   F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias("revenue")))
    return fifth_scores(totals, {
        "recency_score": F.timestamp_diff("SECOND", ntz_literal(PERIOD_START),
                                          F.col("last_purchase")),
        "frequency_score": F.col("orders"),
        "monetary_score": F.round(F.col("revenue") * 100)})


def extend_address_history(history: DataFrame | None, clean_customers: DataFrame) -> DataFrame:
    """The address history with a further batch of customer rows; None starts one.

    A version begins at a customer's first row and at each row whose address
    differs from the row before it, so going back to an old address is a new
    version.  A batch that repeats the current address only adds to its
    ``source_rows``: several batches give the history that one would have given.
    Rows without ``customer_id`` are left out.  ``_ord`` travels with every row
    and may be any value that sorts; a number takes the least memory.
    """
    rows = clean_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *ADDRESS_COLUMNS, F.lit(None).cast("int").alias("known_version"),
        ORDER_COLUMN, F.lit(1).cast("long").alias("source_rows"))
    if history is not None:
        place = F.lit(None).cast(clean_customers.schema[ORDER_COLUMN].dataType)
        rows = rows.unionByName(history.select(
            "customer_id", *ADDRESS_COLUMNS, F.col("version").alias("known_version"),
            place.alias(ORDER_COLUMN), "source_rows"))
    in_order = Window.partitionBy("customer_id").orderBy(
        F.col("known_version").asc_nulls_last(), ORDER_COLUMN)
    address = F.struct(*ADDRESS_COLUMNS)
    # One sort serves every window, and the last row of each version is kept: a task needs no
    # room for groups beside its sorted rows.
    ends = (rows.withColumns({
        "moved": (~address.eqNullSafe(F.lag(address).over(in_order))).cast("int"),
        "ends": ~address.eqNullSafe(F.lead(address).over(in_order)),
        "is_current": F.lead("source_rows").over(in_order).isNull(),
    }).withColumns({
        "version": F.sum("moved").over(in_order).cast("int"),
        "rows_so_far": F.sum("source_rows").over(in_order),
    }).where("ends"))
    earlier = F.lag("rows_so_far", 1, 0).over(in_order)
    return ends.withColumns({
        "source_rows": F.col("rows_so_far") - earlier,
        "customer_region": region_of_state(F.col("customer_state")),
    }).select(*HISTORY_COLUMNS)


def products_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their lift.

    An order contains a product once.  Products in fewer orders than that can't be
    part of a pair and leave before pairs are made, which is most of a long
    catalogue; pairs are only made within an order.
    """
    held = items.select("order_id", "product_id").dropna().distinct()
    total = held.agg(F.count_distinct("order_id")).scalar()
    often = (held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    known = held.join(often, "product_id")
    first = known.select("order_id", F.col("product_id").alias("product_a"),
                         F.col("orders").alias("orders_a"))
    second = known.select("order_id", F.col("product_id").alias("product_b"),
                          F.col("orders").alias("orders_b"))
    pairs = (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b", "orders_a", "orders_b")
             .agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    lift = (F.col("orders_together").cast("double") * total
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        lift.alias("lift"))


def category_demand_forecast(lines: DataFrame, dim_product: DataFrame, from_week: _dt.date,
                             weeks: int = 4, history_weeks: int = 8) -> DataFrame:
    """Items expected per category and week: the weekly mean of the weeks before ``from_week``.

    Only purchases before ``from_week`` (a Monday) count.  A category that sold
    earlier but not in the last ``history_weeks`` is expected to sell nothing.
    """
    if from_week.weekday() != 0:
        raise ValueError(f"from_week must be a Monday, not {from_week:%A}")
    start = _dt.datetime.combine(from_week, _dt.time())
    bought = F.col("purchase_time")
    recent = bought >= ntz_literal(start - _dt.timedelta(weeks=history_weeks))
    sold = (lines.where((bought >= ntz_literal(PERIOD_START)) & (bought < ntz_literal(start)))
            .groupBy("product_key").agg(F.count_if(recent).alias("items")))
    ahead = F.array(*[F.lit(from_week + _dt.timedelta(weeks=i)) for i in range(weeks)])
    return (sold.join(dim_product.select("product_key", "product_category_name"), "product_key")
            .groupBy("product_category_name")
            .agg((F.sum("items") / F.lit(history_weeks)).alias("expected_items"))
            .select("product_category_name", F.explode(ahead).alias("week_start"),
                    "expected_items"))


# Reference SQL (DuckDB) over the raw extracts.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items
              WHERE order_id <> '' AND product_id <> ''),
     counts AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held)
         / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM held a
JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id
JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ca.orders, cb.orders
HAVING count(*) >= 2
"""
