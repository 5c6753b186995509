"""Audits of the warehouse build: unmatched keys, constraints, row counts, fan-out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import null_safe_join

FACT_KEYS = ["customer_key", "product_key", "date_key", "location_key"]

# Surrogate key of each warehouse table.
PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
    "dim_location": "location_key",
    "fact_sales": "sales_key",
}

# Fact column -> dimension it refers to.
FOREIGN_KEYS = {
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "date_key": "dim_date",
    "location_key": "dim_location",
}

# Text length limits of the star schema, in characters.
MAX_LENGTHS = {
    "dim_customer": {"customer_id": 255, "customer_city": 255, "customer_state": 10,
                     "customer_region": 50},
    "dim_product": {"product_id": 255, "product_category_name": 255, "weight_category": 50},
    "dim_date": {"month_name": 20},
    "dim_location": {"customer_city": 255, "customer_state": 10, "customer_region": 50},
    "fact_sales": {"order_id": 255, "order_status": 50},
}


class ConstraintViolation(RuntimeError):
    """The warehouse rows break a key or length constraint; nothing was written."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def unmatched_keys(fact: DataFrame) -> DataFrame:
    """Fact rows whose lookup found nothing, per key, in key order."""
    counts = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in FACT_KEYS])
    rows = [F.struct(F.lit(i).alias("_i"), F.lit(k).alias("key_name"),
                     F.col(k).cast("bigint").alias("unmatched"))
            for i, k in enumerate(FACT_KEYS)]
    return (counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .orderBy("_i").drop("_i"))


def constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and length checks of the warehouse rows, one row per check.

    primary_key: rows whose surrogate key is null or repeats an earlier value;
    foreign_key: non-null fact keys missing from their dimension (an anti
    join); max_length: values longer than the column's limit.  Each table's
    key and length checks share one aggregate, so a table is scanned once.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        limits = MAX_LENGTHS.get(table, {})
        checks = [(key, "primary_key",
                   F.count(F.lit(1)) - F.count_distinct(F.col(key)))]
        checks += [(c, "max_length", F.count_if(F.length(F.col(c)) > n)) for c, n in limits.items()]
        counts = tables[table].agg(*[expr.cast("bigint").alias(f"_c{i}")
                                     for i, (_, _, expr) in enumerate(checks)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(check).alias("check_name"), F.col(f"_c{i}").alias("violations"))
                for i, (column, check, _) in enumerate(checks)]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    fact = tables["fact_sales"]
    for column, dim in FOREIGN_KEYS.items():
        key = PRIMARY_KEYS[dim]
        refs = fact.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        missing = refs.join(tables[dim].select(F.col(key).alias("_k")), "_k", "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("fact_sales").alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("check_name"), "violations"))
    return _union(parts)


def require_constraints(checks: DataFrame) -> list:
    """Raise ``ConstraintViolation`` when any check counts a violation."""
    rows = checks.collect()
    failed = [r for r in rows if r["violations"] > 0]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}="
                           f"{r['violations']}" for r in failed)
        raise ConstraintViolation(f"warehouse load refused: {detail}")
    return rows


def row_reconciliation(clean: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Rows before and after each deduplication and join of the warehouse build.

    Dimension sizes are distinct counts (null being one value), which is what
    the numbered dimensions hold, so nothing needs numbering here.
    """
    customers, products = clean["customers"], clean["products"]
    orders, items = clean["shop_orders"], clean["order_items"]

    def count_rows(df):
        return F.count(F.lit(1))

    def step(name, before_df, after):
        return before_df.agg(count_rows(before_df).alias("rows_before")).select(
            F.lit(name).alias("step"), "rows_before", after.alias("rows_after"))

    def scalar_count(df):
        return df.agg(F.count(F.lit(1))).scalar()

    joined_orders = null_safe_join(items.select("order_id"), orders.select("order_id"),
                                   ["order_id"])
    steps = [
        step("dedup_customers", customers,
             customers.agg(F.count_distinct(F.struct("customer_id"))).scalar()),
        step("dedup_products", products,
             products.agg(F.count_distinct(F.struct("product_id"))).scalar()),
        step("distinct_purchase_times", orders,
             orders.agg(F.count_distinct("order_purchase_timestamp")).scalar()),
        step("distinct_locations", customers,
             customers.agg(F.count_distinct(F.struct("customer_city", "customer_state"))).scalar()),
        step("join_orders", items, scalar_count(joined_orders)),
        joined_orders.agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit("join_customers").alias("step"), "rows_before",
            scalar_count(lines).alias("rows_after")),
    ]
    return _union(steps).select("step", F.col("rows_before").cast("bigint"),
                                F.col("rows_after").cast("bigint"))


def fact_fanout(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines the fact multiplies: (order_id, order_item_id) with more fact rows than rows."""
    keys = ["order_id", "order_item_id"]
    item_rows = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("item_rows"))
    fact_rows = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = null_safe_join(item_rows, fact_rows, keys, "inner")
    return joined.where(F.col("fact_rows") > F.col("item_rows")).select(
        "order_id", "order_item_id", "item_rows", "fact_rows")
