"""Profiles of the extracts and layers: shapes, previews, statistics, frequencies.

Everything here is an aggregate with map-side combining or a top-n in file
order (``TakeOrderedAndProject``), so the work per task stays bounded; only
the small results reach the driver, and only where a job must print them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.functions import exact_sum
from orderhouse.sources.raw import ORDER_COLUMN


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count, column count and column names in stored order."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != ORDER_COLUMN]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(cols)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).alias("column_names")))
    return _union(parts)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in file order (a distributed top-n, not a sort)."""
    return df.orderBy(ORDER_COLUMN).limit(n)


def _as_text(col: Column, data_type: T.DataType) -> Column:
    """A stored value as text: doubles keep a digit after the point, never an exponent."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        plain = col.cast("string")
        positional = F.regexp_replace(col.try_cast("decimal(38,18)").cast("string"),
                                      r"(\.\d*?[0-9])0+$", "$1")
        return F.when(F.isnan(col), F.lit("NaN")).when(
            plain.contains("E") & positional.isNotNull(), positional).otherwise(plain)
    return col.cast("string")


def preview_rows(tables: dict[str, DataFrame], n: int = 2) -> DataFrame:
    """First ``n`` rows of each table in file order, values as text."""
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if f.name != ORDER_COLUMN]
        values = F.array(*[_as_text(F.col(f.name), f.dataType) for f in fields])
        top = first_rows(df, n).select(F.col(ORDER_COLUMN), values.alias("row_values"))
        position = F.row_number().over(Window.orderBy(ORDER_COLUMN)).cast("int")
        parts.append(top.select(F.lit(name).alias("table_name"), position.alias("position"),
                                "row_values"))
    return _union(parts)


def clean_layer_stats(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Total and mean line value; count and mean of delivery days.

    The line total is an exact decimal sum, and the mean divides it by the
    count, so neither depends on the order rows are added in.  Day counts are
    whole numbers, whose double sum is exact anyway.
    """
    orders = clean_orders.agg(F.struct(
        F.count("delivery_time_days").alias("delivery_days_count"),
        F.avg("delivery_time_days").alias("mean_delivery_days"))).scalar()
    return clean_items.agg(
        F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias("total_item_value"),
        (exact_sum(F.col("total_amount")) / F.count("total_amount")).alias("mean_item_value")).select(
        "total_item_value", "mean_item_value", orders.alias("_orders")).select(
        "total_item_value", "mean_item_value", "_orders.*")


def category_frequencies(clean: dict[str, DataFrame]) -> DataFrame:
    """Rows per value of the four banded attributes of the clean layer; nulls excluded."""
    attributes = [("weight_category", "products"), ("order_status", "shop_orders"),
                  ("price_category", "order_items"), ("customer_region", "customers")]
    parts = []
    for attribute, table in attributes:
        counts = (clean[table].where(F.col(attribute).isNotNull())
                  .groupBy(attribute).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counts.select(F.lit(attribute).alias("attribute"),
                                   F.col(attribute).alias("value"), "rows"))
    return _union(parts)


def dimension_profile(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Purchase time range, years present and number of distinct states."""
    states = clean_customers.agg(F.count_distinct("customer_state")).scalar()
    return clean_orders.agg(
        F.min("order_purchase_timestamp").alias("earliest_purchase"),
        F.max("order_purchase_timestamp").alias("latest_purchase"),
        F.sort_array(F.collect_set("order_year")).alias("years")).select(
        "*", states.alias("distinct_states"))
