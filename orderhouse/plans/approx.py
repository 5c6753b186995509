"""Cheap estimates over the sales fact, each with a stated error bound.

* Distinct customers per region and state: HyperLogLog++
  (``approx_count_distinct``) with a 1% relative standard deviation, so the
  distinct shuffle of (group, customer) pairs is replaced by fixed-size
  sketches merged map-side.
* Delivery-day quantiles per region: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 1000, a rank error of at most n/1000;
  every returned value is one of the group's values.
* Products taking at least a share of the lines: per-product counts with
  map-side combining, kept when they reach the share.  The counts are exact,
  which is within any error bound; a product's counter is one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.plans.reports import DEFAULT_STATUS

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1000


def approx_unique_customers_by_region(located: DataFrame) -> DataFrame:
    """Over lines with their location's region and state (``reports.located_lines``)."""
    return (located.groupBy("customer_region", "customer_state")
            .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double")
                 .alias("unique_customers_estimate"),
                 F.count(F.lit(1)).alias("total_items")))


def approx_delivery_quantiles(located: DataFrame) -> DataFrame:
    """Over lines with their location's region (``reports.located_lines``)."""
    joined = located.where(F.col("delivery_time_days") > 0)
    quantiles = F.percentile_approx("delivery_time_days", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = joined.groupBy("customer_region").agg(
        F.count(F.lit(1)).alias("total_deliveries"), quantiles.alias("_q"))
    return grouped.select("customer_region", "total_deliveries",
                          F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"))


def approx_top_products(fact: DataFrame, dim_product: DataFrame, status: str = DEFAULT_STATUS,
                        share: float = 0.01) -> DataFrame:
    lines = fact.where((F.col("order_status") == status) & F.col("product_key").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") >= total * F.lit(share))
    return heavy.join(dim_product.select("product_key", "product_id"), "product_key").select(
        "product_id", F.col("_rows").cast("double").alias("estimated_rows"))
