"""Places of customers: misspelled cities, and sales with places coarse enough to share."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.plans.daily import in_period
from orderhouse.plans.star import natural_key
from orderhouse.session import saved

EXPORT_COLUMNS = ["purchase_month", "customer_city", "customer_state", "customer_region",
                  "product_category_name", "price", "freight_value", "order_status",
                  "delivery_time_days"]


@F.arrow_udf(T.StringType())
def letters_only(names: pa.Array) -> pa.Array:
    """Lower-case letters and digits of each name, without accents, spaces and signs.

    Spark has no Unicode decomposition; this runs once per distinct name.
    """
    def core(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name.lower())
                       if unicodedata.category(c)[0] in "LN")
    return pa.array([core(name) for name in names.to_pylist()], pa.string())


def _shortened(word: Column, times: int) -> Column:
    """The word and all that is left of it after deleting up to ``times`` characters."""
    found = F.array(word)
    for _ in range(times):
        shorter = F.flatten(F.transform(found, lambda w: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(w)), lambda i: i < F.length(w)),
            lambda i: F.concat(F.substring(w, F.lit(1), i),
                               F.substring(w, i + 2, F.length(w))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def city_spelling_corrections(clean_customers: DataFrame, max_edits: int = 1,
                              ratio: float = 10.0) -> DataFrame:
    """Rare spellings of cities, each with a far more common one that it is probably meant to be.

    Two names within ``max_edits`` edits become equal after deleting that many characters
    from both, so names meet by what is left after deletions and only those that meet are
    compared.  A name with hundreds of customers costs as much as a rare one.
    """
    spellings = saved(
        clean_customers.select("customer_id", "customer_state", "customer_city").dropna()
        .groupBy("customer_state", "customer_city")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .withColumn("core", letters_only("customer_city")).where(F.col("core") != ""))
    parts = spellings.withColumn("part", F.explode(_shortened(F.col("core"), max_edits)))
    common = parts.select("customer_state", "part", F.col("core").alias("suggested_core"),
                          F.col("customer_city").alias("suggested_city"),
                          F.col("customers").alias("suggested_customers"))
    close = F.levenshtein("core", "suggested_core") <= max_edits
    found = parts.join(common, ["customer_state", "part"]).where(
        (F.col("customer_city") != F.col("suggested_city"))
        & (F.col("suggested_customers") >= F.col("customers") * ratio) & close)
    best = F.min(F.struct((-F.col("suggested_customers")).alias("rank"), "suggested_city",
                          "suggested_customers")).alias("best")
    return found.groupBy("customer_state", "customer_city", "customers").agg(best).select(
        "customer_state", "customer_city", "customers", "best.suggested_city",
        "best.suggested_customers")


def anonymous_sales(lines: DataFrame, dims: dict[str, DataFrame], buyers: DataFrame,
                    k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Sales without ids whose month and place at least ``k`` buyers share, and how many
    rows were withheld for want of them.

    A row keeps its city if ``k`` buyers share city and month.  Of those that don't, a row
    keeps its state if ``k`` of their buyers share it, and then its region likewise.  Which
    places are kept is decided on the distinct buyers of each, not on the rows.
    """
    accounts = buyers.select(natural_key("customer_id").alias("customer_key"),
                             "customer_unique_id")
    places = dims["dim_location"].select("location_key", "customer_city", "customer_state",
                                         "customer_region")
    rows = (lines.where(in_period(F.col("purchase_time"))).join(accounts, "customer_key")
            .join(places, "location_key")
            .join(dims["dim_product"].select("product_key", "product_category_name"),
                  "product_key", "left")
            .withColumn("purchase_month", F.trunc(F.to_date("purchase_time"), "month")))
    rows = saved(rows.select(*EXPORT_COLUMNS, "location_key", "customer_unique_id"))

    left = saved(rows.select("purchase_month", "location_key", "customer_city", "customer_state",
                             "customer_region", "customer_unique_id").distinct())
    kept = None
    for level, shared in enumerate((["customer_city", "customer_state"], ["customer_state"],
                                    ["customer_region"])):
        group = ["purchase_month", *shared]
        enough = (left.dropna(subset=shared).groupBy(*group)
                  .agg(F.count_distinct("customer_unique_id").alias("sharing"))
                  .where(F.col("sharing") >= k).select(*group))
        some = (left.join(enough, group, "left_semi").select("purchase_month", "location_key")
                .distinct().withColumn("lost", F.lit(level)))
        kept = some if kept is None else kept.unionByName(some)
        left = left.join(enough, group, "left_anti")
    known = rows.join(kept, ["purchase_month", "location_key"], "left")
    lost = F.col("lost")
    export = known.where(lost.isNotNull()).withColumns({
        "customer_city": F.when(lost < 1, F.col("customer_city")),
        "customer_state": F.when(lost < 2, F.col("customer_state"))}).select(*EXPORT_COLUMNS)
    counts = known.agg(F.count("lost").alias("rows_exported"),
                       F.count_if(lost.isNull()).alias("rows_withheld"))
    return export, counts
