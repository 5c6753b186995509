"""Prices over time: what a product cost before each order.

Looking up the latest earlier price is an as-of join.  Purchase times are to the
second, so prices are first reduced to one for each product and second, whatever
the number of lines.  Inside an hour the earlier seconds are searched, before it
the last price of each earlier hour.  Both are short lists, also for a product that
is in a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.plans.daily import in_period
from orderhouse.session import saved


def price_before_order(clean_order_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Every different order line with the price its product had before (``price_before``).

    ``clean_orders`` holds each order once.  Lines need a product and a purchase time in
    the data period.  The price before is that of the product's latest purchase at an
    earlier second, the highest if there were several; null if there was none.  Missing
    and impossible prices are passed over, but their lines stay, so the price before can
    stand in for them.
    """
    ts = F.col("order_purchase_timestamp")
    lines = (clean_order_items.where(F.col("product_id").isNotNull())
             .select("order_id", "order_item_id", "product_id", "price").distinct()
             .join(clean_orders.where(in_period(ts)).select("order_id", ts.alias("purchase_time")),
                   "order_id"))
    lines = saved(lines)  # read three times below
    # NaN counts as greater than any number.
    valid = F.when((F.col("price") > 0) & ~F.isnan("price"), F.col("price"))
    moments = (lines.groupBy("product_id", "purchase_time").agg(F.max(valid).alias("known"))
               .withColumn("hour", F.date_trunc("hour", "purchase_time").cast("timestamp_ntz")))

    def latest(price: str, order: str, *keys: str) -> F.Column:
        return F.last(price, ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    closing = F.max(F.when(F.col("known").isNotNull(), F.struct("purchase_time", "known")))
    hours = (moments.groupBy("product_id", "hour").agg(closing["known"].alias("closing"))
             .select("product_id", "hour", latest("closing", "hour", "product_id").alias("carried")))
    before = (moments.withColumn("inside", latest("known", "purchase_time", "product_id", "hour"))
              .join(hours, ["product_id", "hour"])
              .select("product_id", "purchase_time",
                      F.coalesce("inside", "carried").alias("price_before")))
    return lines.join(before, ["product_id", "purchase_time"]).select(
        "order_id", "order_item_id", "product_id", "purchase_time", "price", "price_before")
