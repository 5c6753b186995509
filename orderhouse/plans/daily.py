"""Figures for every day: active buyers, orders in progress and unusual sales.

How many things are open on each day is counted by a sweep: one event where a
thing opens, one where it closes, summed per day and then over the days so far.
An order or buyer thus costs a few rows, however many days it spans.  Only the
day-by-day running sums see a whole calendar, which is as long as the data period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import ntz_literal
from orderhouse.plans.quality import PERIOD_END, PERIOD_START

CLOSED = ["Canceled", "Unavailable"]
STAGES = ["awaiting_approval", "awaiting_handover", "in_transit"]


def in_period(ts: Column) -> Column:
    return ts.between(ntz_literal(PERIOD_START), ntz_literal(PERIOD_END))


def calendar(rows: DataFrame, *keys: str) -> DataFrame:
    """Every day from the first to the last one in ``rows``, for each value of the keys."""
    whole = F.sequence(F.min("day"), F.max("day"))
    if not keys:
        return rows.agg(whole.alias("days")).select(F.explode("days").alias("day"))
    return rows.select(*keys).distinct().select(
        *keys, F.explode(rows.agg(whole).scalar()).alias("day"))


def running(events: DataFrame, grid: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """For each row of ``grid`` (``keys`` and ``day``) the sum of the events up to its day."""
    totals = events.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy(*keys).orderBy("day")
    return (grid.join(totals, [*keys, "day"], "left")
            .select(*keys, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
                                    for c in counts]))


def active_buyers(clean_orders: DataFrame, buyers: DataFrame, status: str) -> DataFrame:
    """Per day, the buyers of the last 30 and 365 days and those who bought for the first time.

    A purchase keeps its buyer active until the window has passed or the next
    purchase takes over, so nobody is counted twice on a day.
    """
    ts = F.col("order_purchase_timestamp")
    bought = (clean_orders.where((F.col("order_status") == F.lit(status)) & in_period(ts))
              .select("customer_id", F.to_date(ts).alias("day")).distinct()
              .join(buyers, "customer_id").select("customer_unique_id", "day").distinct())
    own = Window.partitionBy("customer_unique_id").orderBy("day")
    bought = bought.select("day", F.lead("day").over(own).alias("next"),
                           F.lag("day").over(own).isNull().alias("first"))
    # ``least`` skips a missing next purchase.
    ends = {f"active_{n}": F.least("next", F.date_add("day", n)) for n in (30, 365)}
    opened = F.struct("day", *[F.lit(1).alias(c) for c in ends])
    closed = [F.struct(end.alias("day"), *[F.lit(-int(c == name)).alias(c) for c in ends])
              for name, end in ends.items()]
    events = bought.select(F.explode(F.array(opened, *closed)).alias("event")).select("event.*")
    new = bought.groupBy("day").agg(F.count_if("first").alias("new_buyers"))
    return running(events, calendar(bought), [], list(ends)).join(new, "day", "left").select(
        "day", *ends, F.coalesce("new_buyers", F.lit(0)).alias("new_buyers"))


def order_backlog(clean_orders: DataFrame, account_regions: DataFrame) -> DataFrame:
    """Per day and region, the orders that wait for approval, for handover and for delivery.

    ``clean_orders`` holds each order once.  An order counts on the days from its
    purchase to the one before its delivery, under the furthest step reached.  A
    step that is missing, or dated after a later one, is passed over.
    """
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    status = F.col("order_status")
    dropped = status.isin(CLOSED) | ((status == "Delivered") & delivered.isNull())
    never = F.lit("9999-12-31").cast("date")
    day_of = lambda c: F.coalesce(F.to_date(c), never)
    orders = clean_orders.where(in_period(purchase) & ~F.coalesce(dropped, F.lit(False))).select(
        "customer_id", F.to_date(purchase).alias("day"), day_of(delivered).alias("delivered"),
        day_of("order_approved_at").alias("approved"),
        day_of("order_delivered_carrier_date").alias("handed_over"))
    orders = orders.join(account_regions, "customer_id", "left").withColumn(
        "customer_region", F.coalesce("customer_region", F.lit("Other")))

    # Days on which each stage begins; it ends where a later one begins.
    begins = [F.col("day"), F.greatest("day", "approved"), F.greatest("day", "handed_over")]
    ends = [F.least(begins[1], begins[2], "delivered"), F.least(begins[2], "delivered"),
            F.col("delivered")]
    change = lambda at, stage, by: F.struct(
        at.alias("day"), *[F.lit(by * (s == stage)).alias(s) for s in STAGES])
    events = F.flatten(F.array(*[
        F.when(begin < end, F.array(change(begin, stage, 1), change(end, stage, -1)))
        .otherwise(F.array()) for stage, begin, end in zip(STAGES, begins, ends)]))
    changes = orders.select("customer_region", F.explode(events).alias("event")).select(
        "customer_region", "event.*")
    return running(changes, calendar(orders, "customer_region"), ["customer_region"], STAGES).select(
        "day", "customer_region", *STAGES)


def _median(values: Column) -> Column:
    """Mean of the middle two of a sorted array, or the middle one."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int"))
            + F.get(values, F.floor(size / 2).cast("int"))) / 2


def unusual_sales_days(lines: DataFrame, dim_product: DataFrame, threshold: float = 4.0,
                       weeks: int = 8) -> DataFrame:
    """Days on which a category's orders lie far from those of the weeks around.

    A day is compared with the same weekday of the ``weeks`` before and after:
    ``expected`` is their median, ``spread`` the median distance from it (1 at
    least), and ``score`` how many spreads the day is away.  Medians ignore the few
    odd days among the neighbours.
    """
    sold = (lines.where(in_period(F.col("purchase_time")) & F.col("order_id").isNotNull())
            .select("product_key", "order_id", F.to_date("purchase_time").alias("day")).distinct()
            .join(dim_product.select("product_key", "product_category_name"), "product_key")
            .groupBy("product_category_name", "day")
            .agg(F.count_distinct("order_id").alias("orders")))
    key = "product_category_name"
    days = calendar(sold, key).join(sold, [key, "day"], "left").fillna(0, ["orders"])
    same_day = Window.partitionBy(key, F.dayofweek("day")).orderBy("day")
    around = F.concat(F.collect_list("orders").over(same_day.rowsBetween(-weeks, -1)),
                      F.collect_list("orders").over(same_day.rowsBetween(1, weeks)))
    days = (days.withColumn("around", F.array_sort(around)).where(F.size("around") > 0)
            .withColumn("expected", _median(F.col("around"))))
    apart = F.array_sort(F.transform("around", lambda n: F.abs(n - F.col("expected"))))
    score = (F.col("orders") - F.col("expected")) / F.col("spread")
    return (days.withColumn("spread", F.greatest(_median(apart), F.lit(1.0)))
            .withColumn("score", score).where(F.abs("score") > threshold)
            .select(key, "day", "orders", "expected", "spread", "score"))
