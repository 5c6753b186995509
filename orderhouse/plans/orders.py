"""Order-level jobs: keyed upsert, late arrivals and quarantine.

All three read the order exports exactly as stored and use file order
(``_ord``: file path, stored row index) as the arrival order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import ntz_literal, parse_timestamp
from orderhouse.operators import file_positions, keep_last
from orderhouse.operators.scan import prefix_max_before
from orderhouse.plans.quality import ACCEPTED_STATUSES, DEFAULT_AS_OF, PERIOD_END, PERIOD_START
from orderhouse.sources.raw import ORDER_COLUMN, ORDERS_SCHEMA

ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]


def _missing(col: str) -> F.Column:
    return F.col(col).isNull() | (F.col(col) == F.lit(""))


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "order_id",
                 order_col: str = ORDER_COLUMN) -> DataFrame:
    """Merge ``batch`` into the keyed table ``current``: unseen keys are inserted,
    known keys take the row that comes last in ``order_col`` order.

    Rows with a missing key are not merged.  Both inputs carry ``order_col``,
    so merging the same rows again changes nothing and a replayed old export
    never overwrites a newer row.  Keep-last is a hash aggregate with map-side
    combining, so a key repeated in many rows costs one row per task.
    """
    rows = batch.where(~_missing(key))
    combined = rows if current is None else current.unionByName(rows)
    return keep_last(combined, [key], order_col)


def late_arrivals(stored_orders: DataFrame, lag_hours: float = 72.0) -> DataFrame:
    """Order rows bought more than ``lag_hours`` before the latest purchase already received.

    Only rows whose purchase time parses and lies in the data period take
    part; position counts every row from 1 in file order.
    """
    positioned = file_positions(stored_orders.select("order_id", "order_purchase_timestamp",
                                                     ORDER_COLUMN))
    ts = parse_timestamp(F.nullif(F.col("order_purchase_timestamp"), F.lit("")))
    in_period = (ts >= ntz_literal(PERIOD_START)) & \
                (ts < ntz_literal(PERIOD_END))
    taking_part = positioned.select("position", "order_id", ts.alias("purchase_time")).where(
        in_period)
    scanned = prefix_max_before(taking_part, "position", "purchase_time", "latest_before")
    behind_seconds = F.timestamp_diff("SECOND", F.col("purchase_time"), F.col("latest_before"))
    lag = (behind_seconds / F.lit(3600.0)).alias("lag_hours_behind")
    return (scanned.where(behind_seconds > F.lit(lag_hours * 3600))
            .select("position", "order_id", "purchase_time", "latest_before", lag))


# Quarantine rules, in the ascending order their names are reported in.
QUARANTINE_RULES = [
    "missing_customer_id",
    "missing_order_id",
    "purchase_after_2018",
    "purchase_before_2016",
    "purchase_in_future",
    "purchase_unparseable",
    "repeated_order_id",
    "status_not_allowed",
    "unknown_customer",
]


def quarantine_split(stored_orders: DataFrame, customers: DataFrame,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Split order rows into (accepted, quarantined-with-reasons).

    ``customers`` holds the known customer ids (empty text read as null).
    The first row of an order id in file order is kept; later rows are
    repeats.  Both lookups are joins against aggregates, so a hot customer or
    order id is combined map-side and never lands whole in one task.
    """
    orders = stored_orders.select(*ORDER_COLUMNS, ORDER_COLUMN)
    known = (customers.where(F.col("customer_id").isNotNull())
             .select(F.col("customer_id").alias("_known_id")).distinct()
             .withColumn("_known", F.lit(True)))
    firsts = (orders.where(~_missing("order_id")).groupBy(F.col("order_id").alias("_first_id"))
              .agg(F.min(ORDER_COLUMN).alias("_first_ord")))
    flagged = (orders.join(known, orders["customer_id"] == known["_known_id"], "left")
               .join(firsts, orders["order_id"] == firsts["_first_id"], "left"))

    ts = parse_timestamp(F.nullif(F.col("order_purchase_timestamp"), F.lit("")))
    status = F.nullif(F.col("order_status"), F.lit(""))
    conditions = {
        "missing_customer_id": _missing("customer_id"),
        "missing_order_id": _missing("order_id"),
        "purchase_after_2018": ts > ntz_literal(PERIOD_END),
        "purchase_before_2016": ts < ntz_literal(PERIOD_START),
        "purchase_in_future": ts > ntz_literal(as_of),
        "purchase_unparseable": ts.isNull(),
        "repeated_order_id": F.col(ORDER_COLUMN) > F.col("_first_ord"),
        "status_not_allowed": status.isNull() | ~status.isin(ACCEPTED_STATUSES),
        "unknown_customer": ~_missing("customer_id") & F.col("_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(conditions[name], F.lit(False)), F.lit(name))
        for name in QUARANTINE_RULES]))
    marked = flagged.select(*ORDER_COLUMNS, ORDER_COLUMN, reasons.alias("reasons"))
    accepted = marked.where(F.size("reasons") == 0).select(*ORDER_COLUMNS)
    quarantined = marked.where(F.size("reasons") > 0).select(*ORDER_COLUMNS, "reasons")
    return accepted, quarantined


def seller_shipping_delays(stored_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: order lines handed to the carrier, and those handed over after the deadline.

    Each line meets the latest export of its order (``merge_latest``), so an
    order exported as shipped and later as delivered counts once.  A line
    counts as handed over when its order's carrier date parses; it is late when
    that date is after the line's ``shipping_limit_date``.  Per-seller counts
    combine map-side, so a seller with a large share of lines costs one row
    per task.  Sorted by late handovers descending, then seller.
    """
    current = merge_latest(None, stored_orders.select(*ORDER_COLUMNS, ORDER_COLUMN))
    carrier = current.select(
        F.col("order_id").alias("_order_id"),
        parse_timestamp(F.nullif(F.col("order_delivered_carrier_date"), F.lit("")))
        .alias("carrier_date"))
    lines = items.join(carrier, items["order_id"] == carrier["_order_id"], "inner").where(
        F.col("carrier_date").isNotNull())
    limit = parse_timestamp(F.col("shipping_limit_date"))
    grouped = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines_handed_over"),
        F.count_if(F.col("carrier_date") > limit).alias("late_handovers"))
    share = F.round(F.col("late_handovers").cast("decimal(20,0)") / F.col("lines_handed_over"), 4)
    return (grouped.select("seller_id", "lines_handed_over", "late_handovers",
                           share.cast("double").alias("late_share"))
            .orderBy(F.col("late_handovers").desc(), F.col("seller_id").asc_nulls_last()))
