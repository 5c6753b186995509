"""Monthly revenue kept current while order lines and orders stream in.

Order lines and order exports arrive as two streams; customers and products
are read as they stand.  Each micro-batch of either stream is published once
to its ``BatchLog`` and then only the months it can change are recomputed:

* new order rows add lines only in their own purchase month;
* new order lines add lines in the month of every order row with their id.

Those months are recomputed from everything received so far (a late row
revises its month however late it arrives) and replace the same months of the
previous report version; the result is always ``monthly_revenue`` over the
rows received.  Each refresh writes a new version of the report table.

A run may stop after a batch is published and before its months are refreshed.
Spark then hands the batch over again, and although its rows are known by then,
its months are refreshed; doing so twice changes nothing.
"""

from __future__ import annotations

import threading
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import parse_timestamp
from orderhouse.plans import clean as clean_plan
from orderhouse.plans import reports, star
from orderhouse.sources.raw import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, normalize_missing
from orderhouse.sources.store import TableStore
from orderhouse.streaming.batches import BatchLog
from orderhouse.streaming.ingest import read_arrivals

REPORT_TABLE = "streaming_monthly_revenue"


def _month_of(ts_text: F.Column) -> F.Column:
    ts = parse_timestamp(ts_text)
    return F.struct(F.year(ts).alias("year"), F.month(ts).alias("month"))


class StreamingMonthlyRevenue:
    """Maintains the monthly revenue report from two streams."""

    def __init__(self, spark: SparkSession, store: TableStore, customers: DataFrame,
                 status: str = reports.DEFAULT_STATUS):
        self.spark = spark
        self.store = store
        self.status = status
        self.customers = clean_plan.clean_customers(customers.drop("_ord"))
        self.items = BatchLog(store, "stream_order_items", ORDER_ITEMS_SCHEMA)
        self.orders = BatchLog(store, "stream_shop_orders", ORDERS_SCHEMA)
        # The two streams run their batches on separate threads; a batch is
        # published and its months refreshed as one step, so every refresh
        # sees all batches published before it.
        self._lock = threading.Lock()

    # --------------------------------------------------------------- batches

    def on_items(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self._items_batch(batch, batch_id)

    def on_orders(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self._orders_batch(batch, batch_id)

    def _items_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.items.append(batch, batch_id)
        ids = normalize_missing(batch.select("order_id")).distinct()
        orders = normalize_missing(self.orders.read().select("order_id", "order_purchase_timestamp"))
        touched = orders.join(ids, orders["order_id"].eqNullSafe(ids["order_id"]), "left_semi")
        self.refresh(touched.select(_month_of(F.col("order_purchase_timestamp")).alias("m")))

    def _orders_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.append(batch, batch_id)
        rows = normalize_missing(batch.select("order_purchase_timestamp"))
        self.refresh(rows.select(_month_of(F.col("order_purchase_timestamp")).alias("m")))

    # --------------------------------------------------------------- refresh

    def refresh(self, months: DataFrame) -> None:
        """Recompute the given months from all rows received and replace them."""
        wanted = [(r["m"]["year"], r["m"]["month"]) for r in
                  months.where(F.col("m.year").isNotNull()).distinct().collect()]
        if not wanted:
            return
        keys = [F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in wanted]
        # Dates are text that begins with the month, and exports arrive roughly in order of
        # purchase: Parquet's statistics rule out most of the history before it is read.
        text = F.col("order_purchase_timestamp")
        begins = reduce(or_, [text.startswith(f"{y:04d}-{m:02d}-") for y, m in wanted])
        orders = clean_plan.clean_orders(normalize_missing(self.orders.read().where(begins)))
        in_months = F.struct(F.col("order_year").alias("year"),
                             F.col("order_month").alias("month")).isin(*keys)
        orders = orders.where(in_months)
        items = clean_plan.clean_order_items(normalize_missing(self.items.read()))
        lines = star.natural_fact_lines(items, orders, self.customers, None)
        fresh = reports.monthly_revenue_of_lines(lines, self.status)
        previous = self.current()
        if previous is not None:
            kept = previous.where(~F.struct("year", "month").isin(*keys))
            fresh = kept.unionByName(fresh)
        self.store.write(REPORT_TABLE, fresh.orderBy("year", "month").coalesce(1))

    def current(self) -> DataFrame | None:
        """The report as of the last refresh, or None before any."""
        if not self.store.exists(REPORT_TABLE):
            return None
        return self.store.read(REPORT_TABLE).orderBy("year", "month")

    # ---------------------------------------------------------------- queries

    def start(self, items_landing: str, orders_landing: str, checkpoint_root: str,
              available_now: bool = True, max_files_per_trigger: int | None = None):
        """Start both streams; returns the two streaming queries."""
        started = []
        for table, landing, handler in (("order_items", items_landing, self.on_items),
                                        ("shop_orders", orders_landing, self.on_orders)):
            stream = read_arrivals(self.spark, landing, table, max_files_per_trigger)
            writer = (stream.writeStream.foreachBatch(handler)
                      .option("checkpointLocation", f"{checkpoint_root}/{table}")
                      .queryName(f"monthly_revenue_{table}"))
            writer = writer.trigger(availableNow=True) if available_now \
                else writer.trigger(processingTime="1 minute")
            started.append(writer.start())
        return started

