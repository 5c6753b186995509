"""Running counts of the order quality rules over a stream of order exports.

Nine of the ten order rules are sums over rows, so each micro-batch adds its
own counts.  The duplicate-key rule is rows minus distinct order ids over the
whole stream, so each batch also publishes its ids with their row counts
(combined within the batch); the distinct count is taken over all published
ids when the counts are read.  Batches are published exactly once through
``BatchLog``, so a restart or a replayed batch never counts anything twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.operators.rules import run_rules
from orderhouse.plans import quality
from orderhouse.sources.raw import normalize_missing
from orderhouse.sources.store import TableStore
from orderhouse.streaming.batches import BatchLog
from orderhouse.streaming.ingest import read_arrivals

COUNTS_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("violations", T.LongType()),
])

KEYS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def order_rules(as_of: _dt.datetime = quality.DEFAULT_AS_OF):
    """The additive order rules, in report order (duplicates are handled apart)."""
    nulls = [r for r in quality.null_rules() if r.table == "shop_orders"]
    return (nulls + quality.accepted_values_rules() + quality.parseable_date_rules()
            + quality.future_date_rules(as_of) + quality.date_range_rules())


class StreamingQualityCounts:
    """Maintains the order rule counts from a stream of order exports."""

    def __init__(self, spark: SparkSession, store: TableStore,
                 as_of: _dt.datetime = quality.DEFAULT_AS_OF):
        self.spark = spark
        self.rules = order_rules(as_of)
        self.counts = BatchLog(store, "stream_order_rule_counts", COUNTS_SCHEMA)
        self.keys = BatchLog(store, "stream_order_keys", KEYS_SCHEMA)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = normalize_missing(batch)
        counts = run_rules({"shop_orders": rows}, self.rules).drop("passed")
        self.counts.append(counts, batch_id)
        ids = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
        self.keys.append(ids, batch_id)

    def current(self) -> DataFrame:
        """One row per rule: table_name, rule, columns, violations, in rule order."""
        additive = (self.counts.read().groupBy("rule_order", "table_name", "rule", "columns")
                    .agg(F.sum("violations").alias("violations")))
        ids = self.keys.read()
        duplicates = ids.agg(
            (F.coalesce(F.sum("rows"), F.lit(0)) - F.count_distinct(F.struct("order_id")))
            .alias("violations")).select(
            F.lit(len(self.rules) + 1).alias("rule_order"), F.lit("shop_orders").alias("table_name"),
            F.lit("duplicate_key").alias("rule"), F.lit("order_id").alias("columns"),
            "violations")
        order = {r.name: i for i, r in enumerate(
            [r for r in quality.all_rules() if r.table == "shop_orders"])}
        ranked = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
        return (additive.unionByName(duplicates)
                .withColumn("_rank", ranked[F.col("rule")])
                .orderBy("_rank")
                .select("table_name", "rule", "columns",
                        F.col("violations").cast("bigint").alias("violations")))

    def start(self, landing: str, checkpoint_dir: str, available_now: bool = True,
              max_files_per_trigger: int | None = None):
        stream = read_arrivals(self.spark, landing, "shop_orders", max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.on_batch)
                  .option("checkpointLocation", checkpoint_dir)
                  .queryName("order_quality_counts"))
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="1 minute")
        return writer.start()
