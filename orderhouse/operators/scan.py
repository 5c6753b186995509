"""Prefix scans over a global row order, without a single-task window.

A running maximum over the whole table in file order is a window with no
partition, which Spark evaluates in one task.  ``prefix_max_before`` splits the
order into chunks of at most ``chunk_rows`` consecutive positions and works in
two levels: the maximum of every chunk (one small row per chunk), the running
maximum of those chunk maxima, and a running maximum inside each chunk
(partitioned by chunk, so every task handles at most ``chunk_rows`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 20


def prefix_max_before(df: DataFrame, position: str, value: str, out: str,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over rows with a smaller ``position``.

    ``position`` must be unique; null when no earlier row has a value.
    """
    chunk = F.floor(F.col(position) / F.lit(chunk_rows)).cast("bigint")
    tagged = df.withColumn("_chunk", chunk)
    chunk_max = tagged.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry"))
    within = (Window.partitionBy("_chunk").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = tagged.withColumn("_within", F.max(value).over(within))
    joined = scanned.join(carried, "_chunk", "left")
    return joined.withColumn(out, F.greatest("_carry", "_within")).drop("_chunk", "_carry",
                                                                         "_within")
