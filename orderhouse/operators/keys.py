"""Dense surrogate keys and positions, numbered without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.  The
operators here number rows 1..N in a global order with bounded per-task work:

``dense_key`` with a ``bucket``
    When the order has a coarse, monotone bucket whose size is bounded (a
    range of stored positions, a calendar day of distinct seconds), rows are
    numbered inside their bucket by a window partitioned by bucket, and each
    bucket's offset is the running total of the bucket sizes, a table with
    one row per bucket.  Everything is deterministic, so nothing needs to be
    materialised and the numbering is one plan with the rest of the job.

``dense_key`` without a bucket
    Range-partition on the order, sort within partitions and cut lineage with
    a reliable checkpoint (range bounds are sampled, so the partitioning must
    be frozen before it is counted).  Each row's position inside its partition
    comes from ``monotonically_increasing_id``; the row counts of the
    partitions form a table with one row per partition, whose running totals
    are broadcast back as offsets.  Its size is the partition count, which the
    caller controls, so the broadcast is bounded.

``file_positions``
    For an unfiltered Parquet scan the stored row index is already dense
    within each file, so a position is the file's offset plus that index; the
    offsets come from one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.session import checkpoint_dir
from orderhouse.sources.raw import ORDER_COLUMN

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _as_sort(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dense_key(df: DataFrame, order_by: list, key_name: str,
              bucket: Column | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N in ``order_by`` order.

    ``order_by`` must be a total order (no ties) for the numbering to be
    reproducible; sort expressions such as ``F.col(c).asc_nulls_last()`` are
    accepted.  ``bucket``, when given, must not decrease along the order and
    should hold a bounded number of rows.  The key becomes the first column.
    """
    if bucket is not None:
        return _bucketed_key(df, order_by, key_name, bucket)
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [_as_sort(c) for c in order_by]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True))
    tagged = (frozen.withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                    .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(key_name)
    return keyed.select(key, *[F.col(c) for c in df.columns])


def _bucketed_key(df: DataFrame, order_by: list, key_name: str, bucket: Column) -> DataFrame:
    order = [_as_sort(c) for c in order_by]
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = tagged.withColumn("_rn", within).join(offsets, "_bucket")
    key = (F.col("_offset") + F.col("_rn")).cast("bigint").alias(key_name)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def position_bucket(order_col: str = ORDER_COLUMN, bits: int = 20) -> Column:
    """Bucket of file order: the file and a range of ``2**bits`` stored positions."""
    return F.struct(F.col(f"{order_col}.file").alias("file"),
                    F.shiftright(F.col(f"{order_col}.pos"), bits).alias("block"))


def numbered_order(df: DataFrame, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Replace the file order of ``df`` by one whole number that sorts the same way.

    The number holds the place of the file among the files by name and, in its
    lower 40 bits, the stored position.  Rows that pass several shuffles then
    carry 8 bytes instead of a path.  A number is left as it is.
    """
    if not isinstance(df.schema[order_col].dataType, T.StructType):
        return df
    files = df.select(F.col(f"{order_col}.file").alias("_file")).distinct()
    places = files.select("_file", F.row_number().over(Window.orderBy("_file")).alias("_place"))
    joined = df.join(F.broadcast(places), F.col(f"{order_col}.file") == F.col("_file"))
    number = F.shiftleft(F.col("_place").cast("bigint"), 40) + F.col(f"{order_col}.pos")
    return joined.select(*[number.alias(c) if c == order_col else F.col(c) for c in df.columns])


def file_positions(df: DataFrame, name: str = "position",
                   order_col: str = ORDER_COLUMN) -> DataFrame:
    """Add ``name``: 1-based position of each row over all files in file order.

    ``df`` must hold every row of its files (no filter before this step), so
    that the stored row index of each file runs 0..n-1.
    """
    per_file = df.groupBy(F.col(f"{order_col}.file").alias("_file")).agg(
        F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = df.join(F.broadcast(offsets), F.col(f"{order_col}.file") == F.col("_file"))
    position = (F.col("_offset") + F.col(f"{order_col}.pos") + F.lit(1)).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
