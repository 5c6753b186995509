"""Keep-first and keep-last deduplication in a stated row order.

``dropDuplicates`` keeps an arbitrary row.  Here the surviving row is the one
with the smallest (or largest) order value, chosen by a ``min``/``max`` over a
struct that leads with the order column.  That is an ordinary hash aggregate:
each map task collapses its rows to one per key before the shuffle, so a key
holding a third of the table costs one row per task, never one huge group.
Null keys form one group, as ``groupBy`` treats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.raw import ORDER_COLUMN


def _pick(df: DataFrame, keys: list[str], order_col: str, agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])


def keep_first(df: DataFrame, keys: list[str], order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per key: the first in ``order_col`` order."""
    return _pick(df, keys, order_col, F.min)


def keep_last(df: DataFrame, keys: list[str], order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per key: the last in ``order_col`` order."""
    return _pick(df, keys, order_col, F.max)
