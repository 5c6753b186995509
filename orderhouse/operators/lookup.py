"""Equi-join helpers for the star build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` with null equal to null (``<=>``), keeping the left key columns.

    The right side's key columns are renamed before the join so that the two
    plans never share attribute names, then dropped.  No join strategy is
    forced: adaptive execution broadcasts the right side when its measured
    size allows and splits skewed partitions of a sort-merge join otherwise.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def lookup_key(fact: DataFrame, dimension: DataFrame, natural: list[str], key: str,
               fact_columns: list[str] | None = None) -> DataFrame:
    """Add ``key`` from ``dimension`` by its natural key; a failed lookup leaves null.

    ``dimension`` must hold one row per natural key, so the lookup never
    multiplies fact rows.  ``fact_columns`` renames the fact's matching
    columns when they differ from the dimension's.
    """
    names = fact_columns or natural
    dim = dimension.select(*[F.col(n).alias(f) for n, f in zip(natural, names)], F.col(key))
    return null_safe_join(fact, dim, names, "left")
