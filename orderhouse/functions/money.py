"""Exact arithmetic on two-decimal amounts.

Amounts arrive as doubles with two decimals.  Adding or averaging them as
doubles leaves binary noise (0.1 + 0.2 is not 0.3) and makes a half-cent
average round the wrong way, so they are summed as decimals and averages are
rounded with exact integer arithmetic, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"


def as_amount(col: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """A two-decimal double as an exact decimal."""
    return col.cast(amount_type)


def exact_add(a: Column, b: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """``a + b`` computed on decimals, as a double; null when either is null."""
    return (as_amount(a, amount_type) + as_amount(b, amount_type)).cast("double")


def exact_sum(col: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """Exact sum of the non-null values, as a double; null when there is none."""
    return F.sum(as_amount(col, amount_type)).cast("double")


def rounded_mean(col: Column, places: int = 2, amount_type: str = AMOUNT_TYPE) -> Column:
    """Mean of the non-null values, rounded half away from zero to ``places``.

    With ``s`` the exact sum scaled by ``10**places`` and ``n`` the count, the
    rounded mean is ``sign(s) * floor((2|s| + n) / 2n) / 10**places``.  The floor
    is taken as ``(x - x % d) / d``, which stays exact on decimals whatever the
    size of the sum.  Null when there is no value.
    """
    total = F.sum(as_amount(col, amount_type))
    n = F.count(col)
    twice = F.abs(total) * F.lit(2 * 10 ** places) + n
    denominator = n * F.lit(2)
    magnitude = (twice - twice % denominator) / denominator
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed / F.lit(10 ** places)).cast("double"))
