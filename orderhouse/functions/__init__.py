"""Column expressions: all built-in Spark functions, evaluated in the JVM."""

from orderhouse.functions.buckets import (
    OTHER_REGION,
    REGION_STATES,
    band,
    price_category,
    region_of_state,
    weight_category,
)
from orderhouse.functions.dates import (
    TIMESTAMP_SHAPE,
    floored_days,
    month_name,
    ntz_literal,
    parse_timestamp,
)
from orderhouse.functions.money import as_amount, exact_add, exact_sum, rounded_mean
from orderhouse.functions.text import empty_as_null, title_case

__all__ = [
    "OTHER_REGION",
    "REGION_STATES",
    "TIMESTAMP_SHAPE",
    "as_amount",
    "band",
    "empty_as_null",
    "exact_add",
    "exact_sum",
    "floored_days",
    "month_name",
    "ntz_literal",
    "parse_timestamp",
    "price_category",
    "region_of_state",
    "rounded_mean",
    "title_case",
    "weight_category",
]
