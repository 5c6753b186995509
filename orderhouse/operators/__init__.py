"""Generic DataFrame operators, independent of the retail model."""

from orderhouse.operators.dedup import keep_first, keep_last
from orderhouse.operators.keys import dense_key, file_positions
from orderhouse.operators.lookup import lookup_key, null_safe_join

__all__ = [
    "dense_key",
    "file_positions",
    "keep_first",
    "keep_last",
    "lookup_key",
    "null_safe_join",
]
