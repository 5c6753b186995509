"""Bucketing and lookup expressions of the retail model."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight bands in grams: upper bounds are inclusive; a missing weight is Heavy.
WEIGHT_BANDS = [(500, "Light"), (5000, "Medium")]
WEIGHT_TOP_BAND = "Heavy"

# Price bands: upper bounds are inclusive; a missing price is Luxury.
PRICE_BANDS = [(50, "Budget"), (200, "Mid-Range"), (500, "Premium")]
PRICE_TOP_BAND = "Luxury"

# Brazilian states (two-letter codes) by region.
REGION_STATES = {
    "Southeast": ["SP", "RJ", "MG", "ES"],
    "South": ["PR", "SC", "RS"],
    "Northeast": ["BA", "PE", "CE", "MA", "PB", "RN", "AL", "SE", "PI"],
    "North": ["AM", "PA", "RO", "AC", "AP", "RR", "TO"],
    "Central-West": ["GO", "MT", "MS", "DF"],
}
OTHER_REGION = "Other"


def band(value: Column, bands: list[tuple[float, str]], top: str) -> Column:
    """Label of the first band whose inclusive upper bound holds ``value``.

    Comparisons with a null value are not true, so a null falls through to
    ``top`` exactly like a value above every bound.
    """
    expr = None
    for bound, label in bands:
        cond = value <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def weight_category(weight: Column) -> Column:
    return band(weight, WEIGHT_BANDS, WEIGHT_TOP_BAND)


def price_category(price: Column) -> Column:
    return band(price, PRICE_BANDS, PRICE_TOP_BAND)


def region_of_state(state: Column) -> Column:
    """Region of a two-letter state; anything else, null included, is Other."""
    pairs = [(s, region) for region, states in REGION_STATES.items() for s in states]
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])
    return F.coalesce(F.try_element_at(lookup, state), F.lit(OTHER_REGION))
