"""The retail model built from one folder of raw extracts.

``RetailModel`` wires the layers together lazily and builds each piece at most
once, and only when a job asks for it: a report on purchase months never
plans the product catalogue.  Raw extracts, the clean layer, the four
dimensions (numbered, so they materialise through checkpoints) and the fact
lines are all available; reports and audits use ``report_dims`` and
``report_lines``, which carry natural keys and need no numbering.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderhouse.plans import clean as clean_plan
from orderhouse.plans import star
from orderhouse.sources.raw import RAW_TABLES, read_raw


class _LazyTables(dict):
    """A dict that builds each table on first access."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, key):
        value = self._build(key)
        self[key] = value
        return value

    def items(self):
        return [(k, self[k]) for k in RAW_TABLES]

    def values(self):
        return [self[k] for k in RAW_TABLES]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self):
        return len(RAW_TABLES)


class RetailModel:
    """Raw, clean and star layers over the extracts in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        # With file order (``_ord``), for jobs that need "first" or positions.
        self.raw = _LazyTables(lambda t: read_raw(spark, source_dir, t))
        self.stored = _LazyTables(lambda t: read_raw(spark, source_dir, t, normalize=False))
        self.clean = _LazyTables(lambda t: clean_plan.CLEANERS[t](self.raw[t]))
        # Without it: the scan then skips the stored row index altogether.
        self.plain = _LazyTables(lambda t: read_raw(spark, source_dir, t, with_order=False))
        self.clean_plain = _LazyTables(lambda t: clean_plan.CLEANERS[t](self.plain[t]))

    def clean_table(self, table: str) -> DataFrame:
        """One clean table, without file order."""
        return self.clean_plain[table]

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return star.build_dimensions(self.clean)

    @cached_property
    def lines(self) -> DataFrame:
        """Fact lines with all four keys, before ``sales_key`` numbering."""
        return star.fact_lines(self.clean["order_items"], self.clean["shop_orders"],
                               self.clean["customers"], self.dims)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_sales(self.lines)

    @cached_property
    def report_dims(self) -> dict[str, DataFrame]:
        """Dimensions keyed by natural keys: same joins and groups, nothing numbered."""
        return star.natural_dimensions(self.clean, self.clean_plain)

    def report_lines(self, with_product: bool = True) -> DataFrame:
        """Fact lines keyed like ``report_dims``, for reports and audits.

        ``with_product=False`` leaves ``product_key`` out for jobs that never
        group by product; the lookup cannot change the number of lines.
        """
        key = "with_product" if with_product else "without_product"
        cache = self.__dict__.setdefault("_report_lines", {})
        if key not in cache:
            dim_product = self.report_dims["dim_product"] if with_product else None
            cache[key] = star.natural_fact_lines(
                self.clean_plain["order_items"], self.clean_plain["shop_orders"],
                self.clean_plain["customers"], dim_product)
        return cache[key]
