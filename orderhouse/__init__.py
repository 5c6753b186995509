"""orderhouse: a Spark-native batch warehouse for marketplace order data.

The library stages raw order extracts, measures them against declarative
quality rules, cleans and enriches them, loads a star schema with dense
surrogate keys and reports revenue and delivery performance.  Every step is a
DataFrame operator built from Spark's own expressions, so the same code runs on
a laptop or on a cluster.

Subpackages:

* ``sources``   - typed readers for the raw extracts (Parquet and CSV) and the
                  table store that writes the staging, clean and warehouse layers.
* ``functions`` - column expressions: title case, strict timestamp parsing,
                  floored day counts, bucketing, region lookup, exact money.
* ``operators`` - generic DataFrame operators: keep-first deduplication, dense
                  surrogate keys, null-safe lookups, rule runner, prefix scans.
* ``plans``     - the retail jobs built from those operators: clean layer,
                  star schema, reports, quality report, refresh runs.
* ``streaming`` - Structured Streaming ingest and continuously maintained
                  reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
