"""The nightly refresh: stage, check, clean, load the warehouse and report.

Each step reads what the step before it wrote, through the ``TableStore``:

1. ``stage_raw_tables`` copies the four extracts into ``stg_*`` tables with
   declared types, empty text and NaN stored as null.  Staged tables carry
   ``_ord`` (source file and stored row index) so that "first in file order"
   keeps its meaning downstream.  Each layer (staging, clean, warehouse,
   reports) is published in one manifest append, so readers never see half
   a layer.
2. ``run_quality_report`` evaluates the 24 rules on the staged tables and
   saves the readable report.  Failures never stop the run.
3. ``clean_layer_build`` writes ``clean_*`` from the staged tables.
4. ``warehouse_load`` numbers the four dimensions, writes them, builds the fact
   from the written dimensions, checks keys and lengths of all five tables and
   only then records the five tables together; a failed check publishes nothing.
5. The five reports are computed from the written warehouse and written too.

Every write goes to a fresh run folder and becomes current when recorded, so
a rerun replaces rather than appends and a stopped run leaves readers on the
last complete load.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.plans import audit, quality, star
from orderhouse.plans import reports as report_plan
from orderhouse.plans.clean import CLEAN_TABLE_NAMES, CLEANERS
from orderhouse.sources.raw import RAW_TABLES, read_raw, stored_columns
from orderhouse.sources.store import TableStore

STAGED_NAMES = {t: f"stg_{t}" for t in RAW_TABLES}
WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_date", "dim_location", "fact_sales"]


def _counts(spark: SparkSession, rows: list[tuple], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    return spark.createDataFrame(rows, schema)


def stage_raw_tables(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Copy the extracts into staging tables; returns table_name, rows_read, rows_written."""
    raws = {table: read_raw(spark, source_dir, table) for table in RAW_TABLES}
    written = store.write_many_unrecorded({STAGED_NAMES[t]: df for t, df in raws.items()})
    results = [(t, df.count(), written[STAGED_NAMES[t]][1]) for t, df in raws.items()]
    store.record(written)
    return _counts(spark, results, [("table_name", T.StringType()), ("rows_read", T.LongType()),
                                    ("rows_written", T.LongType())])


def read_staged(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(STAGED_NAMES[t]) for t in RAW_TABLES}


def run_quality_report(staged: dict[str, DataFrame], store: TableStore,
                       as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                       run_at: _dt.datetime | None = None,
                       include_weight: bool = True) -> tuple[DataFrame, str]:
    """The 24 rules over ``staged``, saved as a table and as a readable report.

    Returns the rule rows and the location of the readable report.
    """
    report = quality.quality_report(staged, as_of, include_weight)
    rows = report.collect()
    spark = report.sparkSession
    frame = spark.createDataFrame(rows, report.schema)
    store.write("data_quality_report", frame)
    text_path = save_report_text(spark, rows, store, run_at)
    return frame, text_path


def save_report_text(spark: SparkSession, rows: list, store: TableStore,
                     run_at: _dt.datetime | None = None) -> str:
    """Write the readable report as one small text file under ``quality_reports``."""
    run_at = run_at or _dt.datetime.now()
    text = quality.report_text(rows, run_at)
    path = f"{store.root}/quality_reports/quality_report_{run_at:%Y-%m-%d_%H-%M-%S}_{store.run_id}"
    lines = spark.createDataFrame([(line,) for line in text.split("\n")[:-1]], "value string")
    lines.coalesce(1).write.mode("errorifexists").text(path)
    return path


def clean_layer_build(sources: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Clean the four tables and write them; returns table_name, rows_in, rows_out."""
    spark = next(iter(sources.values())).sparkSession
    written = store.write_many_unrecorded(
        {CLEAN_TABLE_NAMES[t]: CLEANERS[t](sources[t]) for t in RAW_TABLES})
    results = [(CLEAN_TABLE_NAMES[t], sources[t].count(), written[CLEAN_TABLE_NAMES[t]][1])
               for t in RAW_TABLES]
    store.record(written)
    return _counts(spark, results, [("table_name", T.StringType()), ("rows_in", T.LongType()),
                                    ("rows_out", T.LongType())])


def read_clean(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(CLEAN_TABLE_NAMES[t]) for t in RAW_TABLES}


def warehouse_load(clean: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Full refresh of the star schema; returns table_name, rows.

    Dimensions are written first and the fact takes its keys from the written
    dimensions.  All five tables are checked (primary keys, foreign keys, text
    lengths) before any is recorded; on a violation the load raises
    ``ConstraintViolation`` and readers keep the previous load.  Unmatched
    fact keys are reported in the store as ``unmatched_keys``, never enforced.
    """
    spark = next(iter(clean.values())).sparkSession
    dims = star.build_dimensions(clean)
    written = store.write_many_unrecorded(
        {name: dims[name].to(star.WAREHOUSE_SCHEMAS[name]) for name in WAREHOUSE_TABLES[:-1]})
    loaded = {name: store.read_location(path) for name, (path, _) in written.items()}

    lines = star.fact_lines(clean["order_items"], clean["shop_orders"], clean["customers"], loaded)
    fact = star.fact_sales(lines).to(star.WAREHOUSE_SCHEMAS["fact_sales"])
    written["fact_sales"] = store.write_unrecorded("fact_sales", fact)
    loaded["fact_sales"] = store.read_location(written["fact_sales"][0])

    audit.require_constraints(audit.constraint_checks(loaded))
    store.record(written)
    store.write("unmatched_keys", audit.unmatched_keys(loaded["fact_sales"]))
    return _counts(spark, [(n, written[n][1]) for n in WAREHOUSE_TABLES],
                   [("table_name", T.StringType()), ("rows", T.LongType())])


def create_star_schema(spark: SparkSession, store: TableStore) -> DataFrame:
    """Publish the five warehouse tables empty, with their declared types.

    The fact is published first and the dimensions after it, the reverse of a
    load, as tables that refer to others are dropped before them.  Returns
    table_name, column_name and data_type of every column.
    """
    written = {}
    for name in reversed(WAREHOUSE_TABLES):
        empty = spark.createDataFrame([], star.WAREHOUSE_SCHEMAS[name])
        written[name] = store.write_unrecorded(name, empty)
    store.record(written)
    rows = [(name, f.name, f.dataType.simpleString())
            for name in WAREHOUSE_TABLES for f in star.WAREHOUSE_SCHEMAS[name].fields]
    return _counts(spark, rows, [("table_name", T.StringType()), ("column_name", T.StringType()),
                                 ("data_type", T.StringType())])


def read_warehouse(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in WAREHOUSE_TABLES}


def write_reports(warehouse: dict[str, DataFrame], store: TableStore,
                  status: str = report_plan.DEFAULT_STATUS) -> list[tuple[str, int]]:
    """Compute the five reports from the written warehouse and write each as a table."""
    frames = {name: build(warehouse["fact_sales"], warehouse[dim_name], status=status).coalesce(1)
              for name, (build, dim_name) in report_plan.REPORTS.items()}
    written = store.write_many_unrecorded(frames, parallelism=len(frames))
    store.record(written)
    return [(name, rows) for name, (_, rows) in written.items()]


def full_refresh(spark: SparkSession, source_dir: str, store: TableStore,
                 as_of: _dt.datetime = quality.DEFAULT_AS_OF,
                 status: str = report_plan.DEFAULT_STATUS) -> DataFrame:
    """Stage, check, clean, load and report, in order; returns table_name, rows."""
    results: list[tuple[str, int]] = []
    staged_counts = stage_raw_tables(spark, source_dir, store).collect()
    results += [(STAGED_NAMES[r["table_name"]], r["rows_written"]) for r in staged_counts]

    staged = read_staged(store)
    has_weight = "product_weight_g" in stored_columns(spark, source_dir, "products")
    # The quality report and the clean layer both read only the staged tables:
    # they run side by side, and a failed rule never holds the cleaning back.
    with ThreadPoolExecutor(max_workers=2) as pool:
        checked = pool.submit(run_quality_report, staged, store, as_of, None, has_weight)
        clean_counts = clean_layer_build(staged, store).collect()
        checked.result()
    results += [(r["table_name"], r["rows_out"]) for r in clean_counts]

    warehouse_counts = warehouse_load(read_clean(store), store).collect()
    results += [(r["table_name"], r["rows"]) for r in warehouse_counts]

    results += write_reports(read_warehouse(store), store, status)
    return _counts(spark, results, [("table_name", T.StringType()), ("rows", T.LongType())])


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and the sums of the four parts of every row's SHA-256, whatever the row order."""
    row = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
    digests = df.select(F.sha2(row, 256).alias("_digest"))
    parts = [F.conv(F.substring("_digest", 16 * i + 1, 16), 16, 10).cast("decimal(20,0)")
             for i in range(4)]
    return tuple(digests.agg(F.count(F.lit(1)), *[F.sum(part) for part in parts]).first())


def same_contents(a: DataFrame, b: DataFrame) -> bool:
    """Equal multisets of rows, null equal to null, told by 256-bit fingerprints.

    Different fingerprints prove a difference; equal ones leave a chance of about
    one in 2**256 that there is one.  Neither table is shuffled for it.
    """
    return _fingerprint(a) == _fingerprint(b)


def truncate_reload(spark: SparkSession, clean: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Load the warehouse twice and confirm the second load replaced the first.

    Returns table_name, rows_after_first, rows_after_second, same_rows; the
    fact is compared without ``sales_key``.
    """
    first_store, second_store = store.for_new_run(), store.for_new_run()
    warehouse_load(clean, first_store)
    first = read_warehouse(first_store)
    warehouse_load(clean, second_store)
    second = read_warehouse(second_store)
    results = []
    for name in WAREHOUSE_TABLES:
        a, b = first[name], second[name]
        if name == "fact_sales":
            a, b = a.drop("sales_key"), b.drop("sales_key")
        results.append((name, a.count(), b.count(), same_contents(a, b)))
    return _counts(spark, results, [("table_name", T.StringType()),
                                    ("rows_after_first", T.LongType()),
                                    ("rows_after_second", T.LongType()),
                                    ("same_rows", T.BooleanType())])

