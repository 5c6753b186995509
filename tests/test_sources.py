"""Readers and the table store."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from orderhouse.sources.csv import read_csv_by_header
from orderhouse.sources.raw import read_raw
from orderhouse.sources.store import TableStore

SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

# Made-up rows: columns in another order than the schema, a quoted comma,
# doubled quotes, padding spaces and every missing-value token.
CSV_TEXT = (
    'price,extra,qty,city\n'
    '1.5,x,3,"sao paulo"\n'
    '0.1,y,,"santa barbara d\'oeste, sp"\n'
    'NaN,z,7,"say ""hi"""\n'
    'NA,w,N/A,""\n'
    'null,v,None,"  spaced  "\n'
    ',u,1,\n'
)

EXPECTED = [
    ("sao paulo", 3, 1.5),
    ("santa barbara d'oeste, sp", None, 0.1),
    ('say "hi"', 7, None),
    (None, None, None),
    ("  spaced  ", None, None),
    (None, 1, None),
]


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_csv_reads_by_header_name_with_tokens(spark):
    df = read_csv_by_header(spark, _write(CSV_TEXT), SCHEMA)
    rows = [tuple(r[:3]) for r in df.orderBy("_ord").collect()]
    assert rows == EXPECTED
    assert [r["_ord"]["pos"] for r in df.orderBy("_ord").collect()] == list(range(6))


def test_csv_file_order_survives_many_splits(spark):
    body = "".join(f'{i}.25,e,{i},"c{i}"\n' for i in range(5000))
    path = _write("price,extra,qty,city\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_by_header(spark, path, SCHEMA)
        assert df.rdd.getNumPartitions() > 1
        got = [(r["qty"], r["_ord"]["pos"]) for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [(i, i) for i in range(5000)]


def test_parquet_order_is_stored_position(spark, sf0001):
    df = read_raw(spark, sf0001, "products")
    positions = sorted(r["_ord"]["pos"] for r in df.select("_ord").collect())
    assert positions == list(range(df.count()))


def test_store_replaces_without_deleting(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write("t", spark.range(3))
    first = store.current("t")["location"]
    store.for_new_run().write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3
    assert store.history("t").count() == 2


def test_store_unrecorded_write_is_invisible(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(2))
    store.for_new_run().write_unrecorded("t", spark.range(9))
    assert store.read("t").count() == 2


def test_create_star_schema_publishes_typed_empty_tables(spark):
    from orderhouse.plans import refresh, star
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    columns = refresh.create_star_schema(spark, store).collect()
    assert len(columns) == sum(len(s.fields) for s in star.WAREHOUSE_SCHEMAS.values())
    for name, schema in star.WAREHOUSE_SCHEMAS.items():
        table = store.read(name)
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema.fields] == \
               [(f.name, f.dataType) for f in schema.fields]


def test_batch_log_publishes_once_and_compacts(spark):
    from orderhouse.streaming.batches import BatchLog
    schema = T.StructType([T.StructField("v", T.LongType())])
    log = BatchLog(TableStore(spark, tempfile.mkdtemp(prefix="batches-")), "s", schema)
    assert log.append(spark.range(0, 3).withColumnRenamed("id", "v"), 0)
    assert not log.append(spark.range(0, 3).withColumnRenamed("id", "v"), 0)
    assert log.append(spark.range(3, 5).withColumnRenamed("id", "v"), 1)
    assert log.compact() == 5
    assert len(log.locations()) == 1
    assert not log.append(spark.range(0, 3).withColumnRenamed("id", "v"), 1)
    assert log.append(spark.range(5, 6).withColumnRenamed("id", "v"), 2)
    assert sorted(r["v"] for r in log.read().collect()) == list(range(6))
    assert len(log.locations()) == 2


def test_store_accepts_concurrent_publishers(spark):
    from concurrent.futures import ThreadPoolExecutor
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda i: store.write(f"t{i}", spark.range(i + 1)), range(8)))
    assert [store.read(f"t{i}").count() for i in range(8)] == list(range(1, 9))
    assert store.manifest().count() == 8
