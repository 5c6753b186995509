"""Generic operators on small made-up rows, and two jobs that must agree."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.operators import keep_first, keep_last, null_safe_join
from orderhouse.operators.keys import numbered_order
from orderhouse.operators.scan import prefix_max_before


def test_keep_first_and_last_treat_null_as_one_key(spark):
    rows = [("a", 1, "x"), (None, 2, "y"), ("a", 3, "z"), (None, 4, "w"), ("b", 5, "v")]
    df = spark.createDataFrame(rows, "k string, _ord int, v string")
    first = sorted((r["k"] or "", r["v"]) for r in keep_first(df, ["k"]).collect())
    last = sorted((r["k"] or "", r["v"]) for r in keep_last(df, ["k"]).collect())
    assert first == [("", "y"), ("a", "x"), ("b", "v")]
    assert last == [("", "w"), ("a", "z"), ("b", "v")]


def test_null_safe_join_matches_nulls_and_multiplies(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, l int")
    right = spark.createDataFrame([("a", 10), (None, 20), (None, 21)], "k string, r int")
    rows = sorted((r["l"], r["r"] if r["r"] is not None else -1)
                  for r in null_safe_join(left, right, ["k"]).collect())
    assert rows == [(1, 10), (2, 20), (2, 21), (3, -1)]


def test_prefix_max_matches_a_running_maximum(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randint(0, 1000)]) for _ in range(2000)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "pos long, v long")
    got = {r["pos"]: r["m"] for r in prefix_max_before(df, "pos", "v", "m", chunk_rows=64).collect()}
    best, expected = None, {}
    for i, v in enumerate(values, start=1):
        expected[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_numbered_order_sorts_like_the_file_order(spark):
    places = [("b", 1 << 33), ("a", 7), ("c", 0), ("b", 2), ("a", 1 << 20)]
    df = spark.createDataFrame([((f, p), f + str(p)) for f, p in places],
                               "_ord struct<file: string, pos: long>, v string")
    numbered = numbered_order(df)
    assert dict(numbered.dtypes)["_ord"] == "bigint"
    assert [r["v"] for r in numbered.orderBy("_ord").collect()] == [
        f + str(p) for f, p in sorted(places)]


def test_unmatched_keys_equal_nulls_of_the_numbered_fact(spark, sf001):
    fact = jobs.fact_sales(spark, sf001)
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in
                       ("customer_key", "product_key", "date_key", "location_key")]).first()
    audit = {r["key_name"]: r["unmatched"] for r in jobs.check_unmatched_keys(spark, sf001).collect()}
    assert audit == nulls.asDict()
