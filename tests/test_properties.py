"""Properties of the column functions and operators, on generated inputs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderhouse.functions import floored_days, parse_timestamp, title_case
from orderhouse.operators import dense_key, keep_first

PORTUGUESE = "abcdefghijklmnopqrstuvwxyzáàâãçéêíóôõúüABCDEFGHIJKLMNOPQRSTUVWXYZÁÇÉÕ '-_.0123456789"


def _title(s: str) -> str:
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=PORTUGUESE, max_size=30), min_size=1, max_size=40))
def test_title_case_capitalises_letter_runs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [_title(t) for t in texts]


_moments = st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2020, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_moments, _moments), min_size=1, max_size=40))
def test_floored_days_match_timedelta_days(spark, pairs):
    pairs = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in pairs]
    rows = [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(floored_days(parse_timestamp(F.col("a")),
                                                parse_timestamp(F.col("b")))).collect()]
    assert got == [float((b - a).days) for a, b in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=300, unique=True),
       st.integers(min_value=1, max_value=9))
def test_dense_keys_are_one_to_n_in_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    for bucket in (None, F.shiftright(F.col("v"), 7)):
        rows = dense_key(df, ["v"], "k", bucket=bucket).collect()
        assert sorted((r["k"], r["v"]) for r in rows) == list(enumerate(sorted(values), start=1))


def test_hot_key_is_split_and_combined(spark):
    # Made-up skewed input: one key holds a third of the rows.
    hot = spark.range(0, 300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        .alias("k"), F.col("id").alias("v"))
    dim = spark.range(0, 300_000).select(F.col("id").cast("string").alias("k"),
                                         F.lit(1).alias("x")).union(
        spark.createDataFrame([("hot", 2)], "k string, x int"))
    settings_ = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                 "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings_}
    for k, v in settings_.items():
        spark.conf.set(k, v)
    try:
        joined = hot.join(dim, "k", "left")
        assert len(joined.collect()) == 300_000
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "isSkew=true" in out.getvalue() or "skew=true" in out.getvalue()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    firsts = keep_first(hot.withColumn("_ord", F.col("v")), ["k"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        firsts.explain()
    assert "partial_min" in out.getvalue()
    assert firsts.where("k = 'hot'").first()["v"] == 0
