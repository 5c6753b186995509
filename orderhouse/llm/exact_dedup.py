"""Exact deduplication that shuffles only rows whose text may be repeated.

Pass one inserts every text's hash into a Bloom filter that tells positions hit once from
positions hit again.  Pass two tests each row: a text with a position hit only once is
unique and passes straight through; the rest, the true copies and a few per thousand of
the others, shuffle and are grouped by SHA-256.

Of equal texts the row with the largest ``order`` value stays, and exactly one row of each
text does, also where that value is repeated or null (null comes last).  A null text counts
as empty.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.bloom import block_count, bloom_filter, split
from orderhouse.llm.frames import keep


def _body(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _sha(text: str) -> Column:
    return F.sha2(_body(text).cast("binary"), 256)


def mark_exact_duplicates(docs: DataFrame, text: str = "text",
                          order: str = "doc_id") -> DataFrame:
    """Every row without its text, with ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are read once: their hashes and the other columns are written to the checkpoint
    folder, and all passes run over those.  Columns of the four names are replaced.
    """
    own = ("keep_id", "group_size", "kept", "text_sha256")
    given = [c for c in docs.columns if c != text and c not in own]
    rows = keep(docs.select(*given, F.xxhash64(_body(text)).alias("_hash"),
                            _sha(text).alias("text_sha256"), F.col(order).alias("_id"),
                            F.monotonically_increasing_id().alias("_place")))
    blocks = block_count(rows.count())
    copies, alone = split(rows, "_hash", bloom_filter(rows, "_hash", blocks, times=2), blocks)
    groups = keep(copies.groupBy(F.col("text_sha256").alias("_sha")).agg(
        F.max(F.struct("_id", "_place")).alias("_last"), F.count("*").alias("_size")))
    resolved = copies.join(groups, F.col("text_sha256") == F.col("_sha")).select(
        *given, F.col("_last._id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_place") == F.col("_last._place")).alias("kept"), "text_sha256")
    return resolved.unionByName(alone.select(
        *given, F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text",
                          order: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with the columns they came with.

    Copies meet in an aggregate that keeps one row per text, already within each task.
    """
    given = [f"in_{i}" for i in range(len(docs.columns))]
    body, key = given[docs.columns.index(text)], given[docs.columns.index(order)]
    rows = docs.toDF(*given).withColumn("_hash", F.xxhash64(_body(body)))
    blocks = block_count(rows.count())
    copies, alone = split(rows, "_hash", bloom_filter(rows, "_hash", blocks, times=2), blocks)
    stay = (copies.groupBy(_sha(body).alias("_sha"))
            .agg(F.max_by(F.struct(*given), F.struct(key)).alias("row")).select("row.*"))
    return alone.select(*given).unionByName(stay).toDF(*docs.columns)
