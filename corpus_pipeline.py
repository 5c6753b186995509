"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the stage
before it kept.  ``run`` writes each stage's result as Parquet under the session's
warehouse folder and reads it again for the next one, so a stage that fails can be
repeated from its input.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import exact_dedup, language, mixing, ngram_join, packing, tokens
from orderhouse.llm.frames import share_code

SHORT_TEXT = 40


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those of which no language is likely.

    A document goes if its best language is less likely than all others together, unless it
    is too short to tell.
    """
    share_code(spark)
    model = language.train(docs)
    if not model.names:  # nothing to learn from, so nothing to reject by
        return docs
    given = [f"in_{i}" for i in range(len(docs.columns))]
    text = given[docs.columns.index("text")]
    found = docs.toDF(*given).withColumn("found", language.language(text, model))
    short = (F.length(text) < SHORT_TEXT) & (F.col("found.lang") != language.UNKNOWN)
    return found.filter((F.col("found.score") >= 0.5) | short).select(*given).toDF(*docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the largest doc_id of every text."""
    return exact_dedup.drop_exact_duplicates(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group joined by 80 % common five-word shingles."""
    share_code(spark)
    return ngram_join.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order all documents so that any stretch of them holds the target mix of sources."""
    return mixing.in_mix_order(mixing.mix_sources(docs), keep_place=True)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, numbered by their place in the mix."""
    share_code(spark)
    return packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"),
                                  order=mixing.PLACE, with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_each_group),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces with their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
