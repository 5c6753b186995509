"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and returns a DataFrame over the folder's whole
tables.  ``documents`` holds texts, ``labels`` their quality, ``pages`` urls and
``embeddings`` vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import (exact_dedup, language, minhash_join, mixing, ngram_join, packing,
                            quality, repeats, search, tokens, url_reputation)
from orderhouse.llm.frames import share_code

VOCABULARY = "byte_bpe_50k.json"
HOST_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
              ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
              ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """The key's fold; rows without a key are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; one fold of four is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.filter(_fold("doc_id", 4) != 2))
    return (docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"),
                        quality.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs.select("doc_id", "source", "text")).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host rules, then by its host's reputation.

    A page's outcome is whether its html holds readable text.
    """
    pages = _table(spark, folder, "pages")
    outcomes = pages.select(url_reputation.url_host(F.col("url")).alias("host"),
                            url_reputation.readable(F.col("html")).alias("good"))
    return url_reputation.judge_urls(pages.select("page_id", "url"), HOST_RULES,
                                     outcomes).drop("url")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, with the size of its group of copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_exact_duplicates(docs)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokens.tokenizer_file(VOCABULARY))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, tokens.tokenizer_file(VOCABULARY)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of three is held out of training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(_fold("doc_id", 3) != 1))
    return (docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"),
                        language.language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.ambiguous"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return search.top_k(vectors.withColumn("weights", search.quantised(F.col("embedding"))),
                        F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.repeated_passages(docs).drop("spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents joined by a Jaccard similarity of 0.85 on four-word shingles."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return ngram_join.mark_near_duplicates(docs, words=4, percent=85)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those joined by a similarity of 0.8 on four-word shingles."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return minhash_join.mark_minhash_duplicates(docs, words=4, percent=80)
