"""Operators carry columns that have the names of their own working columns."""

import pytest

from orderhouse.llm.minhash_join import mark_minhash_duplicates
from orderhouse.llm.mixing import mix_sources
from orderhouse.llm.ngram_join import drop_near_duplicates, mark_near_duplicates
from orderhouse.llm.packing import pack_documents
from orderhouse.llm.exact_dedup import drop_exact_duplicates
from orderhouse.llm.repeats import repeated_passages
from orderhouse.llm.tokens import count_tokens, tokenizer_file

NAMES = ["span", "root", "text_hash", "bin", "whole", "bytes", "grain", "node", "origin", "shift",
         "least", "run", "id", "in_0"]
PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("operator", [
    mix_sources, mark_near_duplicates, drop_near_duplicates, mark_minhash_duplicates,
    drop_exact_duplicates, repeated_passages, lambda d: pack_documents(d, PATH),
    lambda d: pack_documents(d, PATH, order=["doc_id", "bin"]), lambda d: count_tokens(d, PATH)])
def test_columns_keep_their_values(spark, operator):
    rows = [(i, f"text number {i} " + "with some words " * 20, "ab"[i % 2], *[f"{n}{i}" for n in NAMES])
            for i in range(12)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES)
    found = operator(spark.createDataFrame(rows, schema)).collect()
    assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in NAMES)
