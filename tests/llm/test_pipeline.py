"""The whole corpus pipeline on a small folder."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from orderhouse.llm.tokens import tokenizer_file


def test_from_documents_to_sequences(spark, tmp_path):
    """Made-up texts in two invented languages, with exact and near copies and letterless ones."""
    rng = np.random.default_rng(6)
    words = {"aa": ["bade", "cabe", "dace", "ebbe", "abad"], "zz": ["wyxz", "zuvy", "vyxu", "uzzy"]}
    rows = [(i, " ".join(rng.choice(words[lang], 60)), lang, f"s{i % 3}") for i in range(80)
            for lang in [["aa", "zz"][i % 2]]]
    rows += [(100, rows[4][1], "aa", "s0"), (101, rows[5][1] + " uzzy", "zz", "s1"),
             (102, "12 34 !!", "aa", "s0"), (103, None, "zz", None), (104, "", None, "s2")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert kept == {*range(80), 100} - {4}
    model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {key: text for key, text, *_ in rows}
    for piece in pieces:
        ids = [*model.encode(texts[piece.doc_id], add_special_tokens=False).ids, 2]
        assert np.frombuffer(piece.ids, "<u4").tolist() == ids[piece.start:piece.start + piece.length]
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    for one, following in zip(by_place, by_place[1:]):
        same = one.sequence_id == following.sequence_id
        assert following.offset == (one.offset + one.length if same else 0)
