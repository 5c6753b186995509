"""Token counts and packing against the tokenizers library itself."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderhouse.llm.packing import STRETCH, best_fit, pack_documents
from orderhouse.llm.tokens import count_tokens, encoder, slices, tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    model = Tokenizer.from_file(PATH)
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def test_same_ids_whatever_the_spacing(reference):
    with open(PATH, "rb") as file:
        own = encoder("bpe", file.read())
    rng = random.Random(3)
    letters = ["a", "B", " ", " ", "\n", "\t", "'s", "1", "!", "<|endoftext|>", "é", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 14)))
        ids = np.array(reference(text), "<u4").tobytes()
        assert own.ids(text) == ids
        assert b"".join(map(own.ids, slices(text, 3))) == ids


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_very_long_white_space(table, reference, gap):
    rows = [(1, f"one two{gap * 3_000_000}three four", "en", "a"), (2, gap * 1_500_000, "en", "a")]
    counts = {r.doc_id: r.n_tokens for r in count_tokens(table(rows), PATH).collect()}
    assert counts == {key: len(reference(text)) for key, text, *_ in rows}
    packed = pack_documents(table(rows), PATH).groupBy("doc_id").sum("length").collect()
    assert {key: n - 1 for key, n in packed} == counts


def test_counts(table, odd_rows, reference):
    rows = count_tokens(table(odd_rows), PATH).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert row.n_tokens == len(reference(row.text))
        assert row.n_bytes == len((row.text or "").encode())
        assert row.over_limit == (row.n_tokens > 1024)


def test_sentence_pieces(table, odd_rows):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in count_tokens(table(odd_rows), path).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_best_fit_matches_trying_every_bin():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    bins, offsets, fills = best_fit(lengths, 100)
    tried: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, fill in enumerate(tried) if fill + length <= 100]
        if fits:
            tried[max(fits, key=tried.__getitem__)] += length
        else:
            tried.append(length)
    assert sorted(fills) == sorted(tried)
    spans = sorted(zip(bins, offsets, lengths))
    for (a, start, size), (b, following, _) in zip(spans, spans[1:]):
        assert following == (start + size if a == b else 0)


def test_packing_round_trip(table, odd_rows, reference):
    rows = odd_rows + [(100 + i, f"document {i} " * (i % 40), "en", "a") for i in range(900)]
    pieces = pack_documents(table(rows).repartition(7), PATH).toPandas()
    assert pieces["length"].sum() == sum(len(reference(r[1])) + 1 for r in rows)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 1024
        assert (own["length"].cumsum() - own["length"]).tolist() == own["offset"].tolist()
    texts = {r[0]: r[1] for r in rows if r[0] and r[0] != 4}
    for key, own in pieces[pieces["doc_id"].isin(texts)].groupby("doc_id"):
        ids = np.array([*reference(texts[int(key)]), 2], "<u4")
        for piece in own.itertuples():
            part = ids[piece.start:piece.start + piece.length]
            assert crc32(part.tobytes()) == piece.ids_crc32
    assert pieces["sequence_id"].nunique() <= 1.03 * pieces["length"].sum() / 1024 + 1
    assert pack_documents(table([]), PATH).count() == 0


def test_packed_sequences_follow_the_mix(spark):
    """Sources that the mix interleaves stay interleaved when sequences are read by number."""
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(1, 1500), "ab"[i % 4 == 0]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").localCheckpoint()
    pieces = corpus_pipeline.packed(spark, mixed, "").toPandas()
    assert pieces["length"].sum() == sum(len(r[1]) // 5 + 2 for r in rows)
    bins = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (bins["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert bins["length"].sum().max() <= 1024
    assert bins.ngroups <= 1.01 * pieces["length"].sum() / 1024 + 8

    order = {r.doc_id: i for i, r in enumerate(
        mixed.orderBy("mix_slot", "mix_order").select("doc_id").collect())}
    pieces = pieces.sort_values(["sequence_id", "offset"])
    mixed_order = pieces.assign(place=pieces["doc_id"].map(order)).sort_values("place")
    moved = (mixed_order["length"].cumsum() - pieces["length"].cumsum()).abs().max()
    assert moved <= 2.1 * STRETCH * 1024


@pytest.mark.parametrize("order", [(), ("doc_id",)])
def test_sequences_hold_the_ids_of_their_documents(table, odd_rows, reference, order):
    pieces = pack_documents(table(odd_rows), PATH, order=order, with_ids=True).collect()
    assert all(len(p.ids) == 4 * p.length and crc32(p.ids) == p.ids_crc32 for p in pieces)
    for key, text in ((1, odd_rows[0][1]), (2, None), (6, odd_rows[8][1])):
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        found = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert found == [*reference(text), 2]
