"""Similarity groups, repeated passages and nearest vectors against brute force."""

import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import ngram_join
from orderhouse.llm.components import connected_components
from orderhouse.llm.ngram_join import drop_near_duplicates, mark_near_duplicates, signatures
from orderhouse.llm.repeats import COVER, CYCLE, repeated_passages
from orderhouse.llm.search import quantised, top_k
from orderhouse.llm.shingles import shingle_set


def near_copies(seed: int) -> list[tuple]:
    """Made-up texts with copies that differ in a few words."""
    rng, rows = random.Random(seed), []
    for _ in range(25):
        base = [f"w{rng.randint(0, 4000)}" for _ in range(rng.choice([3, 6, 7, 40, 120, 300]))]
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"X{rng.randint(0, 9)}"
            rows.append((len(rows), " ".join(words), "en", "a"))
    return rows


def shingles(text: str | None, n: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(sets: list[set], percent: int) -> list[int]:
    root = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root


def test_groups_match_brute_force(table):
    rows = near_copies(1)
    expected = smallest_reachable([shingles(r[1], 4) for r in rows], 85)
    found = mark_near_duplicates(table(rows), words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert all(r.n_shingles == len(shingles(rows[r.doc_id][1], 4)) for r in found)
    left = drop_near_duplicates(table(rows), words=4, percent=85)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected))


def test_similar_sets_share_a_signature_however_many_are_frequent():
    rng = np.random.default_rng(2)
    for size in (6, 7, 30, 63, 64, 70, 500):
        for share in (0, 0.5, 1):
            for _ in range(30):
                a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
                b = np.sort(rng.permutation(a)[:-(-85 * size // 100)])
                often = np.sort(rng.permutation(a)[:int(share * size)])
                one = np.ones(len(often), np.int64)
                assert np.intersect1d(signatures(a, often, one, 85)[0],
                                      signatures(b, often, one, 85)[0]).size


def test_tasks_stay_small_however_large_a_cluster(spark, monkeypatch):
    def count_rows(compare):
        return lambda rows: pd.DataFrame({"leader": [len(rows)], "a": [0], "b": [0]})

    monkeypatch.setattr(ngram_join, "_each_group", count_rows)
    texts = [f"text{i}" for i in range(6000)]
    nodes = [ngram_join.set_number(shingle_set(t, 5)) for t in texts]
    docs = spark.createDataFrame(list(zip(texts, nodes)), "text string, node long")
    clusters = docs.select(F.lit(min(nodes)).alias("leader"), "node")
    hashes = docs.select("node", F.xxhash64("text").alias("text_hash"))

    def held(meetings):
        found = ngram_join._compared(meetings, docs, hashes, "text", 5, 1, None).collect()
        return [r.leader for r in found]

    first = held(ngram_join._with_leader(clusters))
    assert sum(first) == 6000 + 23  # only the leader is in all 24 chunks
    nobody = spark.createDataFrame([], "node long, root long")
    apart = held(ngram_join._with_strays(ngram_join._members(clusters, nobody)))
    assert sum(apart) == 5999 * 25 + 24  # every set meets all 25 chunks, the leader all strays
    assert max(first + apart) < 8 * ngram_join.TASK_ROWS
    one_group = docs.select("node", F.lit(min(nodes)).alias("root"))
    assert ngram_join._members(clusters, one_group).isEmpty()


@pytest.mark.parametrize("limits", [{"CHUNK": 2}, {"FREQUENT": 2, "PART_SETS": 4}])
def test_groups_match_brute_force_whatever_the_chunks_and_parts(table, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rng, rows = random.Random(5), near_copies(3)
    base = [f"v{i}" for i in range(60)]
    for _ in range(60):  # made-up copies that drift apart, so links form chains
        base[rng.randrange(60)] = f"Y{rng.randint(0, 999)}"
        rows.append((len(rows), " ".join(base), "en", "a"))
    expected = smallest_reachable([shingles(r[1], 4) for r in rows], 80)
    found = mark_near_duplicates(table(rows), words=4, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))


def test_a_signature_in_parts_still_brings_its_sets_together(spark):
    signed = [(7, node % 3, node, 0) for node in range(10, 40)] + [(8, -1, 50, 0), (8, -1, 51, 0)]
    found = ngram_join._clusters(
        spark.createDataFrame(signed, "sign long, part int, node long, band int")).collect()
    assert {r.node for r in found if r.leader == 10} == set(range(11, 40))
    assert {r.node for r in found if r.leader == 50} == {51}


def test_odd_rows_in_similarity(table, odd_rows):
    found = mark_near_duplicates(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == {1: 1, 2: 2, 3: 3, 4: 4,
                                                                    5: 5, 6: 6}
    left = drop_near_duplicates(table(odd_rows))
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 2, 3, 4, 5, 6]
    assert mark_near_duplicates(table([])).count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (400, 400)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(101), 0), 200: 200,
                                               300: 200, 250: 200}


def left_over(texts: list[str], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    out = []
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append((int(gone.sum()), sha256(kept).hexdigest()))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


def test_repeats_match_brute_force(table, odd_rows):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdé ", k=400))
    texts = [r[1] for r in odd_rows] + ["x" * 500, passage[:114], passage[100:213] + "!"]
    for _ in range(40):
        a, b = sorted(rng.sample(range(400), 2))
        texts.append("".join(rng.choices("abc", k=rng.randint(0, 90))) + passage[a:b] + "z")
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    found = {r.doc_id: (r.n_removed, r.kept_sha256)
             for r in repeated_passages(table(rows), length=114).collect()}
    assert found == dict(enumerate(left_over(texts, 114)))
    assert repeated_passages(table([])).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    data = [(i, [float(x) for x in rng.normal(0, 0.1, 8).round(1)]) for i in range(300)]
    data += [(300, None), (301, [0.1, None]), (302, [float("nan")] * 8), (303, [0.5] * 3)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = top_k(vectors.withColumn("weights", quantised(F.col("embedding"))),
                  F.col("vec_id") % 20 == 0, k=5).collect()
    wide = {i: np.floor(64 * np.float32(v + [0.0] * (8 - len(v))).astype(float)).astype(int)
            for i, v in data if i not in (300, 301, 302)}
    expected = []
    for query in range(0, 300, 20):
        scores = sorted((-int(wide[query] @ v), i) for i, v in wide.items() if i != query)
        expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_top_k_whatever_is_read_of_it(spark):
    data = [(i, [i % 7, i % 5]) for i in range(60)] + [(7, [1, 1])]
    vectors = spark.createDataFrame(data, "vec_id long, weights array<long>")
    found = top_k(vectors, F.col("vec_id") % 20 == 0, k=4)
    rows = found.collect()
    assert found.count() == len(rows) == 12
    assert sorted(r.score for r in found.select("score").collect()) == sorted(r.score for r in rows)
    assert found.join(vectors, "vec_id").count() == 12 + sum(r.vec_id == 7 for r in rows)
    assert top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
