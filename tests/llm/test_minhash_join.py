"""The MinHash join against comparing every two texts."""

import random

import numpy as np
import pytest
from test_similarity import near_copies, shingles, smallest_reachable

from orderhouse.llm import minhash_join
from orderhouse.llm.minhash_join import (COORDINATES, least_matches, mark_minhash_duplicates,
                                         signature)


def test_matches_follow_the_similarity():
    rng = np.random.default_rng(4)
    for share in (0.3, 0.8, 0.95):
        found = []
        for _ in range(400):
            common, rest = int(share * 200), 200 - int(share * 200)
            x = rng.integers(0, 1 << 63, 200 + rest).astype(np.uint64)
            one, other = x[:common + rest // 2], np.r_[x[:common], x[common + rest // 2:200]]
            found.append((signature(one) == signature(other)).sum())
        spread = np.sqrt(COORDINATES * share * (1 - share))
        assert abs(np.mean(found) - COORDINATES * share) < 5 * spread / 20
        assert abs(np.std(found) - spread) < 0.2 * spread
    assert 30 < least_matches(80) < 40 and least_matches(100) == COORDINATES


@pytest.mark.parametrize("percent", [60, 80])
def test_same_groups_as_comparing_all(table, monkeypatch, percent):
    monkeypatch.setattr(minhash_join, "CHUNK", 5)
    monkeypatch.setattr(minhash_join, "LEVELS", (3, 6, 12, 24))
    rows = near_copies(percent)
    rng, base = random.Random(9), [f"b{i}" for i in range(60)]
    for _ in range(150):     # a large group, partly held together by chains
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"Y{rng.randint(0, 5)}"
        rows.append((len(rows), " ".join(words), "en", "a"))
    for _ in range(60):      # texts that share a passage only
        own = " ".join(f"c{rng.randint(0, 9999)}" for _ in range(60))
        rows.append((len(rows), f"{' '.join(base[:30])} {own}", "en", "a"))
    sets = [shingles(r[1], 5) for r in rows]
    found = {r.doc_id: r for r in mark_minhash_duplicates(table(rows), percent=percent).collect()}
    assert [found[i].component_id for i in range(len(rows))] == smallest_reachable(sets, percent)
    assert all(found[i].n_shingles == len(own) for i, own in enumerate(sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_odd_texts(table, odd_rows):
    found = mark_minhash_duplicates(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {r.component_id for r in found if r.doc_id == 4} == {4}
    assert {r.component_id for r in found if r.n_shingles == 2} == {1}
    assert all(r.component_id == r.doc_id for r in found if not r.n_shingles)
    assert mark_minhash_duplicates(table([])).count() == 0
