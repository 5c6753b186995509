"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import hard_negatives as module
from orderhouse.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, row string, low string"


def brute(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    width = max(len(v) for *_, v in rows)
    rows = [(i, label, np.array(v + [0] * (width - len(v)))) for i, label, v in rows]
    out = []
    for a, label, own in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-int(own @ v), i, other) for i, other, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread", [2, 40])
def test_same_as_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "SLICE", 64)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 8)
    monkeypatch.setattr(module, "FIRST_STEP", 2)
    rng = np.random.default_rng(spread)
    rows = [(i, i % 3, rng.integers(-spread, spread + 1, 6).tolist()) for i in range(400)]
    rows += [(400, 1, [0] * 6), (401, 1, [spread] * 3), (410, 9, [1] * 6)]
    data = [(*r, "x", "x") for r in rows]
    data += [(421, None, [spread] * 6, "x", "x"), (430, 1, None, "x", "x"), (440, 1, [1, None], "x", "x"),
             (None, 1, [9] * 6, "x", "x")]
    found = hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, found.collect())) == brute(rows, 3, 4)
    assert found.count() == len(brute(rows, 3, 4))
    assert hard_negatives(found.sparkSession.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_a_walk_stops_early():
    """One long component decides, so the best rows stand at the top of its list."""
    vectors = np.zeros((10_000, 4), np.int64)
    vectors[:, 0] = np.arange(10_000)
    lists = SortedLists(vectors, np.zeros(10_000))
    places, scores = lists.walk(np.array([3, 0, 0, 0]), 0, True, np.array([0]),
                                np.array([1 << 40]), 5)
    assert len(places) < 100 and sorted(scores)[-5:] == [3 * x for x in range(9995, 10_000)]
