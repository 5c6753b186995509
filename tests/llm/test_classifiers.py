"""Held-out accuracy of the classifiers on small made-up texts, and url verdicts."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderhouse.llm.language import codewords, language, train
from orderhouse.llm.quality import FEATURES, _gradients, quality
from orderhouse.llm.quality import train as train_quality
from orderhouse.llm.url_reputation import judge_urls

LETTERS = {"aa": "abcde ", "bb": "vwxyz ", "cc": "éèçab ", "dd": "xyabü "}


def test_codewords_are_apart():
    for classes in (2, 4, 7, 12, 40):
        code = codewords(classes).astype(int)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= max(1, code.shape[1] // 5)


def test_languages_on_held_out_texts(table, odd_rows):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(LETTERS[lang], k=rng.randint(30, 200))), lang, None)
            for i in range(400) for lang in [rng.choice(list(LETTERS))]]
    model = train(table(rows[:300]))
    found = table(rows[300:]).select("lang", language("text", model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 97
    odd = table(odd_rows).select("text", language("text", model).alias("f")).collect()
    for row in odd:
        blank = not any(c.isalpha() for c in row.text or "")
        assert (row.f.lang == "und") == blank and 0 <= row.f.score <= 1
    letterless = train(table([*rows[:300], (900, "", "xx", None), (901, "12 34", "xx", None)]))
    assert letterless.names == model.names
    nothing = train(table([]))
    assert {r.f.lang for r in table(odd_rows).select(
        language("text", nothing).alias("f")).collect()} == {"und"}


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(0)
    shapes = {"E": (FEATURES, 3), "e": (3,), "V": (3, 16), "U": (3, 16), "w": (16,), "c": (3,),
              "b": (1,)}
    w = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    x, starts, labels = rng.random((7, FEATURES)), np.array([0, 3]), np.array([0.0, 1.0])

    def loss() -> float:
        from orderhouse.llm.quality import _encode, _sigmoid
        total = 0.0
        for lo, hi, y in ((0, 3, 0), (3, 7, 1)):
            coded, _, _, att = _encode(w, x[lo:hi])
            share = np.exp(att) / np.exp(att).sum()
            p = _sigmoid(share @ coded @ w["c"] + w["b"][0])
            total -= np.log(p if y else 1 - p) / 2
        return total

    found = _gradients(w, x, starts, labels)
    for k in shapes:
        at = tuple(0 for _ in shapes[k])
        w[k][at] += 1e-5
        high = loss()
        w[k][at] -= 2e-5
        low = loss()
        w[k][at] += 1e-5
        assert abs((high - low) / 2e-5 - found[k][at]) < 1e-6


def test_quality_on_held_out_texts(spark, table, odd_rows):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(500):
        clean = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
        bad = " ".join(["SPAM!!"] * 50) if i % 2 else " ".join([clean[:5]] * 60)
        label = int(i % 3 > 0)
        rows.append((i, clean if label else f"{clean} {bad}", None, None))
        labels.append((i, label))
    known = spark.createDataFrame([*labels[:350], (None, 1), (9999, None)],
                                  "doc_id long, quality int")
    model = train_quality(table(rows), known)
    found = table(rows[350:]).select("doc_id", quality("text", model).alias("s")).collect()
    assert sum((r.s >= 0.7) == bool(r.doc_id % 3) for r in found) >= 145
    scores = table(odd_rows).select(quality("text", model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)


def test_url_rules_and_reputation(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/en/", "block")]
    urls = ["https://A.Bad.com/en/x?q", "http://bad.com/fr/", "http://notbad.com/en/", None,
            "no scheme", "http://spam.org/1#x", "http://fine.org", "http://x.com"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("spam.org", False)] * 200 + [("fine.org", True)] * 200
                                     + [("new.org", None)], "host string, good boolean")
    found = {r.page_id: r for r in judge_urls(pages, rules, outcomes).collect()}
    assert [found[i].rule for i in range(8)] == ["bad.com/en/", "com/", "com/", None, None, None,
                                                 None, None]
    assert [found[i].verdict for i in range(8)] == ["block", "allow", "allow", "allow", "allow",
                                                    "block", "allow", "allow"]
    assert (found[0].host, found[0].path) == ("a.bad.com", "/en/x")
    assert (found[3].host, found[4].path) == ("", "")
    assert judge_urls(pages.filter(F.lit(False)), rules).count() == 0
