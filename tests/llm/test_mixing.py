from collections import Counter

import numpy as np
import pytest

from orderhouse.llm import mixing
from orderhouse.llm.mixing import in_mix_order, mix_sources, one_period, schedule, shares


def test_every_prefix_is_within_one_block():
    quota = shares({"a": 0.5, "b": 0.31, "c": 0.17, "d": 0.02}, 1000)
    slots = one_period(quota)
    assert sorted(s for own in slots.values() for s in own) == list(range(1000))
    for part, own in slots.items():
        for length in range(1, 1001):
            placed = sum(s < length for s in own)
            assert abs(placed - quota[part] * length / 1000) < 1


@pytest.mark.parametrize("weights", [{"a": 1, "b": 2, "c": 3}, {"a": 0, "b": 0, "c": 1}])
def test_schedule_places_every_block_once(weights):
    blocks, taken = {"a": 5000, "b": 3, "c": 900}, []
    for part, first, end, start, quota, period, slots in schedule(blocks, weights):
        for block in range(first, end):
            whole, rest = divmod(block - first, quota)
            taken.append((start + whole * period + slots[rest], part))
    assert sorted(s for s, _ in taken) == list(range(5903))
    assert Counter(part for _, part in taken) == blocks


def test_all_documents_stay(table, odd_rows):
    docs = table(odd_rows)
    for weights in (None, {"a": 1.0, None: 3.0}):
        mixed = mix_sources(docs, weights, block_bytes=100)
        assert mixed.filter("mix_slot is null").count() == 0
        ordered = in_mix_order(mixed)
        assert ordered.columns == docs.columns
        assert Counter(map(tuple, ordered.collect())) == Counter(map(tuple, docs.collect()))
    assert mix_sources(table([])).count() == 0


def mixed_sizes(spark, sizes: dict[str, list[int]], weights=None, **options):
    """Sources and text lengths of made-up documents in the order of their mix."""
    rows = [(name, "x" * (n - 1)) for name, own in sizes.items() for n in own]
    docs = spark.createDataFrame(rows, "source string, text string").repartition(5)
    found = mix_sources(docs, weights, **options).toPandas()
    assert len(found) == len(rows)
    found["bytes"] = found["text"].str.len() + 1
    return found.sort_values(["mix_slot", "mix_order"], ignore_index=True)


@pytest.mark.parametrize("named", [True, False])
def test_small_sources_keep_their_own_weight(spark, monkeypatch, named):
    monkeypatch.setattr(mixing, "MAX_PARTS", 2)
    sizes = {"a": [100] * 6000, "b": [100] * 5000, "c": [100] * 4000, "d": [100] * 2000,
             "e": [100] * 1000}
    weights = {"a": 1.0, "b": 1.0, "c": 1.0, "d": 2.0} if named else None
    found = mixed_sizes(spark, sizes, weights, block_bytes=1000)
    wanted = weights or {s: (100 * len(own)) ** 0.7 for s, own in sizes.items()}
    start = found[:3000]["source"].value_counts()
    for source in sizes:
        share = wanted.get(source, 0) / sum(wanted.values())
        assert abs(start.get(source, 0) / 3000 - share) < 0.03
    if named:
        assert set(found[-1000:]["source"]) == {"e"}


def test_sources_keep_to_their_share_in_bytes(spark):
    rng = np.random.default_rng(8)
    sizes = {s: (1 + rng.pareto(1.5, n) * 100).clip(max=8000).astype(int).tolist()
             for s, n in (("a", 20000), ("b", 20000))}
    found = mixed_sizes(spark, sizes, {"a": 1.0, "b": 1.0}, block_bytes=10_000)
    for source in sizes:
        own = found[found["source"] == source]
        blocks = own.groupby("mix_slot")["bytes"].sum()
        placed, slots = blocks.cumsum().to_numpy(), blocks.index.to_numpy() + 1
        until = slots < 0.8 * slots.max()
        assert np.abs(placed - slots * 5_000)[until].max() < 3 * 10_000


def test_sources_sharing_a_part_keep_within_one_block_of_their_share(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PARTS", 1)
    sizes = {"large": [20] * 45_000} | {f"s{i}": [20] * 1500 * (i + 1) for i in range(6)}
    weights = {"large": 5.0} | {f"s{i}": i + 1.0 for i in range(6)}
    found = mixed_sizes(spark, sizes, weights, block_bytes=200)
    slots = found.groupby("mix_slot")["bytes"].sum().cumsum()
    until = slots[slots < 0.7 * 20 * 1500 * 26]  # all sources still have documents
    for source, weight in weights.items():
        own = found[found["source"] == source].groupby("mix_slot")["bytes"].sum()
        placed = own.reindex(slots.index, fill_value=0).cumsum()[until.index]
        off = (placed - until * weight / 26).abs().max()
        assert off < 3 * 200, (source, off)  # a block, a grain, and weights in whole slots
