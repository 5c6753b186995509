"""The conversation trie against one built node by node in memory."""

import random
from hashlib import sha256

import pytest

from orderhouse.llm import prefix_trie
from orderhouse.llm.prefix_trie import conversation_trie, ends_digest

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shard string"


def brute(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


def found(trie) -> list[tuple]:
    rows = trie.nodes.join(ends_digest(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", *prefix_trie.SUMS, "ends_sha256")
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_same_nodes_as_in_memory(spark, monkeypatch, seed):
    """Made-up turns; half of the conversations are alike and fill several shards."""
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", [7, 60, 10_000][seed])
    monkeypatch.setattr(prefix_trie, "PART_IDS", 3)
    rng, conversations = random.Random(seed), {}
    for key in rng.sample(range(1000), 300):
        turns = [("user", rng.choice("aé")) for _ in range(rng.randint(0, 5))]
        conversations[key] = [("user", "hot"), ("bot", "")] * 4 if rng.random() < 0.5 else turns
    rows = [(key, i, *turn, "x", "x") for key, turns in conversations.items()
            for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    assert found(conversation_trie(turns, every)) == brute(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 0, "", "first"), (2, 5, "user", ""),
            (2, 5, "user", ""), (None, 0, "user", "lost"), (3, 0, "a", "b:c"), (4, 0, "a1", "b:c")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    assert found(conversation_trie(turns)) == brute({
        1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", ""), ("user", "")],
        3: [("a", "b:c")], 4: [("a1", "b:c")]})
    assert found(conversation_trie(turns.limit(0))) == []
