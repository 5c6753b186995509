"""The prefix trie of conversations: what their first turns have in common.

A node at depth d stands for one sequence of d first turns, and its members are the
conversations that start with it.  The trie shows where conversations branch, and how much
text would be read again and again if each were processed on its own.

Each conversation becomes a path: for each turn a digest of role and text, and the text's
size.  Paths are range-partitioned and sorted, so a node's members lie side by side and a
shard finishes every node that lies wholly inside it.  Only nodes on the splitters, the paths
where one shard ends and the next begins, have members in several shards.  The trie of the
splitters is the skeleton.  As sorted paths form a trie that is fully described by how many
turns neighbours share, two numbers for each shard are all that is broadcast.  Shards hand on
partial aggregates of skeleton nodes, and a reduction adds them up.

So a first turn that all conversations share, or one conversation that a third of them
repeat, is spread over as many shards as its rows fill.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep, shuffle_partitions

TURN = 20                   # bytes of a turn in a path: 16 of the digest, 4 of the size
SHARD_BYTES = 32 << 20      # of paths
SHARD_PATHS = 1 << 18
PART_IDS = 1024             # in one row of the list of conversations that end at a node
BROADCAST_NODES = 1 << 18
SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_FOUND = ("conv_id long, depth long, shard long, parent_conv_id long, parent_shard long, "
          + "".join(f"{c} long, " for c in SUMS) + "part long, ids array<long>")


class Trie(NamedTuple):
    """``nodes`` and, for each node, the conversations that ``ends`` there.

    A node is known by its smallest member ``conv_id`` and its ``depth``; its turns are the
    first ``depth`` turns of that conversation.  ``ends`` lists conversations in ascending
    order, in bounded parts (``part``, ``ids``).
    """

    nodes: DataFrame
    ends: DataFrame


def _turn(role: str, text: str) -> Column:
    """Hexadecimal digest of a turn, and the size of its text."""
    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    whole = F.concat(F.length(who).cast("string"), F.lit(":"), who, said)
    return F.concat(F.md5(whole.cast("binary")), F.lpad(F.hex(F.octet_length(said)), 8, "0"))


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share from the start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    at = 0
    while a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def _skeleton(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each shard's first path shares with the last path of the shard before it,
    and those that all of its paths share with that one."""
    @F.arrow_udf("int")
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([-1 if b is None else _common(a, b)
                         for a, b in zip(one.to_pylist(), other.to_pylist())], pa.int32())

    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))  # over one row for each shard
    rows = edges.withColumn("before", before).select(
        "shard", shared("first", "before").alias("first"), shared("last", "before").alias("last"))
    return {r.shard: (r.first, min(r.first, r.last)) for r in sorted(rows.collect())}


def _origins(skeleton: dict[int, tuple[int, int]], shard: int) -> list[int]:
    """For each depth that a shard continues from the one before, where the node begins."""
    numbers, found = list(skeleton), []
    at = numbers.index(shard) - 1
    for depth in range(skeleton[shard][0], -1, -1):
        while skeleton[numbers[at]][1] >= depth:
            at -= 1
        found.append(numbers[at])
    return found[::-1]


class _Shard:
    """Nodes of one shard's sorted paths, by a walk that keeps only the current path open.

    Every figure is a sum over shards.  What may count once only is counted where a node
    begins (as a child, and its own text) or ends (as a leaf).
    """

    def __init__(self, inherited: int):
        self.inherited = inherited            # nodes up to this depth began in earlier shards
        self.path, self.open = None, []
        self.least, self.depth, self.parent, self.own = (array("q") for _ in range(4))
        self.sums = {c: array("q") for c in SUMS}
        self.inner = array("q")               # children seen in this shard, begun here or not
        self.ended_at, self.ended = array("q"), array("q")

    def add(self, path: bytes, conv_id: int) -> None:
        shared = -1 if self.path is None else _common(self.path, path)
        while len(self.open) > shared + 1:
            self._close()
        for depth in range(len(self.open), len(path) // TURN + 1):
            size = int.from_bytes(path[depth * TURN - 4:depth * TURN]) if depth else 0
            begun = depth > self.inherited or self.path is not None
            parent = self.open[-1] if self.open else -1
            if parent >= 0:
                self.inner[parent] += 1
                self.sums["n_children"][parent] += begun
            self.open.append(len(self.least))
            self.least.append(conv_id)
            self.depth.append(depth)
            self.parent.append(parent)
            self.own.append(size)
            self.inner.append(0)
            for name in SUMS:
                self.sums[name].append(0)
            self.sums["saved_bytes"][-1] = -size if begun else 0
        node = self.open[-1]
        self.path = path
        self.sums["n_convs"][node] += 1
        self.least[node] = min(self.least[node], conv_id)
        self.ended_at.append(node)
        self.ended.append(conv_id)

    def _close(self, goes_on: bool = False) -> None:
        node = self.open.pop()
        if not goes_on and not self.inner[node]:
            self.sums["n_leaves"][node] += 1
        self.sums["saved_bytes"][node] += self.sums["n_convs"][node] * self.own[node]
        if (parent := self.parent[node]) >= 0:
            self.least[parent] = min(self.least[parent], self.least[node])
            for name in ("n_convs", "n_leaves", "saved_bytes"):
                self.sums[name][parent] += self.sums[name][node]

    def finish(self, passed_on: int) -> np.ndarray:
        """Close the last path, whose nodes up to a depth go on in the next shard; returns
        the nodes of that part."""
        last = np.array(self.open[:passed_on + 1], np.int64)
        while self.open:
            self._close(goes_on=len(self.open) <= passed_on + 1)
        return last


def _local(skeleton: dict[int, tuple[int, int]]):
    """All nodes of a shard; those of the skeleton are known by the shard where they begin."""
    following = dict(zip(skeleton, [*(s for s, _ in skeleton.values()), -1][1:]))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = nodes = None
        for batch in batches:
            for number, path, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if nodes is None:
                    shard, nodes = number, _Shard(skeleton[number][0])
                nodes.add(path, conv_id)
        if nodes is None:
            return
        last = nodes.finish(following[shard])
        least, depth, parent = (np.array(x, np.int64) for x in (nodes.least, nodes.depth,
                                                                nodes.parent))
        begins = np.full(len(least) + 1, -1)  # one more for the root's missing parent
        begins[last] = shard
        begins[:skeleton[shard][0] + 1] = _origins(skeleton, shard)
        own, above = begins[:-1], begins[parent]
        sums = [np.array(nodes.sums[c], np.int64) for c in SUMS]
        columns = [pa.array(least), pa.array(depth), pa.array(own, mask=own < 0),
                   pa.array(least[parent], mask=(parent < 0) | (above >= 0)),
                   pa.array(above, mask=above < 0), *map(pa.array, sums)]
        names = [c.split()[0] for c in _FOUND.split(", ")]
        for at in range(0, len(least), 1 << 16):
            part = [c[at:at + (1 << 16)] for c in columns]
            size = len(part[0])
            yield pa.RecordBatch.from_arrays(
                [*part, pa.nulls(size, pa.int64()), pa.nulls(size, pa.list_(pa.int64()))], names)

        # Conversations that end at a node lie side by side, in ascending order.
        at, ids = np.array(nodes.ended_at, np.int64), np.array(nodes.ended, np.int64)
        first = np.r_[True, at[1:] != at[:-1]]
        place = np.arange(len(at))
        cut = first | ((place - np.maximum.accumulate(np.where(first, place, 0))) % PART_IDS == 0)
        starts = np.flatnonzero(cut)
        for low in range(0, len(starts), 1 << 13):
            some = starts[low:low + (1 << 13) + 1]
            stop = len(at) if len(some) <= 1 << 13 else some[-1]
            some = some[:1 << 13]
            node, none = at[some], pa.nulls(len(some), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[node]), pa.array(depth[node]), pa.array(own[node], mask=own[node] < 0),
                 *[none] * 6, pa.array((shard << 32) + some),
                 pa.ListArray.from_arrays(np.r_[some, stop] - some[0], ids[some[0]:stop])], names)
    return local


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      key: str = "conv_id", order: str = "turn", role: str = "role",
                      text: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, a row for each turn.

    Turns go by ``order``, null first, and ties by a digest, so that the result doesn't
    depend on row order.  A null role or text counts as empty.  Repeated rows are turns of
    their own.  Rows without a key are left out.  ``conversations`` names further ones, which
    may have no turn and then end at the root.  Without any conversation there are no nodes.

    ``nodes`` has ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` below it (itself, if it has no children) and ``saved_bytes``: text that is
    read once instead of once for each member, over the node and all below.

    A conversation's path is one value of 20 bytes for each turn.
    """
    place = F.struct(F.col(order).isNotNull().alias("known"), F.col(order).alias("at"),
                     _turn(role, text).alias("turn"))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), place.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    sequence = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["turn"])
    paths = keep(rows.dropna(subset=["conv_id"]).groupBy("conv_id")
                 .agg(F.unhex(F.array_join(sequence, "")).alias("path")))
    size = paths.agg(F.count("*").alias("rows"), F.sum(F.length("path")).alias("bytes")).first()
    shards = max((size.bytes or 0) // SHARD_BYTES, size.rows // SHARD_PATHS,
                 min(shuffle_partitions(paths), size.rows // 1024)) + 1
    sorted_paths = keep(paths.repartitionByRange(shards, "path", "conv_id")
                        .sortWithinPartitions("path", "conv_id")
                        .select(F.spark_partition_id().alias("shard"), "path", "conv_id"))
    found = keep(sorted_paths.mapInArrow(_local(_skeleton(sorted_paths)), _FOUND))

    nodes, parts = found.filter("part is null"), found.filter("part is not null")
    skeleton = keep(nodes.filter("shard is not null").groupBy("shard", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_shard").alias("parent_shard"),
        *(F.sum(c).alias(c) for c in SUMS)))
    small = skeleton.count() <= BROADCAST_NODES
    names = skeleton.select(F.col("shard").alias("named_shard"), F.col("depth").alias("named_depth"),
                            F.col("conv_id").alias("name"))
    names = F.broadcast(names) if small else names
    nodes = nodes.filter("shard is null").unionByName(skeleton, allowMissingColumns=True)
    nodes = nodes.join(names, (F.col("parent_shard") == F.col("named_shard"))
                       & (F.col("depth") - 1 == F.col("named_depth")), "left")
    parts = parts.join(names, (F.col("shard") == F.col("named_shard"))
                       & (F.col("depth") == F.col("named_depth")), "left")
    return Trie(
        nodes.select("conv_id", "depth",
                     F.coalesce("parent_conv_id", "name").alias("parent_conv_id"), *SUMS),
        parts.select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", "part", "ids"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of each node where conversations end.

    The digest is of their decimal ids, joined by commas, so two tries can be compared node
    by node.  SHA-256 has to read a node's ids one after another; they stream through a task
    in packed parts and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                said = ",".join(map(str, ids)).encode()
                if (conv_id, depth) == node:
                    state.update(b"," + said)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), sha256(said)
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
            ["conv_id", "depth", "ends_sha256"])

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .select("conv_id", "depth", "ids")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))
