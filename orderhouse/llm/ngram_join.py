"""N-gram Jaccard join: groups of texts whose word shingle sets are nearly the same.

Sets are ordered alike everywhere: rare shingles first, frequent ones last.  Two sets that
are similar enough must share signatures from a short prefix of that order.  A rare shingle
is a signature by itself.  Frequent shingles are dealt into classes, the prefix is extended
by one shingle for each class, and pairs of shingles of one class are the signatures, so a
passage that very many texts share makes few candidates.  The sets of a signature meet in one
task; a signature of two very frequent shingles is dealt into parts first, whose leaders meet.

Texts that share a signature, and are of like size, meet in the cluster of the signature's
smallest set, its leader.  Clusters are cut into chunks of bounded size, with the leader in each,
and the sets of a chunk meet in one task.  In a group of near copies that joins nearly all, at a
cost that grows with the group and not with its square.  Then only strays, which the leader isn't
joined with, meet the other chunks of their cluster.

When sets meet, a small first part of each, in the common order, shows exactly which can't
reach the similarity with any other; only the rest are read whole and verified.  Tasks hand
on only the links that hold their groups together, and connected components join them.

Equal sets are one node from the start.  Texts without words have no set and no links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.bloom import block_count, bloom_filter, split
from orderhouse.llm.components import connected_components
from orderhouse.llm.frames import keep, set_aside
from orderhouse.llm.shingles import mixed, shingle_set

FREQUENT = 64               # sets that hold a frequent shingle, at least
MAX_FREQUENT = 1 << 16      # the most frequent shingles only; others count as rare
PART_SETS = 1 << 16         # about as many sets of one signature meet in a task
CHUNK = 256
TASK_ROWS = 1024
SHINGLES_HELD = 1_000_000   # in a task's memory at once
_COLUMNS = 4096


def set_number(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.sum(mixed(shingles + places), keepdims=True)).view(np.int64)[0])


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set that similar."""
    return -(-percent * size // 100)


def size_band(size: int, percent: int) -> int:
    """Sizes of similar sets lie in the same band or in neighbouring ones."""
    return int(log(size) / (1.0001 * log(100 / percent))) if percent < 100 else size


def _scales(size: int, percent: int) -> range:
    """Powers of two by which classes are sized; a pair of similar sets shares one."""
    return range((size * percent // 100).bit_length() - 1, size.bit_length())


def signatures(shingles: np.ndarray, frequent: np.ndarray, parts: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of which two sets share one if percent * union <= 100 * intersection.

    Beside each number stands into how many parts its sets are dealt, as ``parts`` tells for
    every frequent shingle; of a pair the rarer one decides.
    """
    size = len(shingles)
    if 100 * size < percent * (size + 1):  # only equal sets are that similar
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    need = size - least_overlap(size, percent) + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    common = frequent[at] == shingles if len(frequent) else np.zeros(size, bool)
    rare, often = shingles[~common], shingles[common]
    found, dealt = [rare[:need]], [np.ones(len(rare[:need]), np.int64)]
    spread = parts[at[common]]
    for scale in _scales(size, percent) if len(rare) < need else ():
        classes = max(1, (1 << scale) // 16)
        own = (often >> np.uint64(9)) % np.uint64(classes)
        # The first shingle of a class adds no guarantee, each further one does.
        gain = np.ones(len(often), np.int64)
        gain[np.unique(own, return_index=True)[1]] = 0
        end = int(np.searchsorted(np.cumsum(gain), need - len(rare))) + 1
        order = np.argsort(own[:end], kind="stable")
        own, tokens, into = own[order], often[:end][order], spread[:end][order]
        for step in range(1, len(tokens)):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            found.append(mixed(mixed(tokens[:-step][same] + np.uint64(scale + 1))
                               + tokens[step:][same]))
            dealt.append(np.minimum(into[:-step], into[step:])[same])
    return np.concatenate(found), np.concatenate(dealt)


def _describe(words: int):
    """Node and size of each row's set, and shingles seen again within the task."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def often() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(waiting), return_counts=True)
            again = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.nulls(int(again.sum()), pa.int64()), pa.nulls(int(again.sum()), pa.int64()),
                 pa.nulls(int(again.sum()), pa.int64()), pa.array(tokens[again].view(np.int64)),
                 pa.array(counts[again])], ["text_hash", "node", "n_shingles", "shingle", "seen"])

        for batch in batches:
            nodes, sizes = [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                nodes.append(set_number(own) if len(own) else None)
                sizes.append(len(own))
                waiting.append(own)
                held += len(own)
                if held > SHINGLES_HELD:
                    yield often()
                    waiting, held = [], 0
            none = pa.nulls(len(nodes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), none,
                 none], ["text_hash", "node", "n_shingles", "shingle", "seen"])
        if waiting:
            yield often()
    return describe


def _sign(words: int, percent: int, frequent: np.ndarray, parts: np.ndarray):
    """Signatures of each set, and its part (-1 if the signature has only one)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task sign once
        for batch in batches:
            for text in batch.column(0):
                own = shingle_set(text.as_py(), words)
                if not len(own) or (node := set_number(own)) in seen:
                    continue
                seen.add(node)
                signs, dealt = signatures(own, frequent, parts, percent)
                if len(signs):
                    part = np.where(dealt > 1, node % dealt, -1).astype("int32")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signs.view(np.int64)), pa.array(part),
                         pa.array(np.full(len(signs), node)),
                         pa.array(np.full(len(signs), size_band(len(own), percent), "int32"))],
                        ["sign", "part", "node", "band"])
    return sign


def _sets(words: int, share: int):
    """Node, size and the first ``1/share`` of each text's set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                own = [shingle_set(t.as_py(), words) for t in batch.column(0)[start:start + 500]]
                own = [x for x in own if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_number(x) for x in own], pa.int64()),
                     pa.array([len(x) for x in own], pa.int64()),
                     pa.array([x[:-(-len(x) // share)].tobytes() for x in own], pa.binary())],
                    ["node", "size", "shingles"])
    return sets


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common shingles of every two sets, by products of membership matrices."""
    sizes = [len(x) for x in sets]
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    held = shared[place]
    row, column = row[held], column[place[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        lo, hi = np.searchsorted(column, (start, start + _COLUMNS))
        member = np.zeros((len(sets), _COLUMNS), np.float32)
        member[row[lo:hi], column[lo:hi] - start] = 1
        total += member @ member.T
    return total.astype(np.int64)


def head_share(percent: int) -> int:
    """The first ``1/share`` of a set rules out partners that have a third in common with it.

    Similar sets of one size differ in (100 - percent) / (100 + percent) of their shingles at
    most; half as many again show that two sets differ in more.
    """
    return max(1, (100 + percent) * 2 // (3 * (100 - percent))) if percent < 100 else 1


def _possible(percent: int):
    def possible(nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray,
                 heads: list[np.ndarray]) -> tuple:
        """Sets that may be similar to another one, by what their heads have in common.

        Up to the smaller of two heads' ends all common shingles are known; beyond it there
        are at most as many as the shorter rest holds.
        """
        ends = np.array([x[-1] for x in heads])
        read = np.stack([np.searchsorted(x, ends, side="right") for x in heads])
        rest = sizes[:, None] - read
        most = _overlaps(heads) + np.minimum(rest, rest.T)
        near = 100 * most >= percent * (sizes[:, None] + sizes - most)
        stay = (near & (roots[:, None] != roots)).any(1)
        return nodes[stay], nodes[stay]
    return possible


def _linked(percent: int):
    def linked(nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray,
               sets: list[np.ndarray]) -> tuple:
        """Links from each set to the smallest it is joined with in this group."""
        common = _overlaps(sets)
        near = 100 * common >= percent * (sizes[:, None] + sizes - common)
        near &= roots[:, None] != roots
        root = np.arange(len(sets))
        while True:  # everyone takes the smallest root among its partners
            lower = np.where(near, root, len(sets)).min(1)
            lower = np.minimum(root, lower)[np.minimum(root, lower)]
            if (lower == root).all():
                break
            root = lower
        moved = root != np.arange(len(sets))
        return nodes[moved], nodes[root[moved]]
    return linked


def _each_group(compare: Callable):
    """Apply ``compare`` to every (leader, x, y) among a task's rows."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["leader", "x", "y", "node"], ignore_index=True)
        keys = rows[["leader", "x", "y"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        nodes, roots, sizes = (rows[c].to_numpy() for c in ("node", "root", "size"))
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        found = []
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            if hi - lo > 1:
                a, b = compare(nodes[lo:hi], roots[lo:hi], sizes[lo:hi], sets[lo:hi])
                found.append(pd.DataFrame({"leader": keys[lo, 0], "a": a, "b": b}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: pd.Series(dtype="int64") for c in ("leader", "a", "b")})
    return run


def _chunks(sets: Column) -> Column:
    return F.ceil(F.count_if(sets) / CHUNK).cast("int")


def _with_leader(clusters: DataFrame) -> DataFrame:
    """Meetings (leader, node, root, x, y) of each chunk's sets with each other and the leader."""
    sizes = clusters.groupBy("leader").agg(_chunks(F.lit(True)).alias("chunks"))
    own = F.pmod(F.xxhash64("node"), "chunks").cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    return (clusters.join(sizes, "leader")
            .withColumn("x", F.explode(F.when(F.col("leader") == F.col("node"), every)
                                       .otherwise(F.array(own))))
            .select("leader", "node", F.col("node").alias("root"), "x", F.col("x").alias("y")))


def _with_strays(members: DataFrame) -> DataFrame:
    """Meetings of each cluster's strays with each other and with all its other sets.

    The first chunks of a cluster hold its strays.  Each of them meets every chunk.
    """
    stray = F.col("stray")
    sizes = (members.groupBy("leader").agg(_chunks(stray).alias("strays"),
                                           _chunks(~stray).alias("others")).filter("strays > 0"))
    own = F.when(stray, F.pmod(F.xxhash64("node"), "strays")).otherwise(
        F.col("strays") + F.pmod(F.xxhash64("node"), "others")).cast("int")
    last = F.when(stray, F.col("strays") + F.col("others")).otherwise(F.col("strays")) - 1
    return (members.join(sizes, "leader").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("leader", "node", "root", F.least("own", "other").alias("x"),
                    F.greatest("own", "other").alias("y")))


def _compared(meetings: DataFrame, docs: DataFrame, hashes: DataFrame, text: str, words: int,
              share: int, compare: Callable) -> DataFrame:
    """Bring the sets of each meeting (leader, x, y) together and compare those of unlike root.

    ``hashes`` has a text hash for each node.  Only texts of sets that meet others are made into
    sets again.
    """
    tasks = ceil(meetings.count() / TASK_ROWS) + 1
    wanted = keep(hashes.join(meetings.select("node").distinct(), "node", "left_semi"))
    blocks = block_count(wanted.count())
    texts = docs.select(text, F.xxhash64(text).alias("text_hash"))
    maybe, _ = split(texts, "text_hash", bloom_filter(wanted, "text_hash", blocks), blocks)
    sets = (maybe.select(text)
            .mapInArrow(_sets(words, share), "node long, size long, shingles binary")
            .groupBy("node").agg(F.first("size").alias("size"),
                                 F.first("shingles").alias("shingles")))
    return (meetings.join(sets, "node")
            .groupBy(F.pmod(F.xxhash64("leader", "x", "y"), F.lit(tasks)))
            .applyInPandas(_each_group(compare), "leader long, a long, b long"))


def _members(clusters: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of clusters that aren't one group yet, with their root; ``stray`` if it is not
    the leader's."""
    rows = (clusters.join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    leading = rows.filter("leader = node").select("leader", F.col("root").alias("leading"))
    rows = keep(rows.join(leading, "leader")
                .select("leader", "node", "root", (F.col("root") != F.col("leading")).alias("stray")))
    return rows.join(rows.filter("stray").select("leader").distinct(), "leader", "left_semi")


def _clusters(signed: DataFrame) -> DataFrame:
    """(leader, node) for the sets that share a signature with a smaller one of like size.

    Where a signature has parts, the sets of each part also join the least of the parts' leaders.
    """
    alike = Window.partitionBy("sign", "part", "near_band")
    leads = F.col("leader") == F.col("node")
    met = keep(signed.repartition("sign", "part")
               .withColumn("near_band", F.explode(F.array("band", F.col("band") + 1)))
               .withColumn("leader", F.min("node").over(alike)).filter(~leads | (F.col("part") >= 0))
               .select("leader", "node", F.when(leads, F.col("sign")).alias("sign"),
                       F.when(leads, F.col("near_band")).alias("near_band")).distinct())
    clusters = met.filter("sign is null").select("leader", "node")
    least = F.min("leader").over(Window.partitionBy("sign", "near_band"))
    firsts = keep(met.filter("sign is not null").select("leader", least.alias("first"))
                  .filter("leader <> first").distinct())
    if firsts.isEmpty():
        return clusters
    joined = clusters.join(firsts, "leader").select(F.col("first").alias("leader"), "node")
    return keep(clusters.union(joined).union(firsts.select("first", "leader")).distinct())


def _links(docs: DataFrame, described: DataFrame, text: str, words: int,
           percent: int) -> DataFrame:
    often = (described.filter("shingle is not null").groupBy("shingle")
             .agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= FREQUENT)
             .orderBy(F.desc("seen"), "shingle").limit(MAX_FREQUENT).toArrow())
    frequent = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    parts = often["seen"].to_numpy()[order] // PART_SETS + 1
    clusters = _clusters(docs.select(text).mapInArrow(
        _sign(words, percent, frequent[order], parts), "sign long, part int, node long, band int"))
    clusters = clusters.unionByName(
        clusters.select("leader", F.col("leader").alias("node")).distinct())
    hashes = (described.filter("node is not null").groupBy("node")
              .agg(F.min("text_hash").alias("text_hash")))

    def able(meetings: DataFrame) -> DataFrame:
        found = _compared(meetings, docs, hashes, text, words, head_share(percent),
                          _possible(percent))
        return keep(found.select("leader", F.col("a").alias("node")).distinct())

    def links(meetings: DataFrame) -> DataFrame:
        return _compared(meetings, docs, hashes, text, words, 1, _linked(percent)).select("a", "b")

    found = keep(links(_with_leader(able(_with_leader(clusters)))))
    # All sets of a single chunk have met.
    large = clusters.groupBy("leader").count().filter(F.col("count") > CHUNK).select("leader")
    members = _members(clusters.join(large, "leader", "left_semi"), connected_components(found))
    if members.isEmpty():
        return found
    left = members.join(able(_with_strays(members)), ["leader", "node"], "left_semi")
    return found.unionByName(links(_with_strays(left)))


def near_duplicate_groups(docs: DataFrame, text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """(text_hash, n_shingles, root) for every different text of ``docs``.

    ``text_hash`` is ``xxhash64`` of the text, and texts with the same ``root`` are joined by
    a chain of links.  Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``root`` is null for texts without words.
    """
    hashed = docs.select(F.xxhash64(text).alias("text_hash"), text)
    described = keep(hashed.mapInArrow(
        _describe(words), "text_hash long, node long, n_shingles long, shingle long, seen long"))
    roots = connected_components(_links(docs, described, text, words, percent))
    rows = (described.filter("shingle is null")
            .groupBy("text_hash")
            .agg(F.first("node").alias("node"), F.first("n_shingles").alias("n_shingles")))
    return rows.join(roots, "node", "left").select(
        "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))


def mark_near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """Every row without its text, with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``order`` value among the row and all rows that links
    reach from it; a row without words keeps its own.  Columns of these names are replaced.
    """
    given, back = set_aside([c for c in docs.columns
                             if c not in (text, "n_shingles", "component_id")])
    groups = keep(near_duplicate_groups(docs, text, words, percent))
    rows = docs.select(*given, F.col(order).alias("_id"), F.xxhash64(text).alias("text_hash"))
    rows = keep(rows.join(groups, "text_hash"))
    least = keep(rows.filter("root is not null").groupBy("root")
                 .agg(F.min("_id").alias("component_id")))
    return rows.join(least, "root", "left").select(
        *back, "n_shingles", F.coalesce("component_id", "_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, with the columns it came with.

    The row with the smallest ``order`` value stays (null comes last).  Rows without words
    all stay.  Only texts that have a partner, or are repeated, shuffle.
    """
    given = [f"in_{i}" for i in range(len(docs.columns))]
    body, key = given[docs.columns.index(text)], given[docs.columns.index(order)]
    rows = docs.toDF(*given)
    groups = keep(near_duplicate_groups(rows, body, words, percent).filter("root is not null"))
    counts = rows.groupBy(F.xxhash64(body).alias("text_hash")).agg(F.count("*").alias("rows"))
    crowded = (groups.join(counts, "text_hash").groupBy("root").agg(F.sum("rows").alias("rows"))
               .filter("rows > 1"))
    members = keep(groups.join(crowded, "root", "left_semi").select("text_hash", "root"))
    blocks = block_count(members.count())
    rows = rows.withColumn("_hash", F.xxhash64(body))
    maybe, alone = split(rows, "_hash", bloom_filter(members, "text_hash", blocks), blocks)
    joined = maybe.join(members, F.col("_hash") == F.col("text_hash"), "left")
    first = F.struct(F.col(key).isNull(), F.col(key), F.col("_hash"))
    stay = (joined.filter("root is not null").groupBy("root")
            .agg(F.min_by(F.struct(*given), first).alias("row")).select("row.*"))
    return (alone.select(*given).unionByName(joined.filter("root is null").select(*given))
            .unionByName(stay).toDF(*docs.columns))
