"""Near duplicates by an inverted join over MinHash signatures.

A text's signature has ``COORDINATES`` numbers, each the least of its word shingles under
another hash.  Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, so similar texts have at least ``least_matches`` coordinates in common, but for one
link in a million at the threshold itself.

* Posting: each coordinate-value pair lists the texts that have it.  Two signatures with enough
  matches share a pair among any ``COORDINATES - least_matches + 1`` of their own, so each text
  is posted under that many only, the rarest first.  Pairs that a common passage gives to very
  many texts are hardly posted at all.
* Merging: the texts of a list meet its most central member, the one with the most frequent
  pairs.  Collisions with it are counted over whole signatures, and the best match of each text
  is verified on full sets.  In a group of copies nearly all are joined by that, at a cost that
  grows with the group and not with its square.
* Skipping: lists whose texts are joined by now are skipped.  In the others, only texts that
  aren't joined with each other are compared, again signatures first and full sets after.

Every link comes from full sets, and connected components make the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.llm.bloom import BLOCK_BITS, block_count, bloom_filter, split
from orderhouse.llm.components import connected_components
from orderhouse.llm.frames import keep, set_aside
from orderhouse.llm.ngram_join import set_number
from orderhouse.llm.shingles import mixed, shingle_set

COORDINATES = 64
LOST = 1e-6                     # odds of missing a link at the threshold
LEVELS = (1 << 6, 1 << 10, 1 << 14, 1 << 18)    # texts that hold a frequent pair
FILTER_BITS = 1 << 25           # for each level; a fuller filter only changes the order
CHUNK = 512
TASK_ROWS = 1024
_FACTORS = np.random.default_rng(12).integers(1, 1 << 32, (2, COORDINATES, 1)).astype(np.uint32)
_FACTORS[0] |= 1


@lru_cache
def least_matches(percent: int) -> int:
    """Coordinates that sets of this similarity have in common, but for odds of ``LOST``."""
    share, lost = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        lost += comb(COORDINATES, matches) * share ** matches * (1 - share) ** (COORDINATES - matches)
        if lost > LOST:
            return max(1, matches)
    return COORDINATES


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set in each coordinate."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        hashed = short[at:at + 4096] * _FACTORS[0] + _FACTORS[1]
        hashed ^= hashed >> np.uint32(15)
        np.minimum(least, (hashed * np.uint32(0x2C1B3C6D)).min(axis=1), out=least)
    return least


def _describe(words: int):
    """Node, size and signature of each text's set; equal sets of a task have it once."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, signatures = [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                node = set_number(own) if len(own) else None
                fresh = node is not None and node not in seen
                seen.add(node)
                nodes.append(node)
                sizes.append(len(own))
                signatures.append(signature(own).tobytes() if fresh else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(signatures, pa.binary())], ["text_hash", "node", "size", "signature"])
    return describe


def _pairs(signatures: pa.Array) -> np.ndarray:
    """A number for each coordinate-value pair, one row for each signature."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mixed(values + (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def _all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            pairs = _pairs(batch.column(0)).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs)], ["pair"])


def _frequent(nodes: DataFrame) -> list[np.ndarray]:
    """For each level, a bitmap of the pairs that so many texts have."""
    position = F.pmod("pair", F.lit(FILTER_BITS))
    counts = (nodes.select("signature").mapInArrow(_all_pairs, "pair long")
              .groupBy("pair").count().filter(F.col("count") >= LEVELS[0]))
    level = sum((F.col("count") >= n).cast("int") for n in LEVELS)
    rows = (counts.select(F.explode(F.sequence(F.lit(1), level)).alias("level"),
                          F.floor(position / BLOCK_BITS).alias("block"),
                          (position % BLOCK_BITS).alias("bit"))
            .groupBy("level", "block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    found = [np.zeros(FILTER_BITS // 8, np.uint8)
             for _ in range(max((r.level for r in rows), default=0))]
    for r in rows:
        start = r.block * BLOCK_BITS // 8
        found[r.level - 1][start:start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return found


def _post(levels: list[np.ndarray], prefix: int):
    """Each text under the rarest of its pairs; the more frequent ones it has, the more central."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            pairs = _pairs(batch.column(1))
            position = (pairs.view(np.int64) % FILTER_BITS).astype(np.int64)
            level = sum(((bits[position >> 3] >> (position & 7).astype(np.uint8)) & 1).astype(int)
                        for bits in levels) + np.zeros(pairs.shape, int)
            first = np.lexsort((pairs, level), axis=1)[:, :prefix]
            posted = np.take_along_axis(pairs, first, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(posted.ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), prefix)),
                 pa.array(np.repeat(-level.sum(1), prefix).astype(np.int32))],
                ["pair", "node", "apart"])
    return post


@F.arrow_udf(T.IntegerType())
def _matches(one: pa.Array, other: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, COORDINATES)
            for x in (one, other))
    return pa.array((a == b).sum(1), pa.int32())


def _each_group(compare: Callable):
    """Apply ``compare`` to every (leader, x, y) among a task's rows."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("leader", "a", "b")})]
        for (leader, x, _), own in rows.groupby(["leader", "x", "y"]):
            # Joined texts meet strays only; strays also meet each other.
            left = np.flatnonzero(own["inner"]) if x >= 0 else np.arange(len(own))
            right = np.flatnonzero(~own["inner"])
            if len(left) and len(right):
                a, b = compare(own["node"].to_numpy(), own["root"].to_numpy(),
                               own["content"].tolist(), left, right)
                found.append(pd.DataFrame({"leader": leader, "a": a, "b": b}))
        return pd.concat(found)
    return run


def _near(signatures: np.ndarray, roots: np.ndarray, left: np.ndarray, right: np.ndarray,
          least: int) -> tuple[np.ndarray, ...]:
    """Places of the pairs with enough matches that aren't joined yet, and their matches."""
    matches = np.zeros((len(left), len(right)), np.uint8)
    for one, other in zip(signatures[left].T, signatures[right].T):
        matches += one[:, None] == other
    i, j = np.nonzero((matches >= least) & (roots[left][:, None] != roots[right]))
    return left[i], right[j], matches[i, j]


def _able(least: int):
    """Texts that have a possible partner."""
    def able(nodes, roots, contents, left, right) -> tuple:
        signatures = np.frombuffer(b"".join(contents), np.uint32).reshape(-1, COORDINATES)
        one, other, _ = _near(signatures, roots, left, right, least)
        found = nodes[np.unique(np.concatenate([one, other]))]
        return found, found
    return able


def _links(least: int, percent: int):
    """Verified links that join what isn't joined yet, the likeliest pairs first."""
    def links(nodes, roots, contents, left, right) -> tuple:
        sets = [np.frombuffer(x, np.uint64) for x in contents]
        one, other, matches = _near(np.stack([signature(x) for x in sets]), roots, left, right,
                                    least)
        roots, found = roots.copy(), []
        for at in np.argsort(-matches.astype(int), kind="stable"):
            i, j = one[at], other[at]
            if roots[i] == roots[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                found.append((nodes[i], nodes[j]))
                roots[roots == roots[j]] = roots[i]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)
    return links


def _meet(members: DataFrame, contents: DataFrame, compare: Callable,
          all_strays: bool = True) -> DataFrame:
    """Bring together, for each leader, the joined texts (``inner``) with the strays, and all
    strays with each other unless told otherwise, in chunks of bounded size."""
    chunks = lambda which: F.ceil(F.count_if(which) / CHUNK).cast("int")
    sizes = keep(members.groupBy("leader").agg(chunks(F.col("inner")).alias("inners"),
                                               chunks(~F.col("inner")).alias("strays"))
                 .filter("strays > 0"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("inner"), F.col("inners"))
                 .otherwise(F.col("strays"))).cast("int")
    to = lambda n: F.filter(F.sequence(F.lit(0), F.col(n)), lambda i: i < F.col(n))
    place = lambda x, y: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))
    mine = F.col("mine")
    stray = F.transform(to("inners"), lambda i: place(i, mine))
    if all_strays:
        stray = F.concat(stray, F.transform(to("strays"), lambda s: place(
            -1 - F.least(s, mine), F.greatest(s, mine))))
    meets = F.when(F.col("inner"), F.transform(to("strays"), lambda s: place(mine, s)))
    meets = meets.otherwise(stray)
    rows = (members.join(sizes, "leader").withColumn("mine", own)
            .select("leader", "node", "root", "inner", F.explode(meets).alias("at"))
            .select("leader", "node", "root", "inner", "at.*"))
    rows = keep(rows)
    tasks = ceil(rows.count() / TASK_ROWS) + 1
    return (rows.join(contents, "node")
            .groupBy(F.pmod(F.xxhash64("leader", "x", "y"), F.lit(tasks)))
            .applyInPandas(_each_group(compare), "leader long, a long, b long"))


def _sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, text: str, words: int) -> DataFrame:
    """(node, content): the full sets of the wanted nodes, made from one text of each."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                own = [shingle_set(t.as_py(), words) for t in batch.column(0)[start:start + 500]]
                own = [x for x in own if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_number(x) for x in own], pa.int64()),
                     pa.array([x.tobytes() for x in own], pa.binary())], ["node", "content"])

    hashes = keep(nodes.select("node", "text_hash").join(wanted.select("node").distinct(), "node",
                                                         "left_semi"))
    blocks = block_count(hashes.count())
    texts = docs.select(text, F.xxhash64(text).alias("text_hash"))
    maybe, _ = split(texts, "text_hash", bloom_filter(hashes, "text_hash", blocks), blocks)
    return (maybe.select(text).mapInArrow(sets, "node long, content binary")
            .groupBy("node").agg(F.first("content").alias("content")))


def near_duplicate_roots(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(text_hash, n_shingles, root) for every different text; ``root`` is null without words."""
    least = least_matches(percent)
    described = keep(docs.select(F.xxhash64(text).alias("text_hash"), text).mapInArrow(
        _describe(words), "text_hash long, node long, size long, signature binary"))
    nodes = keep(described.filter("signature is not null").groupBy("node").agg(
        F.first("signature").alias("signature"), F.min("text_hash").alias("text_hash")))

    prefix = COORDINATES - least + 1
    postings = nodes.select("node", "signature").mapInArrow(
        _post(_frequent(nodes), prefix), "pair long, node long, apart int")
    leaders = (postings.groupBy("pair").agg(F.min(F.struct("apart", "node")).alias("first"),
                                            F.count("*").alias("texts"))
               .filter("texts > 1").select("pair", F.col("first.node").alias("leader")))
    met = postings.join(leaders, "pair").filter("leader <> node").select("leader", "node").distinct()
    signatures = nodes.select("node", F.col("signature").alias("content"))
    led = signatures.select(F.col("node").alias("leader"), F.col("content").alias("led"))
    met = keep(met.join(signatures, "node").join(led, "leader").select(
        "leader", "node", _matches("content", "led").alias("matches")))

    # Each text with the leader that it has most in common with.
    best = (met.filter(F.col("matches") >= least).groupBy("node")
            .agg(F.max_by("leader", F.struct("matches", "leader")).alias("leader")))
    best = keep(best.select("leader", "node"))
    pairs = best.withColumn("inner", F.lit(False)).unionByName(
        best.select("leader", F.col("leader").alias("node"), F.lit(True).alias("inner")).distinct())
    pairs = pairs.withColumn("root", F.col("node"))
    links = keep(_meet(pairs, _sets(docs, nodes, pairs, text, words), _links(least, percent),
                       all_strays=False).select("a", "b"))
    roots = keep(connected_components(links))

    # What is left: leaders that have met texts of other groups.
    members = met.select("leader", "node").unionByName(
        met.select("leader", F.col("leader").alias("node")).distinct())
    members = (members.join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    of_leader = members.filter("leader = node").select("leader", F.col("root").alias("leading"))
    members = keep(members.join(of_leader, "leader")
                   .withColumn("inner", F.col("root") == F.col("leading")).drop("leading"))
    able = keep(_meet(members, signatures, _able(least))
                .select("leader", F.col("a").alias("node")).distinct())
    able = keep(members.join(able, ["leader", "node"], "left_semi"))
    more = _meet(able, _sets(docs, nodes, able, text, words), _links(least, percent))
    both = more.select("a", "b").unionByName(
        roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = connected_components(both)
    texts = described.groupBy("text_hash").agg(F.first("node").alias("node"),
                                               F.first("size").alias("n_shingles"))
    return texts.join(roots, "node", "left").select(
        "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))


def mark_minhash_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id",
                            words: int = 5, percent: int = 80) -> DataFrame:
    """Every row without its text, with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` or more.  ``component_id`` is the smallest ``order`` value among the row and
    all rows that links reach from it, and rows that have it are ``kept``.  A text without words
    (null, empty or blank) has no shingles and no links; its row keeps its own value, as do rows
    of which no value is known.  Columns of the three names are replaced.
    """
    own = ("n_shingles", "component_id", "kept")
    given, back = set_aside([c for c in docs.columns if c != text and c not in own])
    rows = docs.select(*given, F.col(order).alias("id"), F.col(text).alias("body"))
    groups = keep(near_duplicate_roots(rows.select("body"), "body", words, percent))
    rows = keep(rows.withColumn("text_hash", F.xxhash64("body")).drop("body")
                .join(groups, "text_hash"))
    least = keep(rows.filter("root is not null").groupBy("root").agg(F.min("id").alias("least")))
    found = rows.join(least, "root", "left").withColumn("component_id", F.coalesce("least", "id"))
    return found.select(
        *back, "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
