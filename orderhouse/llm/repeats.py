"""Removal of long passages that occur more than once, found by their hashed windows.

Only equality at one length is asked for, so the texts' suffixes are not put in order.  A
window of ``length`` bytes starts at every byte, and windows with equal 64-bit hashes are
repeats.  A sample tells in advance which windows can be repeated at all:

* Sample: the residues of a difference cover modulo 57 pick one position in seven, such that
  any two equal strings have a sampled position at the same distance from their starts.
  Sampled positions whose next bytes occur again are noted in a filter.
* Windows: only those that reach such a position are hashed whole and compared.

Hashes travel in packed columns, dealt into buckets by their high bits.  Texts with much in
common are first brought into the same batches, and a batch sends each hash only once, so a
passage that very many texts share costs a bucket one entry per batch.  Of equal texts one
takes part and all are removed.  Beyond some 14 GB of text the filter is more than half full;
more windows that occur once are then compared, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.bloom import block_count, bloom_filter, split
from orderhouse.llm.exact_dedup import drop_exact_duplicates
from orderhouse.llm.frames import keep, set_aside
from orderhouse.llm.shingles import mixed

CYCLE = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)  # every difference modulo 57 occurs
BLOCK = 1 << 20
BATCH_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
FILTER_BITS = 28
_SAMPLED = np.isin(np.arange(CYCLE), COVER)


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` bytes at each position, from names of halves."""
    level, size, parts, at = data.astype(np.uint64) + np.uint64(1), 1, [], 0
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if length & size:
            parts.append(level[at:at + count])
            at += size
        if 2 * size > length:
            break
        level = mixed(level[:-size] * np.uint64(0xD6E8FEB86659FD93) + level[size:])
        size *= 2
    whole = parts[0]
    for part in parts[1:]:
        whole = mixed(whole * np.uint64(0xD6E8FEB86659FD93) + part)
    return whole


def _blocks(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and bytes of a text's blocks; each string of ``length`` lies in exactly one."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for start in range(0, len(data) - length + 1, BLOCK):
        yield start, data[start:start + BLOCK + length - 1]


def _bucket(found: np.ndarray, buckets: int) -> np.ndarray:
    return ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _slots_of(low: np.ndarray, slots: int) -> np.ndarray:
    """Three filter slots of a bucket for the low half of each name."""
    spread = mixed(low.astype(np.uint64))[:, None] >> np.array([0, 21, 42], np.uint64)
    return (spread & np.uint64((1 << 22) - 1)) % np.uint64(slots)


def _sample_names(length: int, buckets: int):
    """Low halves of the sampled names by bucket, each at most twice in a batch."""
    depth = length - CYCLE + 1

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        found, count = np.unique(np.concatenate(waiting), return_counts=True)
        found = np.repeat(found, np.minimum(count, 2))
        cuts = np.searchsorted(_bucket(found, buckets), np.arange(buckets + 1))
        low = found.astype("<u4")
        return pa.RecordBatch.from_arrays(
            [pa.array(range(buckets), pa.int32()),
             pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
            ["bucket", "names"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                for start, data in _blocks(text.as_py(), depth):
                    own = names(data, depth)
                    waiting.append(own[_SAMPLED[(start + np.arange(len(own))) % CYCLE]])
                    held += len(own)
                if held > BATCH_BYTES:
                    yield packed(waiting)
                    waiting, held = [], 0
        if waiting:
            yield packed(waiting)
    return sample


def _repeated_slots(slots: int):
    """Filter slots of the names that a bucket holds more than once."""
    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(np.concatenate([np.frombuffer(x, "<u4") for x in group["names"]]))
        again = np.unique(found[1:][found[1:] == found[:-1]])
        bits = np.zeros(slots, bool)
        bits[_slots_of(again, slots)] = True
        return pd.DataFrame({"bucket": [group["bucket"].iloc[0]],
                             "bits": [np.packbits(bits).tobytes()]})
    return repeated


class _Candidates:
    """Finds the suffixes of a text that stand before a repeated sample."""

    def __init__(self, length: int, buckets: int, slots: int, seen: np.ndarray):
        self.length, self.depth = length, length - CYCLE + 1
        self.buckets, self.slots, self.seen = buckets, slots, seen

    def _near_repeat(self, start: int, data: np.ndarray) -> np.ndarray:
        own = names(data, self.depth)
        at = np.flatnonzero(_SAMPLED[(start + np.arange(len(own))) % CYCLE])
        slot = (_bucket(own[at], self.buckets)[:, None] * np.uint64(self.slots)
                + _slots_of(own[at].astype("<u4"), self.slots))
        bit = self.seen[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7)))
        at = at[(bit & 1 == 1).all(1)]
        change = np.zeros(len(own) + CYCLE + 1, np.int32)
        np.add.at(change, np.maximum(at - CYCLE + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        return np.flatnonzero(np.cumsum(change)[:len(data) - self.length + 1])

    def __call__(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and names to full depth, block by block."""
        for start, data in _blocks(text, self.length):
            at = self._near_repeat(start, data)
            if len(at):
                yield start + at, names(data, self.length)[at]


def _with_least_name(candidates: _Candidates):
    """Texts that may hold repeats, with the least of their candidates' names.

    Texts with much in common mostly agree on it, so it brings them together.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [min((int(found.min()) for _, found in candidates(text.as_py())), default=None)
                     for text in batch.column(0)]
            keys = pa.array(least, pa.uint64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), keys.view(pa.int64())], ["text", "least"]).filter(keys.is_valid())
    return gather


def _window_names(candidates: _Candidates, buckets: int):
    """Names of the candidates by bucket.

    A row holds the names of one bucket with the texts and positions they come from.  What
    repeats within the batch is known at once (bucket -1), and its name goes on without a
    position.
    """
    def packed(waiting: list[tuple]) -> pa.RecordBatch:
        texts = np.array([w[0] for w in waiting])
        owner = np.repeat(np.arange(len(waiting)), [len(w[1]) for w in waiting])
        place, found = (np.concatenate([w[i] for w in waiting]) for i in (1, 2))
        order = np.argsort(found, kind="stable")
        found, owner, place = found[order], owner[order], place[order]
        first = np.r_[True, found[1:] != found[:-1]]
        twice = ~(first & np.r_[first[1:], True])
        cuts = np.searchsorted(_bucket(found, buckets), np.arange(buckets + 1))
        rows = [_row(-1, texts, owner[twice], place[twice], found[:0], found[:0])]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                alone, known = ~twice[a:b], (twice & first)[a:b]
                rows.append(_row(bucket, texts, owner[a:b][alone], place[a:b][alone],
                                 found[a:b][alone], found[a:b][known]))
        return pa.RecordBatch.from_pylist(rows, schema=_ROWS)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for places, found in candidates(text.as_py()):
                    waiting.append((key, places, found))
                    held += len(places)
                if held > BATCH_BYTES // 4:
                    yield packed(waiting)
                    waiting, held = [], 0
        if waiting:
            yield packed(waiting)
    return windows


_ROWS = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()), ("counts", pa.binary()),
                   ("places", pa.binary()), ("names", pa.binary()), ("known", pa.binary())])
_ROWS_SQL = ("bucket int, texts binary, counts binary, places binary, names binary, "
             "known binary")


def _row(bucket: int, texts: np.ndarray, owner: np.ndarray, place: np.ndarray,
         found: np.ndarray, known: np.ndarray) -> dict:
    """Entries sorted by text and position; positions as distances, which compress."""
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    held, counts = np.unique(owner, return_counts=True)
    return {"bucket": bucket, "texts": texts[held].astype("<i8").tobytes(),
            "counts": counts.astype("<u4").tobytes(), "places": _pack_places(place),
            "names": (found[order] if len(found) else found).tobytes(),
            "known": known.tobytes()}


def _pack_places(place: np.ndarray) -> bytes:
    """Distances in two bytes where they all fit, else in eight; the first byte tells."""
    gaps = np.diff(place, prepend=0)
    if len(gaps) and -2**15 <= gaps.min() and gaps.max() < 2**15:
        return b"\2" + gaps.astype("<i2").tobytes()
    return b"\x08" + gaps.astype("<i8").tobytes()


def _places(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"<i{packed[0]}", offset=1), dtype=np.int64)


def _of_texts(texts: bytes, counts: bytes, places: np.ndarray, chosen: np.ndarray) -> list[tuple]:
    """(text, packed positions) of the chosen entries of a row."""
    keys, sizes = np.frombuffer(texts, "<i8"), np.frombuffer(counts, "<u4")
    ends = np.cumsum(sizes)
    return [(key, _pack_places(places[a:b][own])) for key, a, b in zip(keys, ends - sizes, ends)
            if (own := chosen[a:b]).any()]


def _repeated_windows(group: pd.DataFrame) -> pd.DataFrame:
    """Texts and positions whose name occurs again in the bucket."""
    found = []
    if group["bucket"].iloc[0] >= 0:
        own = [np.frombuffer(x, "<u8") for x in group["names"]]
        known = np.concatenate([np.frombuffer(x, "<u8") for x in group["known"]])
        every = np.sort(np.concatenate([*own, known, known]))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        chosen = [again[np.minimum(np.searchsorted(again, x), len(again) - 1)] == x
                  if len(again) else np.zeros(len(x), bool) for x in own]
    for i, row in enumerate(group.itertuples()):
        places = _places(row.places)
        hits = chosen[i] if row.bucket >= 0 else np.ones(len(places), bool)
        found += _of_texts(row.texts, row.counts, places, hits)
    return pd.DataFrame(found, columns=["text_hash", "places"])


def _cut_out(length: int):
    @F.arrow_udf("n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, packed in zip(texts, places):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            starts = np.unique(np.concatenate([_places(x) for x in packed.as_py()]))
            new = np.r_[True, np.diff(starts) > length]
            begin, end = starts[new], np.r_[starts[:-1][new[1:]], starts[-1]] + length
            change = np.zeros(len(data) + 1, np.int8)
            change[begin] += 1
            change[end] -= 1
            stay = np.cumsum(change[:-1], dtype=np.int8) == 0
            rows.append({"n_removed": int((end - begin).sum()), "n_spans": len(begin),
                         "kept_sha256": sha256(data[stay].tobytes()).hexdigest(),
                         "spans": np.column_stack([begin, end]).tolist()})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept_sha256", pa.string()),
                                         ("spans", pa.list_(pa.list_(pa.int64())))]))
    return cut


def repeated_passages(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Every row without its text, and what is left of it without repeated passages.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same or another text; texts are UTF-8 bytes and null is empty.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the
    bytes that stay, joined) and ``spans`` (start and end of each run), replacing columns of
    these names.  ``length`` is at least twice the cover's cycle.
    """
    if length < 2 * CYCLE:
        raise ValueError(f"length must be {2 * CYCLE} or more")
    own = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")
    given, back = set_aside([c for c in docs.columns if c != text and c not in own])
    body = F.coalesce(F.col(text), F.lit(""))
    rows = keep(docs.select(*given, F.xxhash64(body).alias("text_hash"),
                            F.octet_length(body).cast("long").alias("n_bytes"),
                            F.sha2(body.cast("binary"), 256).alias("whole")))
    long = docs.select(body.alias("text")).filter(F.octet_length("text") >= length)
    texts = drop_exact_duplicates(long, order="text")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = min(max(64, ceil(total / BUCKET_BYTES)), 1 << 15)
    slots = (1 << FILTER_BITS) // buckets // 8 * 8

    found = (texts.mapInArrow(_sample_names(length, buckets), "bucket int, names binary")
             .groupBy("bucket").applyInPandas(_repeated_slots(slots), "bucket int, bits binary")
             .toArrow())
    seen = np.zeros(buckets * slots // 8, np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        seen[bucket * slots // 8:(bucket + 1) * slots // 8] = np.frombuffer(bits, np.uint8)

    candidates = _Candidates(length, buckets, slots, seen)
    alike = (texts.mapInArrow(_with_least_name(candidates), "text string, least long")
             .hint("rebalance", F.col("least")).sortWithinPartitions("least"))
    windows = alike.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _window_names(candidates, buckets), _ROWS_SQL)
    part = F.when(F.col("bucket") < 0, -1 - F.pmod(F.xxhash64("texts"), F.lit(buckets)))
    places = keep(windows.groupBy(F.coalesce(part, F.col("bucket").cast("long")))
                  .applyInPandas(_repeated_windows, "text_hash long, places binary")
                  .groupBy("text_hash").agg(F.collect_list("places").alias("places")))
    blocks = block_count(places.count())
    maybe, _ = split(texts.withColumn("hash", F.xxhash64("text")), "hash",
                     bloom_filter(places, "text_hash", blocks), blocks)
    less = (maybe.join(places, F.col("hash") == F.col("text_hash"))
            .select("text_hash", _cut_out(length)("text", "places").alias("less")))
    copies = (rows.filter(F.col("n_bytes") >= length).groupBy("text_hash").count()
              .filter("count > 1").select("text_hash", F.lit(True).alias("copied")))
    known = keep(less.join(copies, "text_hash", "full"))
    gone = F.col("copied").isNotNull()
    whole_span = F.array(F.array(F.lit(0).cast("long"), F.col("n_bytes")))
    none = F.array().cast("array<array<long>>")
    return rows.join(known, "text_hash", "left").select(
        *back, "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("less.n_removed", F.lit(0)))
        .alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("less.n_spans", F.lit(0))).cast("long")
        .alias("n_spans"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256))
        .otherwise(F.coalesce("less.kept_sha256", "whole")).alias("kept_sha256"),
        F.when(gone, whole_span).otherwise(F.coalesce("less.spans", none)).alias("spans"))
