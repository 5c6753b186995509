"""Packing documents into fixed-length token sequences by hierarchical best fit.

Each task encodes its documents, cuts those longer than a sequence (whole pieces are
sequences of their own, the first piece takes the remainder) and packs the rest by
best fit, longest first.  Nearly full sequences are finished.  Underfull ones become
single items: rounds of best fit merge them across tasks, in groups of bounded size,
until one group holds them all or merging no longer pays.

Documents with an order are packed in short stretches of it instead, and sequences are
numbered by their place, so reading them by number follows the order.  An underfull
sequence waits for one more stretch; none is merged across tasks.

A sequence is never longer than its capacity, pieces lie in it without gaps, and every
token of every document is placed once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.llm.frames import keep, set_aside
from orderhouse.llm.tokens import encoder, read_tokenizer

NEARLY_FULL = 0.98
LOCAL_ITEMS = 50_000
GROUP_ITEMS = 200
STRETCH = 512               # sequences' worth of tokens that are packed together in order
PIECE_COLUMNS = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each item, and the bins' fill, by best fit on items longest first."""
    lengths = list(lengths)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    fills: list[int] = []
    room: list[int] = []                      # sizes of room that some open bin has
    open_bins: dict[int, list[int]] = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, lengths[i])
        if at < len(room):
            space = room[at]
            own = open_bins[space]
            bins[i] = own.pop()
            if not own:
                del room[at], open_bins[space]
        else:
            space, bins[i] = capacity, len(fills)
            fills.append(0)
        offsets[i] = fills[bins[i]]
        fills[bins[i]] += lengths[i]
        if space > lengths[i]:
            rest = space - lengths[i]
            if rest not in open_bins:
                insort(room, rest)
            open_bins.setdefault(rest, []).append(bins[i])
    return bins, offsets, fills


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((at, capacity) for at in range(first, n_tokens, capacity))]


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: tuple[str, bytes], end_id: int,
             capacity: int, most: int,
             with_ids: bool) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Pieces of the documents and, for each piece, the document's other columns.

    ``with_ids`` adds the piece's ids to these columns.  A part ends with its batch or once it
    holds ``most`` tokens.
    """
    encode = encoder(*tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def columns() -> pa.RecordBatch:  # take() copies, so the batch with its texts can go
        own = keys.take(pa.array(source, "int64"))
        return own.append_column("ids", pa.array(spans, pa.binary())) if with_ids else own

    for batch in batches:
        keys = batch.select(range(batch.num_columns - 1))
        source, rows, spans, held = [], [], [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            ids = encode.ids(text.as_py() or "") + end
            for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                span = ids[4 * start:4 * (start + length)]
                source.append(i)
                rows.append((piece, start, length, crc32(span)))
                if with_ids:
                    spans.append(span)
            held += len(ids) // 4
            if held >= most:
                yield columns(), rows
                source, rows, spans, held = [], [], [], 0
        if rows:
            yield columns(), rows


def _placed(keys: pa.Table, rows: np.ndarray, sequence: np.ndarray, offset: np.ndarray,
            fill: np.ndarray) -> pa.RecordBatch:
    """Result rows of pieces whose place is known."""
    piece, start, length, checksum = rows.T
    out = [*(c.combine_chunks() for c in keys.combine_chunks().columns), *map(pa.array, (
        piece.astype("int32"), start, length, checksum, sequence, offset, fill))]
    return pa.RecordBatch.from_arrays(out, [*keys.column_names, *PIECE_COLUMNS, "fill"])


def _pack_task(tokenizer: tuple[str, bytes], end_id: int, capacity: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 33

        def packed(keys: list[pa.RecordBatch], rows: list[tuple]) -> pa.RecordBatch:
            nonlocal next_bin
            rows = np.array(rows, "int64")
            bins, offsets, fills = best_fit(rows[:, 2].tolist(), capacity)
            bins = np.array(bins)
            first, next_bin = next_bin, next_bin + len(fills)
            return _placed(pa.Table.from_batches(keys), rows, bins + first,
                           np.array(offsets, "int64"), np.array(fills, "int64")[bins])

        keys, rows = [], []
        for own, pieces in _encoded(batches, tokenizer, end_id, capacity, LOCAL_ITEMS * capacity,
                                    with_ids):
            keys.append(own)
            rows += pieces
            if len(rows) >= LOCAL_ITEMS:
                yield packed(keys, rows)
                keys, rows = [], []
        if rows:
            yield packed(keys, rows)
    return pack


def _pack_in_order(tokenizer: tuple[str, bytes], end_id: int, capacity: int, with_ids: bool):
    """Best fit within stretches; what stays underfull is packed once more with the next one."""
    enough = int(capacity * NEARLY_FULL)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 33
        # Pieces that wait, the item (a begun sequence) each is part of, and its offset there.
        waiting, rows = None, np.zeros((0, 4), "int64")
        item = inside = np.zeros(0, "int64")

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal next_bin, waiting, rows, item, inside
            sizes = np.bincount(item, rows[:, 2]).astype("int64")
            bins, offsets, fills = (np.array(x, "int64")
                                    for x in best_fit(sizes.tolist(), capacity))
            finished = (fills >= enough) | last
            finished[bins[:begun]] = True
            own, offset = bins[item], offsets[item] + inside
            # A sequence's place is that of its longest item.
            place = np.zeros(len(fills), "int64")
            heads = np.flatnonzero(offsets == 0)
            place[bins[heads]] = heads
            order = np.flatnonzero(finished)
            order = order[np.argsort(place[order])]
            number = np.zeros(len(fills), "int64")
            number[order] = next_bin + np.arange(len(order))
            next_bin += len(order)
            go = finished[own]
            out = _placed(waiting.filter(pa.array(go)), rows[go], number[own[go]], offset[go],
                          fills[own[go]])
            waiting, rows, inside = waiting.filter(pa.array(~go)), rows[~go], offset[~go]
            item = np.unique(own[~go], return_inverse=True)[1]
            return out

        begun, keys, held = 0, [], 0

        def take() -> None:
            nonlocal waiting, rows, item, inside, begun, keys
            begun = int(item.max()) + 1 if len(item) else 0
            fresh = np.array([r for _, own in keys for r in own], "int64").reshape(-1, 4)
            tables = [pa.Table.from_batches([k for k, _ in keys])] if keys else []
            waiting = pa.concat_tables(([] if waiting is None else [waiting]) + tables)
            rows = np.concatenate([rows, fresh])
            item = np.concatenate([item, begun + np.arange(len(fresh))])
            inside = np.concatenate([inside, np.zeros(len(fresh), "int64")])
            keys = []

        most = STRETCH * capacity
        for part in _encoded(batches, tokenizer, end_id, capacity, most, with_ids):
            keys.append(part)
            held += sum(r[2] for r in part[1])
            if held >= most:
                take()
                yield packed(last=False)
                held = 0
        if keys or len(rows):
            take()
            yield packed(last=True)
    return pack


def _merge_group(capacity: int):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "bin"], ascending=False, ignore_index=True)
        bins, offsets, fills = best_fit(group["fill"].tolist(), capacity)
        bins = np.array(bins)
        first = np.full(len(fills), -1, "int64")
        heads = np.flatnonzero(np.array(offsets) == 0)  # a bin keeps the name of its first item
        first[bins[heads]] = group["bin"].to_numpy()[heads]
        return pd.DataFrame({"old": group["bin"], "new": first[bins], "moved": offsets,
                             "new_fill": np.array(fills)[bins]})
    return merge


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   text: str = "text", rounds: int = 8, order: Sequence[str] = (),
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: the other columns of ``docs`` and its place.

    ``piece`` counts a document's pieces from 0, ``start`` and ``length`` are its span of
    the document's ids (``end_id`` closes each document), ``ids_crc32`` is the checksum of
    the ids as little-endian unsigned 32-bit numbers, by which a loader can verify what it
    encodes, and the piece lies at ``offset`` of sequence ``sequence_id``.  A null text
    counts as empty and takes one token.  Columns of these names in ``docs`` are replaced.

    ``with_ids`` adds the numbers themselves as binary column ``ids``: the pieces of a
    sequence, one after another by ``offset``, are what a model trains on.

    Underfull sequences are merged in up to ``rounds`` rounds; there are fewer if one merges
    less than 2 % of them, or has all in one group.

    With ``order``, columns by which the documents are sorted, sequences read by
    ``sequence_id`` follow that order to within two stretches of ``STRETCH`` sequences.
    """
    own = [c for c in docs.columns if c not in (text, *PIECE_COLUMNS, "ids", "fill")]
    given, back = set_aside(own)
    order = [f"in_{own.index(c)}" for c in order]
    docs = docs.select(*given, F.col(text).alias("text"))
    ids = ["ids"] if with_ids else []
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path)
    schema = T.StructType([
        *docs.schema.fields[:-1], *(T.StructField(c, T.BinaryType()) for c in ids),
        T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in [*PIECE_COLUMNS[1:], "fill"])])
    if order:
        pack = _pack_in_order(tokenizer, end_id, capacity, with_ids)
        return (docs.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(pack, schema).select(*back, *ids, *PIECE_COLUMNS))
    pieces = keep(docs.mapInArrow(
        _pack_task(tokenizer, end_id, capacity, with_ids), schema))

    # Underfull sequences as items: where each went (bin) and by how much it moved.
    enough = int(capacity * NEARLY_FULL)
    moved = keep(pieces.filter((F.col("offset") == 0) & (F.col("fill") < enough))
                 .select(F.col("sequence_id").alias("origin"), F.col("sequence_id").alias("bin"),
                         F.lit(0).cast("long").alias("shift"), "fill"))
    finished = []
    for turn in range(rounds):
        moved, done, before = _merge_round(moved, turn, capacity, enough)
        finished.append(done)
        after = moved.select("bin").distinct().count()
        if before <= GROUP_ITEMS or after > 0.98 * before:
            break
    for part in finished:
        moved = moved.unionByName(part)
    places = moved.select("origin", "bin", "shift")
    return (pieces.join(places, F.col("sequence_id") == F.col("origin"), "left")
            .select(*back, *ids, "piece", "start", "length", "ids_crc32",
                    F.coalesce("bin", "sequence_id").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))


def _merge_round(moved: DataFrame, turn: int, capacity: int,
                 enough: int) -> tuple[DataFrame, DataFrame, int]:
    """Merge open bins in groups; returns what stays open, what is finished, bins before."""
    heads = moved.filter("origin = bin")
    before = heads.count()
    groups = ceil(before / GROUP_ITEMS) or 1
    merged = heads.withColumn("group", F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)))
    merged = keep(merged.groupBy("group").applyInPandas(
        _merge_group(capacity), "old long, new long, moved long, new_fill long"))
    after = moved.join(merged, F.col("bin") == F.col("old")).select(
        "origin", F.col("new").alias("bin"), (F.col("shift") + F.col("moved")).alias("shift"),
        F.col("new_fill").alias("fill"))
    after = keep(after)
    return after.filter(F.col("fill") < enough), after.filter(F.col("fill") >= enough), before
