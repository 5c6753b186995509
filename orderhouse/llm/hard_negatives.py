"""Hard-negative mining by Fagin's threshold algorithm.

An anchor's positives are its nearest rows of the same label.  Its hard negatives are rows of
other labels that score nearly as high: for each positive, those whose score lies in a window
given as shares of the positive's score.

Candidates are dealt into slices and anchors into blocks; each pair of them meets in one task.
There every dimension has its candidates sorted by value.  An anchor walks all lists at once,
from the top where its own component is positive and from the bottom where it is negative, and
scores every candidate that it meets in full.  What it hasn't met can't score higher than the
threshold, the sum of its components times the values it has reached.  It stops once the
threshold is strictly below the k-th score found in each window, or below the window itself.
The best of all slices are merged by Spark.

The walk is exact.  In many dimensions thresholds fall slowly, so most candidates are met, and
work grows with anchors times candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep

ANCHOR_BLOCK = 1 << 11
SLICE = 1 << 12
FIRST_STEP = 16             # entries of each list that a walk reads first
_LOW, _HIGH = -(1 << 62), 1 << 62


def _matrix(rows: pd.Series) -> np.ndarray:
    """One row for each vector; shorter ones have 0 for the last components."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


class SortedLists:
    """The candidates of a slice, sorted by each component."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.vectors, self.labels = vectors, labels
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.sort(vectors, axis=0).T

    def walk(self, anchor: np.ndarray, label: int, same: bool, low: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that may be among the best ``k`` of a window, and their scores.

        A window holds scores from ``low`` to ``high``.  Only candidates of the same label, or
        only those of others, count.
        """
        size = len(self.vectors)
        used = np.flatnonzero(anchor)
        weight, rising = anchor[used], anchor[used] < 0
        met, found, scores = np.zeros(size, bool), [], []
        start, step = 0, FIRST_STEP
        while True:
            end = min(start + step, size)
            down = self.order[used[~rising], size - end:size - start]
            up = self.order[used[rising], start:end]
            new = np.zeros(size, bool)
            new[down], new[up] = True, True
            if not len(used):           # every score is 0
                new[:], end = True, size
            new &= ~met
            met |= new
            new &= (self.labels == label) == same
            places = np.flatnonzero(new)
            found.append(places)
            scores.append((self.vectors[places] @ anchor).astype(np.int64))
            if end == size or met.all():
                break
            reached = np.where(rising, self.values[used, end - 1], self.values[used, size - end])
            threshold = int(weight @ reached)
            own = np.concatenate(scores)
            above = own[own > threshold]
            if all(threshold < lo or ((above >= lo) & (above <= hi)).sum() >= k
                   for lo, hi in zip(low, high)):
                break
            start, step = end, 2 * step
        return np.concatenate(found), np.concatenate(scores)


def _best(k: int, same: bool):
    """Best ``k`` candidates of a slice for each window of each anchor in a block."""
    def best(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(candidates):
            candidates = candidates.sort_values(["vec_id", "row"], ignore_index=True)
            every = _matrix(pd.concat([candidates["vector"], anchors["vector"]]))
            if float(np.abs(every).max(initial=0)) ** 2 * every.shape[1] < 2 ** 53:
                every = every.astype(np.float64)  # still exact, and faster
            lists = SortedLists(every[:len(candidates)], candidates["label"].to_numpy())
            rows, ids = candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
            for anchor, own in zip(every[len(candidates):], anchors.itertuples()):
                low, high = np.array(own.low), np.array(own.high)
                # One more, as the anchor may meet itself.
                places, scores = lists.walk(anchor, own.label, same, low, high, k + 1)
                for window, (lo, hi) in enumerate(zip(low, high)):
                    fits = np.flatnonzero((scores >= lo) & (scores <= hi)
                                          & (rows[places] != own.row))
                    fits = fits[np.lexsort((places[fits], -scores[fits]))][:k]
                    at = places[fits]
                    out.append(np.stack([np.full(len(at), own.row), np.full(len(at), window),
                                         rows[at], ids[at], scores[fits]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T if out else np.zeros((0, 5), np.int64),
                            columns=["anchor", "window", "row", "vec_id", "score"])
    return best


def _search(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, k: int,
            same: bool) -> DataFrame:
    """(anchor, window, row, vec_id, score, rank) of the best ``k`` rows in each window."""
    blocks, slices = n_anchors // ANCHOR_BLOCK + 1, n_rows // SLICE + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    asked = anchors.withColumn("block", deal(blocks)).withColumn("slice", every(slices))
    given = (rows.select(*(F.col(c).alias(c) for c in rows.columns))
             .withColumn("slice", deal(slices)).withColumn("block", every(blocks)))
    found = (asked.groupBy("block", "slice").cogroup(given.groupBy("block", "slice"))
             .applyInPandas(_best(k, same),
                            "anchor long, window long, row long, vec_id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, key: str = "vec_id",
                   vector: str = "vector", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vector`` holds whole numbers, and a score is an inner product.  ``anchors`` tells which
    rows are anchors.  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels are returned whose score is
    at least ``least_percent`` and at most ``most_percent`` of the positive's; fewer, or none,
    if there are no more.  Of equal scores the smaller key comes first.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Rows
    with a null key, vector, component or label take no part.  A repeated key is as many rows.
    """
    sound = (F.col(key).isNotNull() & F.col(label).isNotNull()
             & F.forall(vector, lambda x: x.isNotNull()))
    rows = keep(vectors.filter(sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("vec_id"),
        F.xxhash64(label).alias("label"), F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks")))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    candidates = rows.drop("asks")
    asking = rows.filter("asks").drop("asks")

    open_end = lambda x: F.array(F.lit(x).cast("long"))
    near = keep(_search(asking.withColumns({"low": open_end(_LOW), "high": open_end(_HIGH)}),
                        candidates, size.anchors, size.rows, positives, True))
    # Percentages of a score, rounded into the window.
    windows = (near.groupBy("anchor")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
               .withColumns({
                   "low": F.transform("near", lambda p: F.ceil(p["score"] * least_percent / 100)),
                   "high": F.transform("near", lambda p: F.floor(p["score"] * most_percent / 100))
               }))
    asking = asking.join(windows, F.col("row") == F.col("anchor")).drop("anchor")
    found = _search(asking.drop("near"), candidates, size.anchors, size.rows, negatives, False)
    named = asking.select(F.col("row").alias("own"), F.col("vec_id").alias("anchor_id"), "near")
    positive = F.get("near", F.col("window").cast("int"))
    return found.join(named, F.col("anchor") == F.col("own")).select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
