"""Exact top-k search by term-at-a-time accumulation over inverted lists.

Vectors are sparse rows of whole-number weights, one term per non-zero component.
Candidates are dealt into slices and queries into blocks.  Every pair of a query block and
a slice meets in one task, where the slice is an inverted index: for each term, its list
of weights is scattered into the dense score arrays of the queries that hold the term.
Each slice hands on its best k of every query, and a final selection merges them.

Tasks hold one block and one slice, whatever the table's size, and the work is what an
exhaustive search needs: queries times candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep

QUERY_BLOCK = 1 << 14
SLICE = 1 << 13
TILE = 1 << 16   # scores accumulated at a time, few enough for a processor's cache
_NONE = np.iinfo(np.int64).min


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or
    not finite."""
    x = vector.cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _postings(rows: pd.Series) -> np.ndarray:
    """Weights of all rows for each term; rows of fewer terms have 0 for the last ones."""
    out = np.zeros((max(map(len, rows), default=0), len(rows)), np.int64)
    for i, row in enumerate(rows):
        out[:len(row), i] = row
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries and candidates, one term after another.

    Terms that no query of the tile holds are skipped, and so are those without postings.
    """
    scores = np.zeros((queries.shape[1], candidates.shape[1]), candidates.dtype)
    part = np.empty_like(scores)
    for asked, posted in zip(queries, candidates):
        if asked.any() and posted.any():
            scores += np.multiply.outer(asked, posted, out=part)
    return scores.astype(np.int64)


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest scores; of equal ones the first columns."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if k < scores.shape[1] else _NONE
    row, column = np.nonzero((scores >= least) & (scores > _NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _best(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("vec_id", ignore_index=True)
        asked, posted = _postings(queries["weights"]), _postings(candidates["weights"])
        if asked.size and posted.size:
            most = float(np.abs(asked).max()) * float(np.abs(posted).max()) * len(asked)
            if most < 2 ** 31:  # half the width is twice the speed
                asked, posted = asked.astype(np.int32), posted.astype(np.int32)
        ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
        query_ids, query_rows = queries["vec_id"].to_numpy(), queries["row"].to_numpy()
        found = [np.zeros((4, 0), np.int64)]
        step = max(1, TILE // max(len(ids), 1))
        for start in range(0, len(query_ids) if len(ids) else 0, step):
            own = query_rows[start:start + step]
            scores = _scores(asked[:, start:start + step], posted)
            scores[own[:, None] == rows] = _NONE
            query, place = _highest(scores, k)
            found.append(np.stack([own[query], query_ids[start + query], ids[place],
                                   scores[query, place]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T,
                            columns=["query_row", "query_id", "vec_id", "score"])
    return best


def top_k(vectors: DataFrame, asks: Column, k: int = 20, key: str = "vec_id",
          weights: str = "weights") -> DataFrame:
    """The ``k`` best candidates of every query row, as (query_id, rank, vec_id, score).

    ``asks`` tells the query rows among ``vectors``, whose ``weights`` are arrays of whole
    numbers.  Candidates are all rows but the query's own, and ties go to the smaller key.
    Rows whose weights or key are null take no part.  A repeated key is as many candidates,
    and as many queries, whose ranks run on; fewer than ``k`` candidates are all returned.
    """
    rows = keep(vectors.select(F.monotonically_increasing_id().alias("row"),
                               F.col(key).cast("long").alias("vec_id"),
                               F.col(weights).alias("weights"),
                               F.coalesce(asks, F.lit(False)).alias("asks"))
                .dropna(subset=["vec_id", "weights"]))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    blocks, slices = size.asks // QUERY_BLOCK + 1, size.rows // SLICE + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = F.xxhash64("row")
    queries = (rows.filter("asks").withColumn("block", F.pmod(dealt, F.lit(blocks)).cast("int"))
               .withColumn("slice", every(slices)))
    # Columns of their own, so that dropping one that only queries need leaves these alone.
    candidates = (rows.select(*(F.col(c).alias(c) for c in rows.columns))
                  .withColumn("slice", F.pmod(dealt, F.lit(slices)).cast("int"))
                  .withColumn("block", every(blocks)))
    found = (queries.groupBy("block", "slice").cogroup(candidates.groupBy("block", "slice"))
             .applyInPandas(_best(k), "query_row long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
