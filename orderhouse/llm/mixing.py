"""Mixing sources to target weights by proportionally fair (Pfair) scheduling.

Each source's bytes, documents in random order, are cut into blocks of one size.  A
source with weight w may release its k-th block at slot floor(k/w) and must place it
before slot ceil((k+1)/w); taking the earliest deadline among released blocks fills
every slot and keeps each source within one block of its share at any point of the
mix.  In bytes a document and a grain of a block may come on top, as both stay whole.

Small sources share a part of the schedule.  Inside it the same rule holds for grains, the
pieces that a block is made of: the bytes before a grain over its source's weight tell when it
is released, those up to its end when it is due, and the grain takes a place between the two.

The schedule repeats after ``PERIOD`` slots once the weights are whole shares of
it, so only one period has to be simulated and every block finds its slot by a
lookup.  When a source runs out, the others share its slots: a new phase with its
own period starts.  Every document is placed exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import keep, set_aside

PERIOD = 4096
BLOCK_BYTES = 1 << 18
BLOCK_GRAINS = 8
RUN_GRAINS = 1024
MAX_PARTS = 512
BROADCAST_ROWS = 1 << 18
REST = "*"
PLACE = ("mix_slot", "mix_order")


def shares(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots of a period for each part, at least one each, largest remainders first."""
    if sum(weights.values()) <= 0:
        weights = dict.fromkeys(weights, 1.0)
    total, spare = sum(weights.values()), period - len(weights)
    exact = {p: w / total * spare for p, w in weights.items()}
    slots = {p: 1 + int(x) for p, x in exact.items()}
    short = period - sum(slots.values())
    for part in sorted(exact, key=lambda p: (int(exact[p]) - exact[p], p))[:short]:
        slots[part] += 1
    return slots


def one_period(quota: Mapping[str, int]) -> dict[str, list[int]]:
    """Slots of each part's blocks in one period, by earliest deadline first."""
    period = sum(quota.values())
    release = {}
    for part, n in quota.items():
        for k in range(n):
            release.setdefault(k * period // n, []).append((-(-(k + 1) * period // n), part))
    ready, slots = [], {part: [] for part in quota}
    for slot in range(period):
        for job in release.get(slot, ()):
            heapq.heappush(ready, job)
        deadline, part = heapq.heappop(ready)
        slots[part].append(slot)
    return slots


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple]:
    """Phases of the mix: (part, first block, end block, first slot, quota, period, slots).

    ``blocks`` is the number of blocks of each part.  Parts of weight 0 follow after all
    others.
    """
    left, done = {p: n for p, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    start, rows = 0, []
    while left:
        active = {p: weights[p] for p in left if weights[p] > 0} or dict.fromkeys(left, 1.0)
        quota = shares(active, max(PERIOD, 4 * len(active)))
        period, slots = sum(quota.values()), one_period(quota)
        # The phase ends at the first slot whose part has no block left.
        length = min(left[p] // n * period + slots[p][left[p] % n] for p, n in quota.items())
        for part, n in quota.items():
            whole, rest = divmod(length, period)
            taken = whole * n + sum(s < rest for s in slots[part])
            if taken:
                rows.append((part, done[part], done[part] + taken, start, n, period, slots[part]))
            done[part] += taken
            left[part] -= taken
        left = {p: n for p, n in left.items() if n}
        start += length
    return rows


def _part(source: Column) -> Column:
    """A name for each source; null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _few(table: DataFrame) -> DataFrame:
    """The table, computed once, and sent to every task if it is small."""
    table = keep(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _lanes(rows: DataFrame, weights: Mapping[str | None, float] | None,
           tempering: float) -> DataFrame:
    """Part, bytes and weight of each source, and for how much of its part it lasts.

    Small sources share parts.  One that is to hold its weight until it runs out lasts for
    bytes / weight, and those that last about equally long are in one part, so the part's
    weight is right for as long as it has documents.
    """
    sizes = rows.groupBy("doc_part").agg(F.sum("doc_bytes").alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(float(tempering))))
    else:
        named = rows.sparkSession.createDataFrame(
            [("" if s is None else f"={s}", max(float(w), 0.0)) for s, w in weights.items()],
            "doc_part string, weight double")
        sizes = sizes.join(named, "doc_part", "left").fillna(0.0, ["weight"])
    sizes = keep(sizes)
    largest = (sizes.orderBy(F.desc("bytes"), "doc_part").limit(MAX_PARTS)
               .select("doc_part", F.col("doc_part").alias("mix_part")))
    lasts = F.when(F.col("weight") > 0, F.log2("bytes") - F.log2("weight"))
    like = F.floor(F.greatest(F.least("lasts", F.lit(64)), F.lit(-64))).cast("string")
    like = F.when(F.col("lasts").isNotNull(), F.concat(F.lit(REST), like))
    lanes = keep(sizes.withColumn("lasts", lasts).join(F.broadcast(largest), "doc_part", "left")
                 .withColumn("mix_part", F.coalesce("mix_part", like, F.lit(REST))))
    longest = lanes.groupBy("mix_part").agg(F.max("lasts").alias("longest"))
    span = F.coalesce(F.pow(F.lit(2.0), F.col("lasts") - F.col("longest")), F.lit(1.0))
    return lanes.join(F.broadcast(longest), "mix_part").select(
        "doc_part", "mix_part", "bytes", "weight", span.alias("span"))


def _before(grains: DataFrame, owner: str, grain: str) -> DataFrame:
    """Add ``before``, the bytes of the owner's earlier grains: by runs of grains, then inside them."""
    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
            Window.unboundedPreceding, -1)

    grains = grains.withColumn("run", F.floor(F.col(grain) / RUN_GRAINS))
    runs = grains.groupBy(owner, "run").agg(F.sum("grain_bytes").alias("run_bytes"))
    runs = runs.select(owner, "run", F.coalesce(
        F.sum("run_bytes").over(earlier(owner, "run")), F.lit(0)).alias("run_before"))
    inside = F.sum("grain_bytes").over(earlier(owner, "run", grain))
    return grains.join(runs, [owner, "run"]).withColumn(
        "before", F.col("run_before") + F.coalesce(inside, F.lit(0))).drop("run", "run_before")


def _placed_in_part(grains: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add each grain's ``mix_part`` and its ``cell`` there, between its release and its deadline.

    Where between the two is the source's own choice, so that sources of a single grain spread.
    """
    chosen = F.pmod(F.xxhash64("doc_part"), F.lit(1 << 20)) / float(1 << 20)
    done = (F.col("before") + chosen * F.col("grain_bytes")) / F.col("bytes")
    cell = F.floor(done * F.col("span") * F.col("mix_blocks") * BLOCK_GRAINS)
    return _before(grains, "doc_part", "grain").join(lanes, "doc_part").select(
        "doc_part", "grain", "grain_bytes", "mix_part", cell.alias("cell"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                source: str = "source", text: str = "text", tempering: float = 0.7,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``mix_slot`` (the block's place in the mix) and ``mix_order`` (inside the block).

    ``weights`` gives each source its share of the bytes; sources it doesn't name get 0
    and follow at the end.  Without weights a source gets its size to the power
    ``tempering``, which lifts small sources.  The ``MAX_PARTS`` largest sources are
    scheduled one by one.  All others share a few further parts, scheduled by the sum of
    their members' weights, and each member is scheduled inside by its own, so what the
    driver holds is bounded and every source keeps to its share.  Null sources count as a
    source.

    The documents of a source come in random order, in grains of a fraction of a block, and
    the bytes before a grain tell its block.
    """
    body = F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1
    given, back = set_aside([c for c in docs.columns if c not in PLACE])
    # Kept, as the random order has to be the same each time it is read.
    rows = keep(docs.select(*given, _part(F.col(source)).alias("doc_part"), body.alias("doc_bytes"),
                            F.xxhash64(F.monotonically_increasing_id()).alias("mix_order")))
    lanes = keep(_lanes(rows, weights, tempering))
    parts = lanes.groupBy("mix_part").agg(
        F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).collect()
    counts = {p.mix_part: max(1, round(p.bytes / block_bytes)) for p in parts}
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame(
        [(p.mix_part, counts[p.mix_part], p.bytes) for p in parts],
        "mix_part string, mix_blocks long, part_bytes long"))
    plan = F.broadcast(spark.createDataFrame(
        schedule(counts, {p.mix_part: p.weight for p in parts}),
        "plan_part string, first_block long, end_block long, "
        "first_slot long, quota long, period long, slots array<int>"))

    lanes = _few(lanes.join(known, "mix_part").select(
        "doc_part", "mix_part", "bytes", "span", "mix_blocks",
        F.ceil(F.col("bytes") / block_bytes * BLOCK_GRAINS).alias("own_grains")))
    at = F.pmod("mix_order", F.lit(1 << 32)) / float(1 << 32)
    rows = rows.join(lanes.select("doc_part", "own_grains"), "doc_part").withColumn(
        "grain", F.floor(at * F.col("own_grains")))
    grains = keep(_placed_in_part(
        rows.groupBy("doc_part", "grain").agg(F.sum("doc_bytes").alias("grain_bytes")), lanes))
    cells = _before(grains.groupBy("mix_part", "cell").agg(
        F.sum("grain_bytes").alias("grain_bytes")), "mix_part", "cell")
    block = F.floor(F.col("before") / F.col("part_bytes") * F.col("mix_blocks"))
    into = F.col("mix_block") - F.col("first_block")
    slot = (F.col("first_slot") + F.floor(into / F.col("quota")) * F.col("period")
            + F.get(F.col("slots"), (into % F.col("quota")).cast("int")))
    slots = (cells.join(known, "mix_part")
             .withColumn("mix_block", F.least(block, F.col("mix_blocks") - 1))
             .join(plan, (F.col("mix_part") == F.col("plan_part"))
                   & (F.col("mix_block") >= F.col("first_block"))
                   & (F.col("mix_block") < F.col("end_block")))
             .select("mix_part", "cell", slot.cast("long").alias("mix_slot")))
    places = _few(grains.join(slots, ["mix_part", "cell"]).select("doc_part", "grain", "mix_slot"))
    return rows.join(places, ["doc_part", "grain"]).select(*back, *PLACE)


def in_mix_order(mixed: DataFrame, keep_place: bool = False) -> DataFrame:
    """The documents sorted by their place, so files read one after another follow the mix.

    Steps that don't read files in order need the place itself: ``keep_place`` leaves it in.
    """
    ordered = mixed.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    return ordered if keep_place else ordered.drop(*PLACE)
