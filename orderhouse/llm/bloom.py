"""A blocked Bloom filter built and probed with Spark's own expressions.

One hash picks a block of 32,768 bits and all of a key's positions lie in it, so a lookup
is one join with the broadcast blocks.  The filter grows with the number of keys up to
``MAX_MB``; beyond that it lets more keys pass and loses none.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768  # one bitmap of Spark's bitmap functions
BITS_PER_KEY = 16
MAX_MB = 64
_PROBES = (0, 15, 30)


def block_count(keys: int, max_mb: int = MAX_MB) -> int:
    return min(max(1, ceil(keys * BITS_PER_KEY / BLOCK_BITS)),
               max_mb * (1 << 20) * 8 // BLOCK_BITS)


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks)).cast("int")


def _positions(hashed: Column) -> list[Column]:
    again = F.xxhash64(hashed)
    return [F.shiftrightunsigned(again, shift).bitwiseAND(BLOCK_BITS - 1).cast("int")
            for shift in _PROBES]


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1


def bloom_filter(hashes: DataFrame, hashed: str, blocks: int, times: int = 1) -> DataFrame:
    """Bitmaps of the positions that at least ``times`` rows hit, one row per block."""
    key = F.col(hashed)
    return (hashes
            .select(_block(key, blocks).alias("_bloom_block"),
                    F.explode(F.array_distinct(F.array(*_positions(key)))).alias("bit"))
            .groupBy("_bloom_block", "bit").count().filter(F.col("count") >= times)
            .groupBy("_bloom_block")
            .agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("_bloom_bits")))


def split(df: DataFrame, hashed: str, keys: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose hash may be in the filter, and rows whose hash surely isn't."""
    hit = F.lit(True)
    for position in _positions(F.col(hashed)):
        hit = hit & _is_set(F.col("_bloom_bits"), position)
    tested = (df.join(F.broadcast(keys), _block(F.col(hashed), blocks) == F.col("_bloom_block"),
                      "left")
              .withColumn("_maybe", F.coalesce(hit, F.lit(False)))
              .select(*df.columns, "_maybe"))
    return (tested.filter("_maybe").drop("_maybe"), tested.filter("not _maybe").drop("_maybe"))
