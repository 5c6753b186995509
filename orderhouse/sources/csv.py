"""Headed CSV extracts read by column name with declared types.

Spark's CSV reader binds a supplied schema by *position*, so the files are
read as text columns named by their header, and each declared column is then
taken by name and cast.  The usual missing-value tokens (empty, ``NA``,
``N/A``, ``null``, ``NaN``, ``None``) become null; quoted commas, quotes
(written doubled) and spaces are kept.

CSV has no stored row index, so file order is recovered from the splits Spark
reads: within one split rows arrive in order and get increasing
``monotonically_increasing_id`` values, and splits are ordered by file and
start offset.  Counting the rows of each split (one small row per split) gives
every row its position, deterministically and without a single-task pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.sources.raw import ORDER_COLUMN

# Text read as missing, whatever the column type.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN", "None"]


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, *,
                       missing_tokens: list[str] | None = None, multi_line: bool = False,
                       with_order: bool = True) -> DataFrame:
    """Read headed CSV files under ``path`` into ``schema``'s columns and types.

    Columns absent from the header raise; extra header columns are ignored.
    ``multi_line`` allows quoted line breaks (files are then not split).
    """
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    text = (spark.read.option("header", "true").option("inferSchema", "false")
            .option("quote", '"').option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").csv(path))
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    typed = []
    for field in schema.fields:
        raw = F.col(f"`{field.name}`")
        value = F.when(raw.isNull() | raw.isin(tokens), F.lit(None)).otherwise(raw)
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        typed.append(value.cast(field.dataType).alias(field.name))
    if not with_order:
        return text.select(*typed)
    tagged = text.select(*typed, F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_mid"))
    return _with_file_order(tagged, [f.name for f in schema.fields])


def _with_file_order(tagged: DataFrame, columns: list[str]) -> DataFrame:
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_mid").alias("_first"))
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    pos = F.col("_offset") + F.col("_mid") - F.col("_first")
    return joined.select(*columns, F.struct(F.col("_file").alias("file"),
                                            pos.cast("bigint").alias("pos")).alias(ORDER_COLUMN))
