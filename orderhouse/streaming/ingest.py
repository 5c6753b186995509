"""Continuous ingest of arriving extract files into a staging table.

The stream reads Parquet files as they land, with the table's declared schema
(never inferred), stores empty text and NaN as null and appends every row to
a Parquet file sink.  Progress lives in the checkpoint folder and the sink's
commit log, so a query stopped at any point resumes where it stopped on the
next start: no file is read twice and no row is written twice.  Readers of the
staging folder see only committed files (``spark.read.parquet`` honours the
sink's log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderhouse.sources.raw import RAW_SCHEMAS, normalize_missing


def read_arrivals(spark: SparkSession, landing_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` in files landing under ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_missing(reader.load(landing_dir))


def start_ingest(spark: SparkSession, landing_dir: str, table: str, staging_dir: str,
                 checkpoint_dir: str, *, available_now: bool = True,
                 processing_time: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the arriving rows of ``table`` to ``staging_dir``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running with the given trigger interval.
    """
    stream = read_arrivals(spark, landing_dir, table, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", staging_dir).option("checkpointLocation", checkpoint_dir)
              .queryName(f"ingest_{table}"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staged(spark: SparkSession, staging_dir: str, table: str) -> DataFrame:
    """The committed rows of a staging folder written by ``start_ingest``."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(staging_dir)
