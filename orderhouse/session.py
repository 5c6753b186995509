"""Spark session settings the jobs are tuned for.

The jobs only rely on standard Spark behaviour; these settings make that
behaviour explicit:

* adaptive query execution, so small dimensions are broadcast from measured
  sizes, shuffle partitions are coalesced and skewed join partitions (one hot
  customer or product) are split at run time;
* a UTC session zone, because purchase times are zone-less ``timestamp_ntz``;
* ANSI mode stays on: parsing uses ``try_cast`` where bad input is expected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Split a hot key's partition even when that costs an extra shuffle later:
    # one account or product may hold a large share of all lines.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderhouse",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Dense key numbering cuts lineage with reliable checkpoints, which must live
    on storage every executor can reach.  The folder is the session's
    ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``); when the
    session names none, a ``_checkpoints`` folder under the session's
    ``spark.sql.warehouse.dir`` is used, since the warehouse folder is shared
    storage by definition.  The library never picks a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def saved_columns(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as Parquet, which takes a fraction of the room of checkpointed rows."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/columns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, and read from there.

    For results that several later steps read: each of them would otherwise run
    the whole plan again, and a lost executor costs a read only.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
