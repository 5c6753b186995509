"""Small helpers the operators share."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.session import checkpoint_dir


def share_code(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the driver did.

    Executors on other machines need it installed or passed with ``--py-files``.
    """
    folder = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, folder]))


def keep(df: DataFrame, eager: bool = True) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there.

    Results that several later steps read are computed once, and a lost executor
    costs a read, not the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def set_aside(columns: list[str]) -> tuple[list[Column], list[Column]]:
    """Columns that an operator only carries: under neutral names, and back under their own.

    So a caller's column may have the name of one that the operator uses itself.
    """
    names = [f"in_{i}" for i in range(len(columns))]
    return ([F.col(c).alias(n) for c, n in zip(columns, names)],
            [F.col(n).alias(c) for c, n in zip(columns, names)])
