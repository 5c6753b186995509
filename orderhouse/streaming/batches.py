"""Exactly-once landing of micro-batches handled in ``foreachBatch``.

``foreachBatch`` may run a batch again after a failure, with the same batch id
and the same rows.  ``BatchLog`` writes each batch to a fresh folder of the
table store and publishes it under its batch id in the store's manifest; a
batch id that is already published is skipped, and a folder that was written
but never published (a crash mid-batch) is never read.  Reading the log unions
the published folders, one per batch.

``compact`` rewrites every published batch into one folder, recorded with the
highest batch id it covers; readers then take that folder plus the batches
published after it, so a long-running stream keeps its file and manifest
listings short.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.sources.store import TableStore


class BatchLog:
    """The published micro-batches of one stream."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType,
                 compact_every: int = 100):
        self.store = store
        self.name = name
        self.schema = schema
        self.compact_every = compact_every

    def _table(self, batch_id: int) -> str:
        return f"{self.name}/batch={batch_id:012d}"

    def _entries(self) -> tuple[dict | None, dict[int, str]]:
        """Latest compaction entry and the first publication of each batch id."""
        manifest = self.store.manifest()
        if manifest is None:
            return None, {}
        rows = (manifest.where(F.col("table_name").startswith(f"{self.name}/"))
                .select("table_name", "location", "recorded_at").collect())
        compacted, batches = None, {}
        for r in sorted(rows, key=lambda r: r["recorded_at"]):
            kind, _, number = r["table_name"][len(self.name) + 1:].partition("=")
            if kind == "compacted":
                if compacted is None or int(number) >= compacted["upto"]:
                    compacted = {"upto": int(number), "location": r["location"]}
            elif kind == "batch":
                batches.setdefault(int(number), r["location"])
        return compacted, batches

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Publish the rows of ``batch_id`` once; returns False when already published."""
        compacted, batches = self._entries()
        if batch_id in batches or (compacted is not None and batch_id <= compacted["upto"]):
            return False
        self.store.write(self._table(batch_id), df.select(*[f.name for f in self.schema.fields]))
        upto = compacted["upto"] if compacted else -1
        if self.compact_every and sum(1 for b in batches if b > upto) + 1 >= self.compact_every:
            self.compact()
        return True

    def locations(self) -> list[str]:
        """Folders holding every published row: the latest compaction and later batches."""
        compacted, batches = self._entries()
        upto = compacted["upto"] if compacted else -1
        later = [path for batch, path in sorted(batches.items()) if batch > upto]
        return ([compacted["location"]] if compacted else []) + later

    def read(self) -> DataFrame:
        """All published rows."""
        paths = self.locations()
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def compact(self) -> int:
        """Rewrite all published rows into one folder; returns the rows written."""
        compacted, batches = self._entries()
        if not batches:
            return 0
        upto = max(batches)
        if compacted is not None and compacted["upto"] >= upto:
            return 0
        return self.store.write(f"{self.name}/compacted={upto:012d}", self.read())
