"""Table store for the staging, clean, warehouse and report layers.

Every write lands in a fresh folder ``<root>/<table>/run=<run id>`` and is then
recorded in an append-only manifest ``<root>/_manifest``, one small folder per
record.  A table's current
contents are those of its latest recorded write, so

* a reload replaces what readers see, but nothing already written is deleted;
* a run that stops half way leaves its partial folders unrecorded, so readers
  keep seeing the previous complete load and a fresh run starts cleanly;
* every load of a table is kept, which makes two loads easy to compare;
* an incremental load appends a folder instead: the table is then its last
  full write together with every folder appended after it.

Pruning old runs is a retention decision left to the operator of the store.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
])

REPLACE = "replace"
APPEND = "append"


# Root folder -> table -> entries this process published, shared by every store
# on that root, and the names of their records.  As long as the manifest holds no
# other record, reading a table back needs no look into it.
_PUBLISHED: dict[str, dict[str, list[dict]]] = {}
_OWN_RECORDS: dict[str, set[str]] = {}


def new_run_id() -> str:
    """A run id that sorts in creation order."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self._writes: dict[str, int] = {}
        self._published = _PUBLISHED.setdefault(self.root, {})
        self._own_records = _OWN_RECORDS.setdefault(self.root, set())

    @classmethod
    def in_warehouse_dir(cls, spark: SparkSession, name: str = "orderhouse",
                         run_id: str | None = None) -> "TableStore":
        """A store under the session's ``spark.sql.warehouse.dir``."""
        base = spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/{name}", run_id)

    def for_new_run(self) -> "TableStore":
        """The same store, writing under a new run id."""
        return TableStore(self.spark, self.root)

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def location(self, table: str) -> str:
        """Folder of the next write of ``table`` in this run."""
        count = self._writes.get(table, 0)
        suffix = f"-{count}" if count else ""
        return f"{self.root}/{table}/run={self.run_id}{suffix}"

    def write(self, table: str, df: DataFrame, *, sort_within: list[str] | None = None) -> int:
        """Write ``df`` as the new contents of ``table``; returns the rows written."""
        path, rows = self.write_unrecorded(table, df, sort_within=sort_within)
        self._record(table, path, rows)
        return rows

    def write_unrecorded(self, table: str, df: DataFrame, *,
                         sort_within: list[str] | None = None) -> tuple[str, int]:
        """Write the data of ``table`` without making it current; see ``record``.

        Jobs that must publish several tables together (or none) write them all
        first and record them once every check has passed.
        """
        path = self.location(table)
        self._writes[table] = self._writes.get(table, 0) + 1
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        df.write.mode("errorifexists").parquet(path)
        # A Parquet count reads footers only.  (``DataFrame.observe`` would
        # save this job, but it leaves the session unserialisable for
        # Spark ML tasks that capture it.)
        return path, self.spark.read.parquet(path).count()

    def write_many_unrecorded(self, frames: dict[str, DataFrame],
                              parallelism: int = 4) -> dict[str, tuple[str, int]]:
        """Write several independent tables at once, without publishing them.

        Each write is its own Spark job, submitted from its own thread, so
        small tables do not leave the cluster idle while they run one by one.
        """
        for table in frames:
            self._writes.setdefault(table, 0)
        workers = max(1, min(parallelism, len(frames)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {t: pool.submit(self.write_unrecorded, t, df) for t, df in frames.items()}
            return {t: f.result() for t, f in futures.items()}

    def read_location(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def record(self, written: dict[str, tuple[str, int]], mode: str = REPLACE) -> None:
        """Make written tables current, in one manifest append.

        ``mode`` replace makes each folder the whole table; append adds the
        folder to the table's current contents.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entries = [(t, self.run_id, path, rows, now, mode) for t, (path, rows) in written.items()]
        # Every record is its own folder: writers in other threads or
        # processes never share an output path, and a record is visible only
        # once its files are committed.
        name = f"entry={new_run_id()}"
        self._own_records.add(name)
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode(
            "errorifexists").parquet(f"{self.manifest_path}/{name}")
        for t, path, rows, _, when, how in [(e[0], e[2], e[3], e[1], e[4], e[5]) for e in entries]:
            entry = {"table_name": t, "run_id": self.run_id, "location": path, "rows": rows,
                     "recorded_at": when, "mode": how}
            if how == APPEND and t in self._published:
                self._published[t].append(entry)
            elif how == APPEND:
                self._published.pop(t, None)
            else:
                self._published[t] = [entry]

    def _record(self, table: str, path: str, rows: int) -> None:
        self.record({table: (path, rows)})

    def _all_own(self) -> bool:
        """Whether this process wrote every record; lists the manifest without reading it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.manifest_path)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return not files.exists(path) or all(
            entry.getPath().getName() in self._own_records for entry in files.listStatus(path)
            if entry.isDirectory())

    def manifest(self) -> DataFrame | None:
        """Every recorded entry under this root, or None before the first."""
        try:
            entries = self.spark.read.parquet(self.manifest_path)
        except Exception:  # no manifest yet: nothing was ever written
            return None
        return entries.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields])

    def current(self, table: str) -> dict | None:
        """Latest manifest entry of ``table`` as a dict, or None."""
        entries = self.current_entries(table)
        return entries[-1] if entries else None

    def current_entries(self, table: str) -> list[dict]:
        """The entries that make up ``table`` now: its last full write and later appends."""
        if table in self._published and self._all_own():
            return list(self._published[table])
        manifest = self.manifest()
        if manifest is None:
            return []
        rows = [r.asDict() for r in manifest.where(F.col("table_name") == table)
                .orderBy("recorded_at", "run_id").collect()]
        start = max((i for i, r in enumerate(rows) if r["mode"] != APPEND), default=None)
        return [] if start is None else rows[start:]

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str) -> DataFrame:
        """Current contents of ``table``."""
        entries = self.current_entries(table)
        if not entries:
            raise LookupError(f"table {table!r} has never been written under {self.root}")
        return self.spark.read.parquet(*[e["location"] for e in entries])

    def append(self, table: str, df: DataFrame) -> int:
        """Add the rows of ``df`` to ``table`` without rewriting what it holds."""
        path, rows = self.write_unrecorded(table, df)
        self.record({table: (path, rows)}, mode=APPEND)
        return rows

    def history(self, table: str) -> DataFrame:
        """Every recorded write of ``table``, oldest first."""
        manifest = self.manifest()
        if manifest is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return manifest.where(F.col("table_name") == table).orderBy("recorded_at", "run_id")
