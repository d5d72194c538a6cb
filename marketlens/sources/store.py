"""A folder of Parquet tables written as immutable snapshots.

Each write goes to ``<root>/<table>/<run_id>/``; a run becomes visible only when its
manifest is written last to ``<root>/_published/<run_id>.json``. Readers take the newest
published run, so a rerun or a restart after a failure replaces what readers see without
ever deleting earlier output, and a run that stopped partway is never read.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Snapshot writer and reader of named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root
        self.run_id = run_id or new_run_id()
        self.written: dict[str, dict] = {}
        #: Folders that this process wrote through this store.
        self.made: set[str] = set()

    def path(self, table: str, run_id: str | None = None) -> str:
        return os.path.join(self.root, table, run_id or self.run_id)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              counts: dict | None = None) -> int:
        """Write ``df`` as this run's copy of ``table`` and return its row count.

        The count, and any extra ``counts`` (name -> aggregate column), are observed while
        writing, so the table is not computed twice; extra counts land in ``self.counts``.
        """
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [c.alias(n) for n, c in (counts or {}).items()]
        writer = df.observe(obs, *metrics).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self.made.add(self.path(table))
        writer.parquet(self.path(table))
        got = obs.get
        rows = int(got["rows"])
        self.counts = {n: int(got[n] or 0) for n in (counts or {})}
        self.written[table] = {"path": self.path(table), "rows": rows}
        return rows

    def register(self, table: str, path: str, rows: int) -> None:
        """Publish an existing folder of this run (such as one partition) as ``table``."""
        self.written[table] = {"path": path, "rows": rows}

    def discard_unused(self, older: "TableStore") -> None:
        """Delete the folders that ``older`` made in this process and that no table of this run uses."""
        used = tuple(f"{entry['path']}/" for entry in self.written.values())
        for path in sorted(older.made):
            if not any(entry.startswith(f"{path}/") for entry in used):
                jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
                older.made.discard(path)

    def read_staged(self, table: str, schema: str | None = None) -> DataFrame:
        """This run's copy of ``table``, readable before the run is published.

        An empty partition has no folder; with ``schema`` it reads as an empty table.
        """
        entry = self.written[table]
        if entry["rows"] == 0 and schema is not None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(entry["path"])

    def publish(self, notes: dict | None = None) -> None:
        """Make this run's tables the current ones, by writing its manifest last.

        ``notes`` are kept in the manifest, so they change together with the tables.
        """
        manifest = json.dumps({"run_id": self.run_id, "tables": self.written, "notes": notes or {}}, sort_keys=True)
        folder = os.path.join(self.root, "_published")
        self._write_text(os.path.join(folder, f"{self.run_id}.json"), manifest)

    def _write_text(self, path: str, text: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(hadoop_conf)
        out = fs.create(jpath, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _published_manifests(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_published"))
        fs = folder.getFileSystem(hadoop_conf)
        if not fs.exists(folder):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(folder)
                      if str(s.getPath().getName()).endswith(".json"))

    def current(self) -> dict:
        """The newest published manifest."""
        manifests = self._published_manifests()
        if not manifests:
            raise FileNotFoundError(f"no published tables under {self.root}")
        text = "\n".join(self.spark.read.text(manifests[-1]).toPandas()["value"])
        return json.loads(text)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The current published copy of ``table`` (empty with ``schema`` when it has no rows)."""
        entry = self.current()["tables"][table]
        if entry["rows"] == 0 and schema is not None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(entry["path"])
