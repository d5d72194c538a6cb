"""An exactly-once micro-batch sink for ``foreachBatch``.

Each micro-batch is written to a fresh attempt folder, and the batch counts only once an
empty commit marker naming that attempt (``_commits/<batch>-<attempt>``) exists. A batch
replayed after a restart finds its marker and is skipped; an attempt that died before
committing is simply never read. Nothing is ever deleted, so a restart cannot lose or double
a row. A streaming query runs one batch at a time, so a batch has at most one marker.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class CommittedBatches:
    """Micro-batch outputs under ``root``, readable once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> dict[int, str]:
        folder = self._path(os.path.join(self.root, "_commits"))
        if not self._fs.exists(folder):
            return {}
        found = {}
        for status in self._fs.listStatus(folder):
            batch, attempt = str(status.getPath().getName()).split("-", 1)
            found[int(batch)] = attempt
        return found

    def _attempt_path(self, batch_id: int, attempt: str) -> str:
        return os.path.join(self.root, f"batch={batch_id:020d}", attempt)

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._commits()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch unless it is already committed."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(self._attempt_path(batch_id, attempt))
        marker = self._path(os.path.join(self.root, "_commits", f"{batch_id:020d}-{attempt}"))
        self._fs.create(marker, False).close()

    def paths(self, before: int | None = None) -> list[str]:
        """Committed attempt folders, optionally only of batches before ``before``."""
        return [self._attempt_path(b, a) for b, a in sorted(self._commits().items())
                if before is None or b < before]

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Committed batches as one DataFrame (empty with ``schema`` when none)."""
        paths = self.paths(before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
