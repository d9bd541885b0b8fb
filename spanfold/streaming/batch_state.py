"""What a stream carries from one micro-batch to the next: a small table in its checkpoint folder.

Each batch stores its state after its output, in a folder of its own. A replayed batch reads the state of
the batch before it, so it sees what its first attempt saw.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spanfold.session import child_dirs, path_exists


class BatchState:
    """The states of one stream under ``folder``."""

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")
        self._written: list[tuple[int, str]] = []

    def _finished(self, spark: SparkSession, batch_id: int) -> str | None:
        base = f"{self.folder}/batch_id={batch_id}"
        return next((f"{base}/{a}" for a in child_dirs(spark, base) if path_exists(spark, f"{base}/{a}/_SUCCESS")), None)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest state of an earlier batch; batches without rows store none."""
        found = self._finished(spark, batch_id - 1)
        if found is None:
            earlier = sorted((int(b.split("=")[1]) for b in child_dirs(spark, self.folder)), reverse=True)
            found = next((f for f in (self._finished(spark, b) for b in earlier if b < batch_id) if f), None)
        return spark.read.parquet(found) if found else None

    def store(self, state: DataFrame, batch_id: int) -> DataFrame:
        """Keep ``state`` for later batches, and return it as it was stored.

        Of this run's own states, only this one and the one before it are left: a replay of the batch needs that.
        """
        spark = state.sparkSession
        path = f"{self.folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        state.write.parquet(path)
        self._written.append((batch_id, path))
        jvm = spark.sparkContext._jvm
        needed = sorted({b for b, _ in self._written})[-2:]
        for _, old in [w for w in self._written if w[0] not in needed]:
            folder = jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = [w for w in self._written if w[0] in needed]
        return spark.read.schema(state.schema).parquet(path)
