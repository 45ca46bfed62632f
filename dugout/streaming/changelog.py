"""An idempotent per-batch change log, the sink of the streaming jobs.

Each attempt at a micro-batch writes its changed rows to a folder of its own,
``<root>/batch_id=<n>/attempt=<id>``, complete once it holds ``_SUCCESS``. A
batch with a complete attempt is skipped, and readers take one complete
attempt per batch, so a batch replayed after a failure counts once. Readers and resolve the current row of each key as the
one from the highest batch. ``compact`` writes the resolved rows as a
snapshot; readers then read the newest snapshot and the batches after it,
so reads stay proportional to the table, not to its history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.sinks import path_exists, write_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class BatchLog:
    """Change log of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def _attempts(self, folder: str) -> list[str]:
        p, fs = _fs(self.spark, folder)
        if not fs.exists(p):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        return [f"{folder}/{n}" for n in names if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]

    def committed(self, batch_id: int) -> bool:
        return bool(self._attempts(self.batch_dir(batch_id)))

    def _write(self, df: DataFrame, folder: str, partition_by: tuple[str, ...]) -> None:
        write_table(df, f"{folder}/attempt={uuid.uuid4().hex}", partition_by)

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
        """Write a batch's rows unless that batch already committed; returns whether it wrote."""
        if self.committed(batch_id):
            return False
        self._write(df, self.batch_dir(batch_id), partition_by)
        return True

    def snapshot_dir(self, upto: int) -> str:
        return f"{self.root}/snapshot_upto={upto}"

    def _committed(self, prefix: str, after: int = -1) -> dict[int, str]:
        """The numbers above ``after`` with a complete attempt, and its folder, in order."""
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        numbers = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))
        found = {n: self._attempts(f"{self.root}/{prefix}={n}") for n in numbers if n > after}
        return {n: attempts[0] for n, attempts in found.items() if attempts}

    def latest_snapshot(self) -> int | None:
        return max(self._committed("snapshot_upto"), default=None)

    def last_batch(self) -> int | None:
        """The last committed batch, covered by a snapshot or not."""
        snap = self.latest_snapshot()
        return max(self._committed("batch_id", -1 if snap is None else snap), default=snap)

    def read(self, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Every live row (the columns of ``schema``) with its ``batch_id``, of batches up to ``upto``.

        Live rows are the latest snapshot's (tagged with the batch it covers)
        and those of committed batches after it.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
        snapshots = {n: d for n, d in self._committed("snapshot_upto").items() if upto is None or n <= upto}
        snap = max(snapshots, default=-1)
        batches = {n: d for n, d in self._committed("batch_id", snap).items() if upto is None or n <= upto}
        parts = []
        if snapshots:
            rows = self.spark.read.schema(schema).parquet(snapshots[snap])
            parts.append(rows.withColumn("batch_id", F.lit(snap).cast("int")).select(*full.fieldNames()))
        if batches:
            rows = self.spark.read.schema(full).option("basePath", self.root).parquet(*batches.values())
            parts.append(rows.select(*full.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], full)

    def _compact(self, resolve: Callable[[int], DataFrame], partition_by: tuple[str, ...]) -> int | None:
        """Write what ``resolve`` makes of all batches up to the last one as a snapshot covering them.

        The last batch is fixed first: one that commits meanwhile is neither
        read nor covered. Readers then skip the covered batches; nothing is
        deleted. Returns the last batch covered, or None when none is new.
        """
        upto = self.last_batch()
        if upto is None or upto == self.latest_snapshot():
            return None
        self._write(resolve(upto), self.snapshot_dir(upto), partition_by)
        return upto

    def current(self, schema: T.StructType, key: list[str], upto: int | None = None) -> DataFrame:
        """The newest committed row of each key."""
        rows = self.read(schema, upto)
        cols = [c for c in rows.columns if c != "batch_id"]
        payload = F.struct(*[c for c in cols if c not in key])
        return (
            rows.groupBy(*key)
            .agg(F.max_by(payload, F.col("batch_id")).alias("r"))
            .select(*key, "r.*")
            .select(*cols)
        )

    def summed(self, schema: T.StructType, key: list[str], measures: list[str], upto: int | None = None) -> DataFrame:
        """Per key, the sum of each measure over all committed batches."""
        rows = self.read(schema, upto)
        return rows.groupBy(*key).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])

    def compact_current(self, schema: T.StructType, key: list[str], partition_by: tuple[str, ...] = ()) -> int | None:
        """Snapshot the newest row of each key."""
        return self._compact(lambda upto: self.current(schema, key, upto).select(*schema.fieldNames()), partition_by)

    def compact_summed(self, schema: T.StructType, key: list[str], measures: list[str]) -> int | None:
        """Snapshot the per-key sums of the measures."""
        return self._compact(lambda upto: self.summed(schema, key, measures, upto).select(*schema.fieldNames()), ())
