"""Batch-partitioned change logs used as idempotent upsert targets.

Each micro-batch writes its rows into its own ``_batch=<id>`` partition with
dynamic partition overwrite. Replaying a batch after a failure rewrites the
same partition, so the sink is exactly-once together with the stream's
checkpoint. Readers resolve the current row per key from the log with an
aggregate that does not depend on the order batches arrived in.

A log whose rows can be merged is folded now and then: all batches so far are
combined into a base, and later batches go to a new folder beside it. A base
counts once Spark has marked it as complete, so readers switch to it in one step
and a fold that was stopped halfway changes nothing. Folded batches stay on disk
until the operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
#: Batches after which a stream folds its logs when it stops.
FOLD_AFTER = 50
#: Files a task writes at the same time; up to so many, it need not sort its rows by file in memory.
OPEN_FILES = 32


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Change settings of the session for a while."""
    former = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in former.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []


class ChangeLog:
    """An append-only, batch-partitioned table at ``path``.

    ``combine`` merges logged rows into fewer that mean the same to readers, now
    and together with later batches; it allows the log to be folded.
    """

    def __init__(self, path: str, schema: str | None = None, partition_by: tuple[str, ...] = (),
                 cluster_writes: bool = False, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.cluster_writes = cluster_writes
        self.combine = combine

    def _folded(self, spark: SparkSession) -> tuple[int, str] | None:
        """Last batch of the newest complete base, and its folder."""
        names = _children(spark, f"{self.path}.folded") if self.combine else []
        complete = [(int(name.split("-")[0]), f"{self.path}.folded/{name}") for name in names
                    if path_exists(spark, f"{self.path}.folded/{name}/base/_SUCCESS")]
        return max(complete, default=None)

    def _batches(self, spark: SparkSession) -> str:
        """Folder of the batches that no base holds yet."""
        folded = self._folded(spark)
        return f"{folded[1]}/later" if folded else self.path

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.partition_by and self.cluster_writes:
            # few files for each partition value: worth a shuffle when a batch spans many
            # values; Spark splits those that hold many rows
            df = df.hint("rebalance", *self.partition_by)
        with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES}):
            (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.partition_by, BATCH_COL).parquet(self._batches(df.sparkSession)))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All logged rows, or those of batches before ``before``; None when empty."""
        folded = self._folded(spark)
        df = spark.read.parquet(f"{folded[1]}/base") if folded else None
        batches = f"{folded[1]}/later" if folded else self.path
        if path_exists(spark, batches):
            later = spark.read.parquet(batches)
            df = later if df is None else df.unionByName(later)
        if df is not None and before is not None:
            df = df.filter(F.col(BATCH_COL) < before)
        return df

    def read_or_empty(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        df = self.read(spark, before)
        if df is None:
            if self.schema is None:
                raise ValueError(f"no rows logged at {self.path}")
            return spark.createDataFrame([], f"{self.schema}, {BATCH_COL} long")
        return df

    def fold(self, spark: SparkSession, after: int = 1) -> bool:
        """Combine all batches into a new base, if at least ``after`` of them lie beside the present one.

        No batch may be written meanwhile. Returns whether there was a fold.
        """
        folded, last = self._folded(spark), self.next_batch(spark) - 1
        if last - (folded[0] if folded else -1) < after:
            return False
        writer = self.combine(self.read(spark)).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}.folded/{last}-{uuid.uuid4().hex}/base")
        return True

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Row of the highest batch per key (for logs of recomputed rows)."""
        return newest_batch(*keys)(self.read_or_empty(spark)).drop(BATCH_COL)

    def next_batch(self, spark: SparkSession) -> int:
        """One more than the last batch with rows."""
        folded, batches = self._folded(spark), self._batches(spark)
        top = spark.read.parquet(batches).agg(F.max(BATCH_COL)).first()[0] if path_exists(spark, batches) else None
        return int(top) + 1 if top is not None else folded[0] + 1 if folded else 0


def newest_batch(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Combines a log of recomputed rows: per key, the row of the highest batch."""

    def combine(df: DataFrame) -> DataFrame:
        payload = [c for c in df.columns if c not in keys and c != BATCH_COL]
        best = F.max_by(F.struct(*payload), F.col(BATCH_COL)).alias("r")
        return (df.groupBy(*keys).agg(best, F.max(BATCH_COL).alias(BATCH_COL))
                .select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload], BATCH_COL))
    return combine


def added_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Combines a log of changes: per key, their sums."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in df.columns if c not in (*keys, BATCH_COL)],
                                     F.max(BATCH_COL).alias(BATCH_COL))
    return combine


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over all available input, then stop (restartable)."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
