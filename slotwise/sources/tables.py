"""Read landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.schemas import TABLES
from slotwise.session import prepare


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    """Hadoop's file status of a path, or None if there is nothing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(hadoop_path) if store.exists(hadoop_path) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def landed_table(spark: SparkSession, base: str, name: str) -> str:
    """``base``, after checking that it holds table ``name``; a stream over nothing would end without an error."""
    if _status(spark, table_path(base, name)) is None:
        raise FileNotFoundError(table_path(base, name))
    return base


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one landed table ``<base>/<name>.parquet``."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` arriving in ``folder``.

    If ``<folder>/<name>.parquet`` is itself a folder, its part files are read.
    Otherwise ``glob`` selects files of ``folder`` (default ``<name>*.parquet``).
    Files are taken in arrival order, ``max_files_per_trigger`` at a time.
    """
    prepare(spark)
    if glob is None and is_folder(spark, table_path(folder, name)):
        folder, glob = table_path(folder, name), "*.parquet"
    reader = (spark.readStream.schema(TABLES[name])
              .option("pathGlobFilter", glob or f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
