"""Sinks for result tables.

Writes replace only what they own: an unpartitioned table replaces its own
folder, and a partitioned table replaces only the partitions present in the
data being written (dynamic partition overwrite), so a rerun over some delivery
dates leaves other dates untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | str | None = None,
                fmt: str = "parquet", keep_others: bool = True) -> str:
    """Save a result table, overwriting only the partitions it recomputes.

    Without ``keep_others`` the table's other partitions go too.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(*cols)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Save a table as CSV with a header line."""
    return write_table(df, path, fmt="csv")


def write_json(df: DataFrame, path: str) -> str:
    """Save rows as JSON Lines (one object per line)."""
    return write_table(df, path, fmt="json")


def write_text(df: DataFrame, column: str, path: str) -> str:
    """Save one string column as a text file, one line per row."""
    df.select(column).write.mode("overwrite").text(path)
    return path
