"""Settlement run: every job in dependency order, resumable after a stop.

A job that finished writes a completion record listing its tables; a rerun
of the same delivery range over the same output folder skips finished jobs
and continues with the first unfinished one. Only the job order is driven from the Spark driver; each job is a
distributed Spark job over the saved upstream tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.plans.jobs import JOBS
from slotwise.session import new_run_dir
from slotwise.streaming.log import path_exists


def settlement_run(spark: SparkSession, base: str, out: str | None = None,
                   stop_after: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Run all jobs over the inputs in ``base`` into ``out``.

    ``out`` defaults to a new folder below the shared work folder.
    ``first_day`` and ``last_day`` (local delivery dates, inclusive, either may
    be open) limit the slot tables saved; a ranged run into an existing folder
    replaces only those dates. ``stop_after`` ends the run after the named job
    (used to resume later).
    Returns one row per saved table: job, table, path, status
    (``ran`` or ``skipped``).
    """
    out = (out or new_run_dir(spark, "settlement")).rstrip("/")
    run_key = f"{first_day or 'all'}_{last_day or 'all'}"
    rows = []
    for name, job in JOBS:
        marker = f"{out}/_done/{run_key}/{name}"
        if path_exists(spark, marker):
            done = spark.read.parquet(marker).collect()
            rows += [(name, r["table"], r["path"], "skipped") for r in done]
        else:
            days = None if first_day is None and last_day is None else (first_day, last_day)
            paths = job(spark, base, out, days)
            record = [(t, p) for t, p in paths.items()]
            spark.createDataFrame(record, "table string, path string").coalesce(1) \
                .write.mode("overwrite").parquet(marker)
            rows += [(name, t, p, "ran") for t, p in record]
        if stop_after == name:
            break
    return spark.createDataFrame(rows, "job string, table string, path string, status string") \
        .withColumn("out", F.lit(out))
