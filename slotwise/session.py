"""Session helpers: time zone pinning and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Zone used for local days, months and hours of the German market.
MARKET_TZ = "Europe/Berlin"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All instants are stored and compared in UTC; local calendar values are
    derived explicitly with ``from_utc_timestamp``, which assumes a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, state and saved stage tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    (a local session, as in tests) is a fresh temporary folder created and
    registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="slotwise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
