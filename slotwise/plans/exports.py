"""Keep the public trade tape current while the exchange's export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import local_date
from slotwise.session import prepare, work_dir
from slotwise.sources import trades as src_tr
from slotwise.sources.sinks import write_table
from slotwise.sources.tables import is_folder
from slotwise.streaming.log import ChangeLog

_VERSIONS = ("trade_id long, newest struct<exported_at timestamp, file_name string, line_no int, delivery_start timestamp, "
             "delivery_end timestamp, volume_mw double, price_eur_mwh double, executed_at timestamp>, "
             "first_exported_at timestamp, files array<string>")


def merge_exports(spark: SparkSession, exports: DataFrame, out: str) -> dict:
    """Merge newly arrived export lines into the tape saved in ``out``, and keep the lines that are no valid trade.

    Files merged before are passed over, so a repeated merge changes nothing,
    and the order in which files arrive doesn't matter. Only delivery dates
    with new or amended trades are written again. Returns {table: path}.
    """
    prepare(spark)
    work_dir(spark)
    log, merged = ChangeLog(f"{out}/versions", _VERSIONS), ChangeLog(f"{out}/merged_files", "file_name string")
    batch, tape_path = merged.next_batch(spark), f"{out}/tape"
    new = exports.join(merged.read_or_empty(spark).select("file_name").distinct(), "file_name", "left_anti").select(*exports.columns)
    log.write(src_tr.export_versions(new), batch)
    seen = log.read_or_empty(spark)
    arrived = seen.where(F.col("_batch") == batch).select("trade_id")
    versions = seen.join(arrived, "trade_id", "left_semi")
    trades = src_tr.public_tape(src_tr.newest_versions(versions))
    if is_folder(spark, tape_path):
        touched = versions.select(local_date("newest.delivery_start").alias("delivery_date")).distinct()
        others = (spark.read.parquet(tape_path).join(touched, "delivery_date", "left_semi")
                  .join(arrived, "trade_id", "left_anti"))
        trades = trades.unionByName(others)
    # cut loose from the folder that is written
    write_table(trades.checkpoint(), tape_path, partition_by="delivery_date")
    rejected = ChangeLog(f"{out}/rejected_lines")
    rejected.write(src_tr.rejected_export_lines(new), batch)
    merged.write(new.select("file_name").distinct(), batch)
    return {"tape": tape_path, "rejected_lines": rejected.path}
