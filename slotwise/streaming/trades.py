"""Trade streams: running market VWAP and running PnL of own trades per slot.

Each batch of market trades is compared with the ids logged for its delivery
dates; those not seen before add their price and volume to the slots they cover.
So copies arriving however late add nothing, late trades still count, and
nothing is held in memory between batches. A batch is dealt to as many tasks as
its trades need, so a long backlog makes more tasks, not larger ones.

Own trade lines are de-duplicated to the lowest line number of a trade id,
which may arrive after a higher one. That replacement needs a retraction, so
each batch logs the change it makes to the slots' PnL (new counted lines in,
replaced ones out) and the PnL is the sum of those changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import covered_slots, safe_ratio
from slotwise.operators.trading import split_trades
from slotwise.sources.tables import stream_table
from slotwise.sources.trades import prepare_trades
from slotwise.streaming.log import BATCH_COL, FOLD_AFTER, ChangeLog, added_up, run_available, session_settings

_VWAP = "delivery_start timestamp, pv double, volume_mw double, trades long"
_SEEN = "trade_id long, delivery_date date"
_LINES = ("file_name string, line_no int, trade_id long, side string, delivery_start timestamp, "
          "delivery_end timestamp, volume_mw double, price_eur_mwh double, executed_at timestamp")
_DELTA = "delivery_start timestamp, pnl_eur double, priced long, trades long"
#: Market trades that one task compares, and bytes of their files that it reads.
TRADES_PER_TASK, READ_BYTES = 500_000, 16 << 20


class MarketVwapStream:
    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.log = ChangeLog(f"{self.state_dir}/vwap", _VWAP, combine=added_up("delivery_start"))
        self.seen = ChangeLog(f"{self.state_dir}/trade_ids", _SEEN, partition_by=("delivery_date",), cluster_writes=True,
                              combine=lambda df: df.groupBy("trade_id", "delivery_date").agg(F.max(BATCH_COL).alias(BATCH_COL)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new trades to their slots. Copies of a trade are alike, so they have one delivery date."""
        spark = batch.sparkSession
        trades = batch.select("trade_id", "delivery_start", "delivery_end", "volume_mw", "price_eur_mwh",
                              F.to_date("delivery_start").alias("delivery_date"))
        dates = dict(trades.groupBy("delivery_date").count().collect())
        seen = self.seen.read_or_empty(spark, before=batch_id).filter(F.col("delivery_date").isin(list(dates))).select("trade_id")
        tasks = -(-(sum(dates.values()) + seen.count()) // TRADES_PER_TASK)
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
            new = trades.dropDuplicates(["trade_id"]).persist()
            fresh = new.join(seen, "trade_id", "left_anti")
            slots = fresh.select("price_eur_mwh", "volume_mw", F.explode(covered_slots("delivery_start", "delivery_end")).alias("delivery_start"))
            self.log.write(slots.groupBy("delivery_start")
                           .agg(F.sum(F.col("price_eur_mwh") * F.col("volume_mw")).alias("pv"),
                                F.sum("volume_mw").alias("volume_mw"), F.count("*").alias("trades")), batch_id)
            self.seen.write(fresh.select("trade_id", "delivery_date"), batch_id)
            new.unpersist()

    def run(self, trades: DataFrame) -> None:
        with session_settings(trades.sparkSession, {"spark.sql.files.maxPartitionBytes": READ_BYTES}):
            run_available(trades.writeStream.foreachBatch(self.process), f"{self.state_dir}/checkpoint")
        for log in (self.log, self.seen):
            log.fold(trades.sparkSession, FOLD_AFTER)

    def table(self, spark: SparkSession) -> DataFrame:
        """Current VWAP per slot: delivery_start, vwap_eur_mwh, volume_mw, trades."""
        return (added_up("delivery_start")(self.log.read_or_empty(spark))
                .select("delivery_start", safe_ratio(F.col("pv"), F.col("volume_mw")).alias("vwap_eur_mwh"),
                        "volume_mw", "trades"))


def market_vwap_stream(spark: SparkSession, folder: str, state_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> MarketVwapStream:
    state = MarketVwapStream(state_dir)
    state.run(stream_table(spark, folder, "market_trades", glob, max_files_per_trigger))
    return state


#: Number of hash buckets the own-trade line log is partitioned into.
LINE_BUCKETS = 32


def _line_key() -> F.Column:
    """Identity that decides which lines repeat: the trade id, else the line itself."""
    return F.coalesce(F.col("trade_id").cast("string"),
                      F.concat_ws("#", F.col("file_name"), F.col("line_no").cast("string")))


def _counted(lines: DataFrame) -> DataFrame:
    """The counted line per identity: the lowest line number (then file name)."""
    cols = [c.split(" ")[0] for c in _LINES.split(", ")]
    rest = [c for c in cols if c not in ("line_no", "file_name")]
    first = F.min(F.struct("line_no", "file_name", *rest)).alias("t")
    return (lines.groupBy("key").agg(first)
            .select(*[F.col(f"t.{c}").alias(c) for c in cols]))


def _first_lines(log: DataFrame) -> DataFrame:
    """The logged row of each identity that can still count: the lowest line."""
    payload = [c for c in log.columns if c not in ("key", "bucket", "line_no", "file_name")]
    return (log.groupBy("key", "bucket").agg(F.min(F.struct("line_no", "file_name", *payload)).alias("t"))
            .select("key", "bucket", "t.*"))


def _contributions(lines: DataFrame, weight: int) -> DataFrame:
    """Per covered slot: signed revenue, non-NULL revenue count and line count, times ``weight``."""
    split = split_trades(prepare_trades(lines, dedupe=False)).filter(F.col("sign").isNotNull())
    return split.select(F.col("slot_start").alias("delivery_start"),
                        (F.col("slot_revenue_eur") * weight).alias("pnl_eur"),
                        F.when(F.col("slot_revenue_eur").isNotNull(), weight).otherwise(0).alias("priced"),
                        F.lit(weight).alias("trades"))


class OwnPnlStream:
    """Running PnL per slot, kept as an additive log of per-batch changes.

    Lines are logged in hash buckets of their identity. A micro-batch reads
    only the buckets of its own identities, from earlier batches, decides the
    counted line per identity before and after the batch, and logs the
    difference of their slot contributions. The current PnL is the sum of all
    logged differences, so it does not depend on arrival order, and a replayed
    batch rewrites the same partitions.
    """

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.lines = ChangeLog(f"{self.state_dir}/lines", f"{_LINES}, key string, bucket int",
                               partition_by=("bucket",), cluster_writes=True, combine=_first_lines)
        self.deltas = ChangeLog(f"{self.state_dir}/pnl_deltas", _DELTA, combine=added_up("delivery_start"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = [c.split(" ")[0] for c in _LINES.split(", ")]
        # The micro-batch feeds three steps; it is cached for the life of this call only.
        new = (batch.select(*cols).withColumn("key", _line_key())
               .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(LINE_BUCKETS)).cast("int"))).persist()
        buckets = [r[0] for r in new.select("bucket").distinct().collect()]
        earlier = (self.lines.read_or_empty(spark, before=batch_id)
                   .filter(F.col("bucket").isin(buckets)).drop("_batch"))
        keys = new.select("key").distinct()
        before = earlier.join(keys, "key", "left_semi")
        after = before.unionByName(new)
        delta = (_contributions(_counted(after), 1).unionByName(_contributions(_counted(before), -1))
                 .groupBy("delivery_start")
                 .agg(F.sum("pnl_eur").alias("pnl_eur"), F.sum("priced").cast("long").alias("priced"),
                      F.sum("trades").cast("long").alias("trades")))
        self.deltas.write(delta, batch_id)
        self.lines.write(new, batch_id)
        new.unpersist()

    def run(self, lines: DataFrame) -> None:
        run_available(lines.writeStream.foreachBatch(self.process), f"{self.state_dir}/checkpoint")
        for log in (self.lines, self.deltas):
            log.fold(lines.sparkSession, FOLD_AFTER)

    def table(self, spark: SparkSession) -> DataFrame:
        """Current PnL per slot: delivery_start, pnl_eur, trades (slots with trades)."""
        return (self.deltas.read_or_empty(spark).groupBy("delivery_start")
                .agg(F.sum("pnl_eur").alias("pnl_eur"), F.sum("priced").alias("priced"),
                     F.sum("trades").alias("trades"))
                .filter(F.col("trades") > 0)
                .select("delivery_start", F.when(F.col("priced") > 0, F.col("pnl_eur")).alias("pnl_eur"),
                        F.col("trades").cast("long").alias("trades")))


def own_pnl_stream(spark: SparkSession, folder: str, state_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> OwnPnlStream:
    state = OwnPnlStream(state_dir)
    state.run(stream_table(spark, folder, "own_trades", glob, max_files_per_trigger))
    return state
