"""Master data: asset and contract registers built from repeated snapshots.

Snapshots carry their time only in the file name. The newest row per key wins
and keys missing from later snapshots persist. "Newest per key" is a max-struct
aggregate (no sort); the history uses a window partitioned by contract id, whose
partitions hold only one contract's snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import file_pattern, trim_lower

ASSET_FILE = r"^technical_data_(\d{4}-\d{2}-\d{2}T\d{6})Z\.json$"
CONTRACT_FILE = r"^asset_contracts_(\d{8}_\d{6})\.csv$"

#: Contract columns that define its terms (all but the source file and e-mail).
CONTRACT_TERMS = ["asset_id", "metering_point_id", "capacity", "technology", "contract_begin",
                  "contract_end", "price_model", "price", "fee_model", "fee", "fee_percent"]


def latest_snapshot(df: DataFrame, keys: list[str], ts_col: str, as_of=None,
                    tie_col: str | None = None) -> DataFrame:
    """One row per key from repeated snapshots: the newest (by ``ts_col``, then ``tie_col``).

    Keys missing from later snapshots keep their last row. With ``as_of``
    only snapshots taken by then count. A max-struct aggregate, so no sort.
    """
    if as_of is not None:
        df = df.filter(F.col(ts_col) <= F.lit(as_of).cast("timestamp"))
    order = [ts_col] + ([tie_col] if tie_col else [])
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("s")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"s.{c}").alias(c) for c in order + payload])


def asset_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Flattened technical-data entries with the snapshot time; entries without id skipped."""
    ta = F.col("technical_attributes")
    return (snapshots
            .filter(F.col("asset_id").isNotNull() & (F.col("asset_id") != ""))
            .select("asset_id",
                    F.to_timestamp(file_pattern("source_file", ASSET_FILE), "yyyy-MM-dd'T'HHmmss")
                    .alias("snapshot_ts"),
                    "source_file", "name", "type", "status", F.col("owner.name").alias("owner_name"),
                    F.coalesce(ta["capacity_kw"], F.lit(0.0)).alias("capacity_kw"),
                    ta["commissioning_date"].alias("commissioning_date"),
                    ta["turbine_count"].alias("turbine_count")))


def asset_register(snapshots: DataFrame) -> DataFrame:
    """Current technical data per asset: the entry of the newest snapshot listing it."""
    rows = asset_snapshot_rows(snapshots)
    payload = [c for c in rows.columns if c not in ("asset_id", "snapshot_ts", "source_file")]
    newest = F.max(F.struct("snapshot_ts", "source_file", *payload)).alias("a")
    return (rows.groupBy("asset_id").agg(newest)
            .select("asset_id", F.col("a.snapshot_ts").alias("snapshot_ts"),
                    *[F.col(f"a.{c}").alias(c) for c in payload])
            .withColumn("capacity_mw", F.col("capacity_kw") / 1000.0)
            .select("asset_id", "snapshot_ts", "name", "type", "status", "owner_name",
                    "capacity_kw", "capacity_mw", "commissioning_date", "turbine_count"))


def contract_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Contract rows with snapshot time and normalised models; e-mail dropped."""
    return (snapshots
            .filter(F.col("contract_id").isNotNull())
            .withColumn("snapshot_ts", F.to_timestamp(file_pattern("source_file", CONTRACT_FILE),
                                                      "yyyyMMdd_HHmmss"))
            .withColumn("price_model", trim_lower("price_model"))
            .withColumn("fee_model", trim_lower("fee_model"))
            .drop("email"))


def contract_register(snapshots: DataFrame) -> DataFrame:
    """Current contract register: the row of the newest snapshot listing each contract.

    Merging files one at a time in time order gives the same register as
    merging them all at once, because the rule is "newest snapshot wins".
    """
    rows = contract_snapshot_rows(snapshots)
    newest = F.max(F.struct("snapshot_ts", "source_file", *CONTRACT_TERMS)).alias("c")
    return (rows.groupBy("contract_id").agg(newest)
            .select("contract_id", F.col("c.snapshot_ts").alias("snapshot_ts"),
                    *[F.col(f"c.{c}").alias(c) for c in CONTRACT_TERMS])
            .select("contract_id", "snapshot_ts", "asset_id", "metering_point_id",
                    F.col("capacity").alias("capacity_mw"), "technology", "contract_begin",
                    "contract_end", "price_model", "price", "fee_model", "fee", "fee_percent"))


def merge_contract_register(register: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert one weekly export into an existing register (newest wins)."""
    incoming = contract_register(snapshot)
    if register is None:
        return incoming
    both = register.unionByName(incoming)
    newest = F.max(F.struct("snapshot_ts", *[c for c in incoming.columns if c not in
                                             ("contract_id", "snapshot_ts")])).alias("c")
    cols = [c for c in incoming.columns if c != "contract_id"]
    return (both.groupBy("contract_id").agg(newest)
            .select("contract_id", *[F.col(f"c.{c}").alias(c) for c in cols]))


def contract_history(snapshots: DataFrame) -> DataFrame:
    """One row per contract whenever a snapshot changes its terms, with validity.

    NULLs compare equal to NULLs; unchanged repeats add no rows.
    """
    per_snapshot = (contract_snapshot_rows(snapshots)
                    .groupBy("contract_id", "snapshot_ts")
                    .agg(F.max(F.struct(*CONTRACT_TERMS)).alias("t")))
    w = Window.partitionBy("contract_id").orderBy("snapshot_ts")
    changed = (per_snapshot.withColumn("prev", F.lag("t").over(w))
               .filter(F.col("prev").isNull() | ~F.col("t").eqNullSafe(F.col("prev"))))
    return (changed.withColumn("valid_to", F.lead("snapshot_ts").over(w))
            .select("contract_id", F.col("snapshot_ts").alias("valid_from"), "valid_to",
                    F.col("t.price_model").alias("price_model"), F.col("t.price").alias("price"),
                    F.col("t.fee_model").alias("fee_model"), F.col("t.fee").alias("fee"),
                    F.col("t.fee_percent").alias("fee_percent"),
                    F.col("t.contract_begin").alias("contract_begin"),
                    F.col("t.contract_end").alias("contract_end")))


def contracts_in_force(slots: DataFrame, contracts: DataFrame, on: str = "asset_id",
                       date_col: str = "local_date") -> DataFrame:
    """Attach the contract in force on each slot's date (end date inclusive).

    An equi-join on the asset or meter with a range condition as residual; the
    contract side is small per key, and AQE broadcasts it when its measured
    size is under the broadcast threshold.
    """
    c = contracts.alias("c")
    s = slots.alias("s")
    cond = ((F.col(f"s.{on}") == F.col(f"c.{on}"))
            & (F.col("c.contract_begin") <= F.col(f"s.{date_col}"))
            & (F.col("c.contract_end").isNull() | (F.col(f"s.{date_col}") <= F.col("c.contract_end"))))
    keep = [F.col(f"c.{x}") for x in contracts.columns if x not in slots.columns]
    return s.join(c, cond).select("s.*", *keep)


def master_data_gaps(assets: DataFrame, contracts: DataFrame, meters_with_data: DataFrame) -> DataFrame:
    """Orphans and missing links between assets, contracts and meter data."""
    asset_ids = assets.select("asset_id").distinct()
    contract_assets = contracts.select("asset_id").filter(F.col("asset_id").isNotNull()).distinct()
    contract_meters = (contracts.select("metering_point_id")
                       .filter(F.col("metering_point_id").isNotNull()).distinct())
    meters = meters_with_data.select("metering_point_id").distinct()
    no_contract = (asset_ids.join(contract_assets, "asset_id", "left_anti")
                   .select(F.lit("asset_without_contract").alias("issue"), F.col("asset_id").alias("subject_id")))
    no_asset = (contracts.join(asset_ids, "asset_id", "left_anti")
                .select(F.lit("contract_without_asset").alias("issue"), F.col("contract_id").alias("subject_id")))
    orphan_meter = (meters.join(contract_meters, "metering_point_id", "left_anti")
                    .select(F.lit("meter_without_contract").alias("issue"),
                            F.col("metering_point_id").alias("subject_id")))
    no_data = (contracts.join(meters, "metering_point_id", "left_anti")
               .select(F.lit("contract_without_meter_data").alias("issue"),
                       F.col("contract_id").alias("subject_id")))
    return no_contract.unionByName(no_asset).unionByName(orphan_meter).unionByName(no_data).distinct()


def contract_changes(snapshots: DataFrame) -> DataFrame:
    """Each contract term that differs from the contract's previous snapshot, with old and new value.

    If one snapshot lists a contract twice, each term's greatest value counts.
    Numbers are written with three decimals; ``change`` is their difference.
    """
    per_snapshot = (contract_snapshot_rows(snapshots).filter(F.col("snapshot_ts").isNotNull())
                    .groupBy("contract_id", "snapshot_ts").agg(*[F.max(c).alias(c) for c in CONTRACT_TERMS]))
    w = Window.partitionBy("contract_id").orderBy("snapshot_ts")
    terms = F.struct(*CONTRACT_TERMS)
    numbers = {f.name for f in snapshots.schema if f.dataType.typeName() == "double"}

    def change(field: str) -> F.Column:
        old, new = F.col("old")[field], F.col("new")[field]
        text = lambda x: F.when(x.isNotNull(), F.format_string("%.3f", x)) if field in numbers else x.cast("string")
        difference = new - old if field in numbers else F.lit(None).cast("double")
        return F.struct(F.lit(field).alias("field"), (~old.eqNullSafe(new)).alias("differs"), text(old).alias("old_value"),
                        text(new).alias("new_value"), difference.alias("change"))

    return (per_snapshot.select("contract_id", F.col("snapshot_ts").alias("changed_at"), terms.alias("new"),
                                F.lag("snapshot_ts").over(w).alias("previous_at"), F.lag(terms).over(w).alias("old"))
            .filter(F.col("previous_at").isNotNull())
            .select("contract_id", "changed_at", "previous_at", F.inline(F.array(*map(change, CONTRACT_TERMS))))
            .filter("differs")
            .select("contract_id", "changed_at", "field", "previous_at", "old_value", "new_value", "change"))
