"""Production figures separated by asset owner, so that each can be given their own and nobody else's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import local_date, to_energy
from slotwise.operators.masterdata import asset_snapshot_rows


def asset_owners(snapshots: DataFrame) -> DataFrame:
    """Owner of each listed asset by the newest file that lists it: asset_id, owner_name, reason.

    Without exactly one owner there, owner_name is null and reason says why:
    no_owner (missing or blank) or several_owners. Names compare exactly.
    """
    named = F.when(F.col("owner_name").rlike(r"\S"), F.col("owner_name"))
    newest = F.max(F.struct("snapshot_ts", "first", "last")).alias("n")
    one = F.col("n.first") == F.col("n.last")
    return (asset_snapshot_rows(snapshots).groupBy("asset_id", "snapshot_ts")
            .agg(F.min(named).alias("first"), F.max(named).alias("last"))
            .groupBy("asset_id").agg(newest)
            .select("asset_id", F.when(one, F.col("n.first")).alias("owner_name"),
                    F.when(F.col("n.first").isNull(), "no_owner").when(~one, "several_owners").alias("reason")))


def owner_production(infeed: DataFrame, owners: DataFrame) -> DataFrame:
    """Daily production of each asset that has one owner: no contract terms, no personal data.

    Slots are summed per asset and day before they meet the owners.
    """
    days = (infeed.groupBy("asset_id", local_date("delivery_start").alias("local_date"))
            .agg(F.count("*").alias("slots"), F.sum(to_energy("best_kw")).alias("energy_mwh"),
                 F.count_if(F.col("data_source") == "final").alias("metered_slots"),
                 F.count_if(F.col("is_curtailed")).alias("curtailed_slots")))
    return (days.join(owners.where("owner_name is not null").select("asset_id", "owner_name"), "asset_id")
            .select("owner_name", "asset_id", "local_date", "slots", "energy_mwh", "metered_slots", "curtailed_slots"))


def withheld_assets(infeed: DataFrame, owners: DataFrame) -> DataFrame:
    """Assets with production that belong in no package, with the reason and their energy."""
    energy = infeed.groupBy("asset_id").agg(F.sum(to_energy("best_kw")).alias("energy_mwh"))
    return (energy.join(owners, "asset_id", "left").where("owner_name is null")
            .select("asset_id", F.coalesce("reason", F.lit("not_listed")).alias("reason"), "energy_mwh"))


def package_id() -> F.Column:
    """Folder name of an owner's package; it is short and safe whatever the owner's name holds."""
    return F.substring(F.sha2("owner_name", 256), 1, 16)
