"""Settlement as meter files and contract terms changed over time.

A slot's best estimate changes only when a meter file brings a new value for
it. These changes are derived once, each with the date of the file that caused
it, and everything that is a sum over slots (energy, market value, imbalance
cost, a contract's month) follows by adding up differences. So all past states
come from one pass over the data, and a new file costs no more than the slots
that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import local_date, local_month, round_half_up, to_energy
from slotwise.operators.infeed import KEY, meter_assets
from slotwise.operators.invoicing import VAT_RATE, contract_slots, fee_eur, invoice_amounts, payout_eur, priced_sums
from slotwise.operators.masterdata import CONTRACT_TERMS, contract_snapshot_rows, contracts_in_force
from slotwise.sources.grid import meter_rows

#: A best estimate that moves by less (kW) has not changed.
LEAST_CHANGE = 1e-6


def reading_history(meter_readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Final reading of each asset and slot from each file date on that named it: asset_id, delivery_start, as_of, final_kw.

    A file's value replaces those of earlier files for its meter. An asset with
    several meters has the greatest of their values. The few files that name one
    slot are compared within its row.
    """
    readings = (meter_rows(meter_readings)
                .where("value_kw is not null and metering_point_id is not null and delivery_start is not null and file_date is not null")
                .groupBy("metering_point_id", "delivery_start", "file_date").agg(F.max("value_kw").alias("kw"))
                .join(meter_assets(contracts), "metering_point_id")
                .groupBy(*KEY).agg(F.collect_list(F.struct("file_date", "metering_point_id", "kw")).alias("all")))
    dates = F.explode(F.array_distinct("all.file_date"))

    def counts(reading):
        """Whether a reading is its meter's newest by the date."""
        newer = lambda other: ((other["metering_point_id"] == reading["metering_point_id"])
                               & (other["file_date"] > reading["file_date"]) & (other["file_date"] <= F.col("as_of")))
        return (reading["file_date"] <= F.col("as_of")) & ~F.exists("all", newer)
    return (readings.select(*KEY, "all", dates.alias("as_of"))
            .select(*KEY, "as_of", F.array_max(F.transform(F.filter("all", counts), lambda r: r["kw"])).alias("final_kw")))


def infeed_changes(history: DataFrame, without_meters: DataFrame) -> DataFrame:
    """Every value that a slot's best estimate took: asset_id, delivery_start, as_of, best_kw, previous_kw.

    ``without_meters`` is the best-of-infeed without any final reading; its
    values have a null as_of. previous_kw is null where the slot had no value.
    """
    before = without_meters.select(*KEY, F.lit(None).cast("date").alias("as_of"), "best_kw")
    in_order = Window.partitionBy(*KEY).orderBy(F.col("as_of").asc_nulls_first())
    return (history.select(*KEY, "as_of", F.col("final_kw").alias("best_kw")).unionByName(before)
            .withColumn("previous_kw", F.lag("best_kw").over(in_order)))


def _energy_change() -> F.Column:
    return F.col("mwh") - F.coalesce(to_energy("previous_kw"), F.lit(0.0))


def priced_changes(slots: DataFrame, by: str | None = None) -> DataFrame:
    """What changes add to the sums of their contract months; ``slots`` are ``contract_slots`` with best and previous_kw."""
    return priced_sums(slots, _energy_change(), F.col("previous_kw").isNull(), by)


def invoice_versions(changes: DataFrame, contracts: DataFrame, vwap: DataFrame, compensation: DataFrame,
                     file_dates: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Every version of each monthly invoice: a new one whenever a file date changed its energy, amount or status.

    ``file_dates`` lists the dates (as_of) of all meter files; estimates without
    meter data count from the first of them. Returns contract_id, month, version
    (from 1), as_of, energy_mwh, net_eur, vat_eur, gross_eur, status and
    change_eur against the version before.
    """
    first = file_dates.agg(F.min("as_of").alias("first_date"))
    slots = (contract_slots(changes, contracts, vwap, compensation, keep=("as_of", "previous_kw"))
             .crossJoin(F.broadcast(first)).withColumn("as_of", F.coalesce("as_of", "first_date")).where("as_of is not null"))
    moved = priced_changes(slots, "as_of")
    by_date = Window.partitionBy("contract_id", "month").orderBy("as_of")
    sums = ("energy_mwh", "slots", "no_vwap_slots", "market_value", "redispatch_eur", "redispatch_mwh")
    states = moved.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(by_date) for c in sums}).where("slots > 0")
    invoices = (invoice_amounts(states, vat_rate, "as_of").withColumn("energy_mwh", round_half_up("energy_mwh", 3)))
    return number_versions(invoices)


def number_versions(invoices: DataFrame) -> DataFrame:
    """Versions from the states of each invoice by as_of; a state equal to the one before it is no version."""
    by_date = Window.partitionBy("contract_id", "month").orderBy("as_of")
    state = F.struct("energy_mwh", "net_eur", "status")
    return (invoices.withColumn("before", F.lag(state).over(by_date))
            .where(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
            .withColumn("version", F.row_number().over(by_date).cast("int"))
            .select("contract_id", "month", "version", "as_of", "energy_mwh", "net_eur", "vat_eur", "gross_eur", "status",
                    (F.col("net_eur") - F.lag("net_eur").over(by_date)).alias("change_eur")))


def versions_to_issue(issued: DataFrame, computed: DataFrame) -> DataFrame:
    """Versions to add to those already issued, which stay as they are.

    Only states later than an invoice's last issued version count. They are
    compared with it and numbered on from it.
    """
    keys = ["contract_id", "month"]
    last = issued.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in issued.columns if c not in keys]), "version").alias("last"))
    state = [c for c in computed.columns if c not in ("version", "change_eur")]
    later = (computed.join(last, keys, "left").where(F.col("last").isNull() | (F.col("as_of") > F.col("last.as_of")))
             .select(*state, F.coalesce("last.version", F.lit(0)).alias("offset")))
    before = (last.join(later.select(*keys).distinct(), keys, "left_semi")
              .select(*keys, *[F.col(f"last.{c}") for c in state if c not in keys], F.col("last.version").alias("offset")))
    rows = later.withColumn("issued", F.lit(False)).unionByName(before.withColumn("issued", F.lit(True)))
    numbered = number_versions(rows).join(rows.select(*keys, "as_of", "offset", "issued"), [*keys, "as_of"])
    start = F.when(F.col("offset") > 0, F.col("offset") - 1).otherwise(0)
    return (numbered.where("not issued").withColumn("version", (F.col("version") + start).cast("int")).select(*computed.columns))


def settlement_corrections(changes: DataFrame, contracts: DataFrame, vwap: DataFrame, tradeable: DataFrame,
                           prices: DataFrame) -> DataFrame:
    """What each meter file date changed in every contract month it touched: energy, payout, fee and imbalance cost.

    ``changes`` are ``infeed_changes``. Amounts are differences, so adding them
    to a settlement gives the corrected one. Amounts that lack a model, price or
    VWAP are null; a fee by capacity doesn't change.
    """
    volume = lambda kw: (F.coalesce(F.col(kw), F.lit(0.0)) - F.col("forecast_kw")) / 1000.0 * 0.25
    price = lambda v: F.when(v < 0, F.col("short_price")).otherwise(F.col("long_price"))
    cost = lambda kw: F.abs(volume(kw)) * price(volume(kw))
    moved = changes.where(F.col("as_of").isNotNull()
                          & (F.abs(F.col("best_kw") - F.coalesce("previous_kw", F.lit(0.0))) > LEAST_CHANGE))
    priced = (moved.join(tradeable.select(*KEY, "forecast_kw"), KEY, "left").join(prices, "delivery_start", "left")
              .withColumn("imbalance", F.coalesce(cost("best_kw"), F.lit(0.0)) - F.coalesce(cost("previous_kw"), F.lit(0.0))))
    slots = contract_slots(priced, contracts, vwap, keep=("as_of", "previous_kw", "imbalance"))
    sums = priced_sums(slots, _energy_change(), F.lit(True), "as_of", F.sum("imbalance").alias("imbalance_change_eur"))
    fee = F.when(F.col("fee_model") == "fixed_for_capacity", 0.0).otherwise(fee_eur())
    return sums.select("as_of", "contract_id", "month", F.col("slots").alias("changed_slots"),
                       F.col("energy_mwh").alias("energy_change_mwh"), payout_eur().alias("payout_change_eur"),
                       fee.alias("fee_change_eur"), "imbalance_change_eur")


# --- contract terms by the time they were known ----------------------------------

def terms_history(snapshots: DataFrame) -> DataFrame:
    """Every version of each contract's terms with the time over which it was the newest known (valid_from, valid_to).

    If one file lists a contract twice, each term's greatest value counts.
    """
    per_snapshot = (contract_snapshot_rows(snapshots).where("snapshot_ts is not null")
                    .groupBy("contract_id", "snapshot_ts").agg(*[F.max(c).alias(c) for c in CONTRACT_TERMS]))
    in_order = Window.partitionBy("contract_id").orderBy("snapshot_ts")
    terms = F.struct(*CONTRACT_TERMS)
    return (per_snapshot.withColumn("before", F.lag(terms).over(in_order))
            .where(F.col("before").isNull() | ~terms.eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("snapshot_ts").over(in_order))
            .withColumnsRenamed({"snapshot_ts": "valid_from", "capacity": "capacity_mw"}).drop("before"))


def terms_known(history: DataFrame, as_of) -> DataFrame:
    """The contract terms that were the newest known at ``as_of``; settling with them repeats a past settlement."""
    at = F.lit(as_of).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def renegotiation_impact(infeed: DataFrame, history: DataFrame, vwap: DataFrame) -> DataFrame:
    """Each contract month settled under every version of the contract's terms, with what the version changed.

    Slots are reduced to days before they meet the versions, and versions are
    joined to days on the asset, so a renegotiation costs a row for each day.
    One row per contract, version (valid_from) and month in which the version or
    the one before it applies to some slot.
    """
    days = (infeed.select("asset_id", "delivery_start", to_energy("best_kw").alias("mwh"))
            .join(vwap.select("delivery_start", "vwap_eur_mwh"), "delivery_start", "left")
            .groupBy("asset_id", local_date("delivery_start").alias("local_date"), local_month("delivery_start").alias("month"))
            .agg(F.sum("mwh").alias("mwh"), F.count("*").alias("n"), F.count_if(F.col("vwap_eur_mwh").isNull()).alias("unpriced"),
                 F.sum(F.col("mwh") * F.col("vwap_eur_mwh")).alias("value")))
    numbered = history.withColumn("number", F.row_number().over(Window.partitionBy("contract_id").orderBy("valid_from")))
    terms = ["contract_id", "number", "valid_from", "price_model", "price", "fee_model", "fee", "fee_percent", "capacity_mw"]
    settled = (contracts_in_force(days, numbered.select("asset_id", "contract_begin", "contract_end", *terms))
               .groupBy("month", *terms)
               .agg(F.sum("mwh").alias("energy_mwh"), F.sum("n").alias("slots"), F.sum("unpriced").alias("no_vwap_slots"),
                    F.sum("value").alias("market_value"))
               .select("contract_id", "number", "month", "energy_mwh", payout_eur().alias("payout_eur"), fee_eur().alias("fee_eur")))
    # a month counts for a version if the version before it has slots there, even if it has none itself
    months = settled.select("contract_id", "month", F.explode(F.array("number", F.col("number") + 1)).alias("number")).distinct()
    in_order = Window.partitionBy("contract_id", "month").orderBy("number")
    none = lambda c: F.when(F.col("settled"), F.col(c)).otherwise(0.0).alias(c)
    rows = (months.join(numbered.select("contract_id", "number", "valid_from"), ["contract_id", "number"])
            .join(settled.withColumn("settled", F.lit(True)), ["contract_id", "number", "month"], "left")
            .withColumn("settled", F.coalesce("settled", F.lit(False)))
            .select("contract_id", "valid_from", "month", "number", none("energy_mwh"), none("payout_eur"), none("fee_eur"))
            .withColumn("net_eur", F.col("payout_eur") - F.col("fee_eur")))
    # without a row for the version before, that version has no slots in the month and is worth 0
    before = (F.when(F.col("number") == 1, F.lit(None).cast("double"))
              .when(F.lag("number").over(in_order) == F.col("number") - 1, F.lag("net_eur").over(in_order)).otherwise(0.0))
    return rows.withColumn("change_eur", F.col("net_eur") - before).drop("number")
