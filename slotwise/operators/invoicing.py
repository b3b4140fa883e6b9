"""Invoices and redispatch compensation.

Two invoices exist. The *flat* invoice prices each asset's energy at a
technology tariff (wind 45 EUR/MWh with a 2.0 fee, solar 50 with 2.5) and adds
redispatch event payouts. The *monthly* invoice follows the contracts: payout by
price model (fixed price or market VWAP), fee by fee model (per MWh, per MW of
capacity, or a percentage of market value), plus redispatch compensation.

Energy is aggregated per asset or per contract and month *before* joining
tariffs or events, so events can never multiply production rows. Our readings
of open points: the capacity fee is EUR per MW per month and not prorated, and
market value is summed per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import local_date, local_month, round_half_up, to_energy
from slotwise.operators.masterdata import contracts_in_force

#: Value-added tax rate of the invoices.
VAT_RATE = 0.19
#: Flat-invoice default tariffs in EUR/MWh: (price, fee) for wind and for solar.
WIND_TARIFF = (45.0, 2.0)
SOLAR_TARIFF = (50.0, 2.5)


def known_assets(asset_snapshots: DataFrame) -> DataFrame:
    """Distinct non-empty asset ids of the technical-data snapshots."""
    return (asset_snapshots.select("asset_id")
            .filter(F.col("asset_id").isNotNull() & (F.col("asset_id") != "")).distinct())


def tariff_table(assets: DataFrame, overrides: DataFrame) -> DataFrame:
    """Default tariff per known asset, with price and fee overridden independently.

    ``overrides`` holds one row per asset (asset_id, price, fee); overrides for
    unknown assets are ignored.
    """
    wind = F.col("asset_id").contains("WND")
    return (assets.join(overrides, "asset_id", "left")
            .select("asset_id",
                    F.coalesce("price", F.when(wind, WIND_TARIFF[0]).otherwise(SOLAR_TARIFF[0]))
                    .alias("price_eur_mwh"),
                    F.coalesce("fee", F.when(wind, WIND_TARIFF[1]).otherwise(SOLAR_TARIFF[1]))
                    .alias("fee_eur_mwh")))


def redispatch_payout(events: DataFrame, latest: DataFrame, hours: float = 0.25) -> DataFrame:
    """Per asset: forecast energy of each event slot times the event's price.

    ``payout_eur`` is NULL when some event slot has no forecast.
    """
    fc = latest.select("asset_id", "delivery_start", "forecast_kw")
    return (events.join(fc, ["asset_id", "delivery_start"], "left")
            .groupBy("asset_id")
            .agg(F.count("*").alias("event_slots"),
                 F.count_if(F.col("forecast_kw").isNull()).alias("unpriced_slots"),
                 F.sum(to_energy("forecast_kw", hours) * F.col("compensation_price")).alias("_p"))
            .withColumn("payout_eur", F.when(F.col("unpriced_slots") == 0, F.coalesce("_p", F.lit(0.0))))
            .drop("_p"))


def invoice_totals(df: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Add total_net, vat and total_gross; each money column rounded to 2 places.

    Every rounded value is computed from unrounded inputs.
    """
    net = F.col("base_payout") - F.col("fees") + F.col("redispatch_payout")
    others = [c for c in df.columns if c not in ("base_payout", "fees", "redispatch_payout")]
    return df.select(*others,
                     round_half_up("base_payout", 2).alias("base_payout"),
                     round_half_up("fees", 2).alias("fees"),
                     round_half_up("redispatch_payout", 2).alias("redispatch_payout"),
                     round_half_up(net, 2).alias("total_net"),
                     round_half_up(net * vat_rate, 2).alias("vat"),
                     round_half_up(net * (1 + vat_rate), 2).alias("total_gross"))


def flat_invoices(tariffs: DataFrame, infeed: DataFrame, payouts: DataFrame, invoice_date,
                  hours: float = 0.25, vat_rate: float = VAT_RATE) -> DataFrame:
    """One flat invoice per known asset, including assets without production."""
    production = infeed.groupBy("asset_id").agg(F.sum(to_energy("best_kw", hours)).alias("production_mwh"))
    date = F.to_date(F.lit(str(invoice_date))) if invoice_date is not None else F.current_date()
    base = (tariffs.join(production, "asset_id", "left")
            .join(payouts.select("asset_id", "event_slots", "payout_eur"), "asset_id", "left")
            .select("asset_id", date.alias("invoice_date"),
                    F.coalesce("production_mwh", F.lit(0.0)).alias("production_mwh"),
                    (F.coalesce("production_mwh", F.lit(0.0)) * F.col("price_eur_mwh")).alias("base_payout"),
                    (F.coalesce("production_mwh", F.lit(0.0)) * F.col("fee_eur_mwh")).alias("fees"),
                    F.when(F.col("event_slots").isNull(), F.lit(0.0)).otherwise(F.col("payout_eur"))
                    .alias("redispatch_payout")))
    return invoice_totals(base, vat_rate).select(
        "asset_id", "invoice_date", "production_mwh", "base_payout", "fees", "redispatch_payout",
        "total_net", "vat", "total_gross")


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Invoice count, total gross and mean gross (one row)."""
    return invoices.agg(F.count("*").alias("invoices"), F.sum("total_gross").alias("total_gross"),
                        F.avg("total_gross").alias("mean_gross"))


# --- redispatch compensation --------------------------------------------------

def redispatch_compensation(curtailed: DataFrame, latest: DataFrame, prices: DataFrame,
                            hours: float = 0.25) -> DataFrame:
    """Per curtailed asset slot: latest forecast MWh times that slot's price.

    ``curtailed`` holds asset_id, metering_point_id, delivery_start; the price
    table is keyed by slot.
    """
    fc = latest.select("asset_id", "delivery_start", "forecast_kw")
    price = prices.select("delivery_start", "price_eur_mwh")
    return (curtailed.join(fc, ["asset_id", "delivery_start"], "left")
            .join(price, "delivery_start", "left")
            .select("asset_id", "metering_point_id", "delivery_start",
                    to_energy("forecast_kw", hours).alias("forecast_mwh"), "price_eur_mwh",
                    (to_energy("forecast_kw", hours) * F.col("price_eur_mwh")).alias("compensation_eur")))


def redispatch_claims(compensation: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Lines of the invoice to the grid operator: one for each unbroken curtailment of a metering point within a month.

    Slots without a price or forecast aren't claimed yet, but don't break a
    curtailment; unpriced_slots counts them. Amounts come from unrounded ones.
    """
    of_asset = Window.partitionBy("metering_point_id", "asset_id", "month").orderBy("delivery_start")
    run = F.unix_seconds("delivery_start") - 900 * F.row_number().over(of_asset)
    net, forecast = F.col("net"), F.coalesce(F.sum(F.when(F.col("compensation_eur").isNotNull(), F.col("forecast_mwh"))), F.lit(0.0))
    return (compensation.withColumn("month", local_month("delivery_start")).withColumn("run", run)
            .groupBy("metering_point_id", "asset_id", "month", "run")
            .agg(F.min("delivery_start").alias("curtailed_from"),
                 (F.max("delivery_start") + F.expr("INTERVAL 15 MINUTES")).alias("curtailed_to"), F.count("*").alias("slots"),
                 F.count_if(F.col("compensation_eur").isNull()).alias("unpriced_slots"), forecast.alias("forecast_mwh"),
                 F.sum("compensation_eur").alias("net"))
            .select("metering_point_id", "asset_id", "month", "curtailed_from", "curtailed_to", "slots", "unpriced_slots", "forecast_mwh",
                    F.when(F.col("forecast_mwh") != 0, net / F.col("forecast_mwh")).alias("unit_net_eur"),
                    round_half_up(net, 2).alias("net_eur"), round_half_up(net * vat_rate, 2).alias("vat_eur"),
                    round_half_up(net * (1 + vat_rate), 2).alias("gross_eur")))


def curtailed_energy(compensation: DataFrame, infeed: DataFrame, hours: float = 0.25) -> DataFrame:
    """Per asset: curtailed slots, forecast energy lost, energy still metered, compensation."""
    finals = infeed.select("asset_id", "delivery_start", "final_kw")
    return (compensation.join(finals, ["asset_id", "delivery_start"], "left")
            .groupBy("asset_id")
            .agg(F.count("*").alias("curtailed_slots"),
                 F.coalesce(F.sum("forecast_mwh"), F.lit(0.0)).alias("forecast_mwh"),
                 F.count("final_kw").alias("metered_slots"),
                 F.coalesce(F.sum(to_energy("final_kw", hours)), F.lit(0.0)).alias("metered_mwh"),
                 F.sum("compensation_eur").alias("compensation_eur")))


# --- contract invoices ----------------------------------------------------------

def contract_slots(infeed: DataFrame, contracts: DataFrame, vwap: DataFrame,
                   compensation: DataFrame | None = None, tz: str = "Europe/Berlin",
                   hours: float = 0.25, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each best-of-infeed slot with its contract in force, month, MWh and market VWAP.

    ``vwap`` is the market VWAP per slot (delivery_start, vwap_eur_mwh).
    ``keep`` names further columns of ``infeed`` to carry along.
    """
    slots = infeed.select("asset_id", "delivery_start", *keep, to_energy("best_kw", hours).alias("mwh"),
                          local_date("delivery_start", tz).alias("local_date"),
                          local_month("delivery_start", tz).alias("month"))
    if compensation is not None:
        comp = compensation.select("asset_id", "delivery_start", F.col("compensation_eur").alias("redispatch"),
                                   F.when(F.col("compensation_eur").isNotNull(), F.col("forecast_mwh")).alias("redispatch_mwh"))
        slots = slots.join(comp, ["asset_id", "delivery_start"], "left")
    else:
        slots = slots.withColumns(dict.fromkeys(("redispatch", "redispatch_mwh"), F.lit(None).cast("double")))
    terms = contracts.select("contract_id", "asset_id", "contract_begin", "contract_end", "capacity_mw",
                             "price_model", "price", "fee_model", "fee", "fee_percent")
    v = vwap.select("delivery_start", F.col("vwap_eur_mwh").alias("vwap"))
    return (contracts_in_force(slots, terms)
            .join(v, "delivery_start", "left"))


def priced_sums(slots: DataFrame, mwh: F.Column, counted: F.Column, by: str | None = None, *more: F.Column) -> DataFrame:
    """Additive sums per contract and month, from which payout and fees follow.

    ``mwh`` is each row's energy, and ``counted`` tells which rows stand for a
    slot; with changes instead of slots, both differ. ``by`` divides the sums
    further. The contract's asset and terms depend on the contract alone (one
    register row per contract), so grouping by them adds no groups.
    """
    terms = ["asset_id", "price_model", "price", "fee_model", "fee", "fee_percent", "capacity_mw"]
    once = lambda c: F.coalesce(F.sum(F.when(counted, F.col(c))), F.lit(0.0)).alias(f"{c}_sum")
    return (slots.groupBy("contract_id", "month", *terms, *([by] if by else []))
            .agg(F.sum(mwh).alias("energy_mwh"), F.count_if(counted).alias("slots"),
                 F.count_if(counted & F.col("vwap").isNull()).alias("no_vwap_slots"),
                 F.sum(mwh * F.col("vwap")).alias("market_value"), once("redispatch"), once("redispatch_mwh"), *more)
            .withColumnsRenamed({"redispatch_sum": "redispatch_eur", "redispatch_mwh_sum": "redispatch_mwh"}))


def contract_month_sums(slots: DataFrame) -> DataFrame:
    """Sums of each contract month's slots."""
    return priced_sums(slots, F.col("mwh"), F.lit(True))


def payout_eur() -> F.Column:
    """Payout under the price model from a contract month's sums; NULL when a price or VWAP is missing."""
    model = F.col("price_model")
    return (F.when(model == "fixed", F.col("energy_mwh") * F.col("price"))
            .when((model == "market") & (F.col("no_vwap_slots") == 0), F.col("market_value")))


def fee_eur() -> F.Column:
    """Marketing fee under the fee model from a contract month's sums; NULL when a fee or VWAP is missing."""
    model = F.col("fee_model")
    return (F.when(model == "fixed_as_produced", F.col("energy_mwh") * F.col("fee"))
            .when(model == "fixed_for_capacity", F.col("capacity_mw") * F.col("fee"))
            .when((model == "percent_of_market") & (F.col("no_vwap_slots") == 0),
                  F.col("market_value") * F.col("fee_percent") / 100.0))


def contract_payout(slots: DataFrame) -> DataFrame:
    """Payout per contract and month by price model; NULL when any slot is unpriced."""
    model = F.col("price_model")
    unpriced = (F.when((model == "fixed") & F.col("price").isNotNull(), 0).when(model == "market", F.col("no_vwap_slots"))
                .otherwise(F.col("slots")))
    return contract_month_sums(slots).select("contract_id", "month", "price_model", "energy_mwh",
                                             unpriced.cast("long").alias("unpriced_slots"), payout_eur().alias("payout_eur"))


def contract_fees(slots: DataFrame) -> DataFrame:
    """Marketing fee per contract and month under its fee model (not rounded)."""
    return contract_month_sums(slots).select("contract_id", "month", "fee_model", fee_eur().alias("fee_eur"))


def monthly_invoices(slots: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """One invoice per contract and month: payout, fee, redispatch, VAT and gross.

    A needed but missing price, fee or VWAP sets status ``unpriced`` and leaves
    the money columns NULL.
    """
    return invoice_amounts(contract_month_sums(slots), vat_rate)


def invoice_amounts(sums: DataFrame, vat_rate: float = VAT_RATE, *keep: str) -> DataFrame:
    """Invoices from the sums of contract months; see ``monthly_invoices``."""
    inv = sums.withColumns({"payout_eur": payout_eur(), "fee_eur": fee_eur()})
    ok = F.col("payout_eur").isNotNull() & F.col("fee_eur").isNotNull()
    net = F.col("payout_eur") - F.col("fee_eur") + F.col("redispatch_eur")

    def money(c):
        return F.when(ok, round_half_up(c, 2))
    return inv.select("contract_id", "asset_id", "month", *keep, "energy_mwh",
                      money(F.col("payout_eur")).alias("payout_eur"),
                      money(F.col("fee_eur")).alias("fee_eur"),
                      money(F.col("redispatch_eur")).alias("redispatch_eur"),
                      money(net).alias("net_eur"), money(net * vat_rate).alias("vat_eur"),
                      money(net * (1 + vat_rate)).alias("gross_eur"),
                      F.when(ok, "ok").otherwise("unpriced").alias("status"))


def invoice_lines(slots: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Payout, fee and redispatch lines of each monthly invoice: quantity, unit net amount, net, VAT and gross.

    All amounts come from unrounded ones, so the lines add up to the invoice. A
    line that lacks a price, fee or VWAP has no amounts; the others keep theirs.
    """
    by_capacity = F.coalesce(F.col("fee_model") == "fixed_for_capacity", F.lit(False))

    def line(name: str, quantity: F.Column, unit: F.Column, net: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("line"), quantity.alias("quantity"), unit.alias("unit"), net.alias("net"))

    mwh = F.lit("MWh")
    lines = F.array(
        line("payout", F.col("energy_mwh"), mwh, F.col("payout_eur")),
        line("fee", F.when(by_capacity, F.col("capacity_mw")).otherwise(F.col("energy_mwh")),
             F.when(by_capacity, "MW").otherwise(mwh), -F.col("fee_eur")),
        line("redispatch", F.col("redispatch_mwh"), mwh, F.col("redispatch_eur")))
    net = F.col("net")
    return (contract_month_sums(slots).withColumns({"payout_eur": payout_eur(), "fee_eur": fee_eur()})
            .select("contract_id", "month", F.inline(lines))
            .select("contract_id", "month", "line", "quantity", "unit",
                    F.when(F.col("quantity") != 0, net / F.col("quantity")).alias("unit_net_eur"),
                    round_half_up(net, 2).alias("net_eur"), round_half_up(net * vat_rate, 2).alias("vat_eur"),
                    round_half_up(net * (1 + vat_rate), 2).alias("gross_eur")))


def contract_margins(slots: DataFrame) -> DataFrame:
    """What the marketer earns per contract and month: market value, less payout and imbalance cost, plus the fee.

    ``slots`` are ``contract_slots`` that carry their imbalance cost (cost_eur).
    Only slots with a market VWAP count; unpriced_slots counts the others. A
    missing model, price, fee or capacity leaves its amount and the margin NULL.
    """
    priced = F.col("vwap").isNotNull()
    sums = (priced_sums(slots, F.when(priced, F.col("mwh")), F.lit(True), None,
                        F.coalesce(F.sum(F.when(priced, F.col("cost_eur"))), F.lit(0.0)).alias("imbalance_eur"))
            .withColumns({"energy_mwh": F.coalesce("energy_mwh", F.lit(0.0)), "market_value": F.coalesce("market_value", F.lit(0.0)),
                          "unpriced_slots": F.col("no_vwap_slots"), "no_vwap_slots": F.lit(0)})
            .withColumns({"payout_eur": payout_eur(), "fee_eur": fee_eur()}))
    return sums.select("contract_id", "month", "energy_mwh", "unpriced_slots", F.col("market_value").alias("market_value_eur"),
                       "payout_eur", "fee_eur", "imbalance_eur",
                       (F.col("market_value") - F.col("payout_eur") + F.col("fee_eur") - F.col("imbalance_eur")).alias("margin_eur"))
