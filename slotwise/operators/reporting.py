"""Performance report over the coded best-of-infeed.

Each slot is priced at one reference price and a flat imbalance penalty of
50 EUR/MWh. Slot values are shown rounded (energy to 4 places, money and kW to
2); asset and portfolio totals sum the rounded slot values, as the report does.
The one-row price is broadcast; the asset register is a dimension joined by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import asset_type_title, local_hour, round_half_up, safe_ratio, to_energy

#: Flat imbalance penalty of the report, EUR per MWh of deviation.
PENALTY_EUR_MWH = 50.0


def pair_forecast_actual(forecast: DataFrame, actual: DataFrame, actual_col: str = "best_kw") -> DataFrame:
    """Attach actual kW to each forecast row by asset and slot; a missing actual is 0."""
    keys = ["asset_id", "delivery_start"]
    act = actual.select(*keys, F.col(actual_col).alias("actual_kw"))
    return (forecast.join(act, keys, "left")
            .withColumn("actual_kw", F.coalesce("actual_kw", F.lit(0.0))))


def enrich_assets(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add asset_type, capacity_mw and asset_name from the register.

    Known assets are named ``<Type> Farm <id>``; unknown assets keep their id
    as name and get capacity 0. The type follows the id (``WND`` is wind).
    """
    reg = register.select("asset_id", F.col("capacity_mw").alias("_cap"), F.lit(True).alias("_known"))
    kind = asset_type_title("asset_id")
    return (df.join(reg, "asset_id", "left")
            .withColumn("asset_type", kind)
            .withColumn("asset_name", F.when(F.col("_known"), F.concat(kind, F.lit(" Farm "), F.col("asset_id")))
                        .otherwise(F.col("asset_id")))
            .withColumn("capacity_mw", F.coalesce("_cap", F.lit(0.0)))
            .drop("_cap", "_known"))


def slot_performance(coded: DataFrame, price: DataFrame, register: DataFrame,
                     penalty: float = PENALTY_EUR_MWH, tz: str = "Europe/Berlin") -> DataFrame:
    """Per asset and slot: energies, revenue, penalty and asset details.

    ``price`` is a one-row table with ``price_eur_mwh``.
    """
    f_mwh = to_energy("forecast_kw")
    a_mwh = to_energy("best_of_infeed_kw")
    revenue = a_mwh * F.col("_price")
    penalty_eur = F.abs(f_mwh - a_mwh) * penalty
    priced = coded.crossJoin(F.broadcast(price.select(F.col("price_eur_mwh").alias("_price"))))
    return (enrich_assets(priced, register)
            .select("asset_id", "asset_name", "delivery_start", local_hour("delivery_start", tz).alias("hour"),
                    "forecast_kw", round_half_up("best_of_infeed_kw", 2).alias("actual_kw"),
                    round_half_up(f_mwh, 4).alias("forecast_mwh"),
                    round_half_up(a_mwh, 4).alias("actual_mwh"),
                    round_half_up("_price", 2).alias("market_price_eur_mwh"),
                    round_half_up(revenue, 2).alias("revenue_eur"),
                    round_half_up(penalty_eur, 2).alias("imbalance_cost_eur"),
                    round_half_up(revenue - penalty_eur, 2).alias("net_revenue_eur"),
                    "asset_type", "capacity_mw"))


def _accuracy(f: F.Column, a: F.Column) -> F.Column:
    return F.when(f > 0, (1 - F.abs(f - a) / f) * 100).otherwise(F.lit(0.0))


def asset_performance(slots: DataFrame, period_hours: float = 24) -> DataFrame:
    """Per asset: sums of rounded slot values, accuracy and capacity factor (1 place)."""
    sums = (slots.groupBy("asset_id", "asset_name", "asset_type", "capacity_mw")
            .agg(F.sum("forecast_mwh").alias("total_forecast_mwh"),
                 F.sum("actual_mwh").alias("total_actual_mwh"),
                 F.sum("revenue_eur").alias("total_revenue_eur"),
                 F.sum("imbalance_cost_eur").alias("imbalance_cost_eur"),
                 F.sum("net_revenue_eur").alias("net_revenue_eur")))
    f, a, cap = F.col("total_forecast_mwh"), F.col("total_actual_mwh"), F.col("capacity_mw")
    cf = F.when(cap > 0, a / (cap * period_hours) * 100).otherwise(F.lit(0.0))
    return sums.select("asset_id", "asset_name", "asset_type", "capacity_mw", "total_forecast_mwh",
                       "total_actual_mwh", "total_revenue_eur", "imbalance_cost_eur", "net_revenue_eur",
                       round_half_up(_accuracy(f, a), 1).alias("forecast_accuracy_pct"),
                       round_half_up(cf, 1).alias("capacity_factor_pct"))


def portfolio_performance(slots: DataFrame, price: DataFrame, period_hours: float = 24) -> DataFrame:
    """Portfolio totals and ratios, each asset's capacity counted once (one row)."""
    per_asset = (slots.groupBy("asset_id")
                 .agg(F.max("capacity_mw").alias("cap"), F.sum("forecast_mwh").alias("f"),
                      F.sum("actual_mwh").alias("a"), F.sum("revenue_eur").alias("r"),
                      F.sum("imbalance_cost_eur").alias("i"), F.sum("net_revenue_eur").alias("n")))
    tot = per_asset.agg(F.count("*").alias("total_assets"), F.sum("cap").alias("cap"),
                        F.sum("f").alias("f"), F.sum("a").alias("a"), F.sum("r").alias("r"),
                        F.sum("i").alias("i"), F.sum("n").alias("n"))
    f, a, cap = F.coalesce(F.col("f"), F.lit(0.0)), F.coalesce(F.col("a"), F.lit(0.0)), F.col("cap")
    cf = F.when(cap > 0, a / (cap * period_hours) * 100).otherwise(F.lit(0.0))
    return (tot.crossJoin(F.broadcast(price.select("price_eur_mwh")))
            .select("total_assets", F.coalesce(cap, F.lit(0.0)).alias("total_capacity_mw"),
                    round_half_up(f, 2).alias("total_forecast_mwh"), round_half_up(a, 2).alias("total_actual_mwh"),
                    round_half_up(_accuracy(f, a), 1).alias("portfolio_accuracy_pct"),
                    round_half_up(cf, 1).alias("portfolio_capacity_factor_pct"),
                    round_half_up(F.coalesce("r", F.lit(0.0)), 2).alias("total_revenue_eur"),
                    round_half_up(F.coalesce("i", F.lit(0.0)), 2).alias("total_imbalance_cost_eur"),
                    round_half_up(F.coalesce("n", F.lit(0.0)), 2).alias("net_revenue_eur"),
                    round_half_up("price_eur_mwh", 2).alias("avg_market_price")))


def performance_kpis(slots: DataFrame, assets: DataFrame) -> DataFrame:
    """Headline figures: slot sums and unweighted means of per-asset ratios (one row)."""
    s = slots.agg(F.sum("actual_mwh").alias("total_actual_mwh"),
                  F.sum("net_revenue_eur").alias("net_revenue_eur"),
                  F.sum("imbalance_cost_eur").alias("imbalance_cost_eur"))
    m = assets.agg(F.avg("forecast_accuracy_pct").alias("mean_accuracy_pct"),
                   F.avg("capacity_factor_pct").alias("mean_capacity_factor_pct"))
    return s.crossJoin(m)


def hourly_profile(slots: DataFrame) -> DataFrame:
    """Forecast and actual energy and mean price per local hour of day."""
    return (slots.groupBy("hour")
            .agg(F.sum("forecast_mwh").alias("forecast_mwh"), F.sum("actual_mwh").alias("actual_mwh"),
                 F.avg("market_price_eur_mwh").alias("mean_price")))


def production_by_asset(slots: DataFrame) -> DataFrame:
    """Actual energy per asset with its name and type."""
    return slots.groupBy("asset_id", "asset_name", "asset_type").agg(F.sum("actual_mwh").alias("actual_mwh"))


def capacity_mix(assets: DataFrame) -> DataFrame:
    """Installed MW and its share per technology; the shares sum to 100."""
    by_type = (assets.groupBy("asset_type")
               .agg(F.sum("capacity_mw").alias("capacity_mw"), F.count("*").alias("assets")))
    total = assets.agg(F.sum("capacity_mw").alias("_total"))
    return (by_type.crossJoin(F.broadcast(total))
            .select("asset_type", "capacity_mw",
                    (safe_ratio(F.col("capacity_mw"), F.when(F.col("_total") != 0, F.col("_total"))) * 100)
                    .alias("share_pct"), "assets"))


def _lines(df: DataFrame, section: str, texts: list, id_col: str | None = None) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("line_no"), t.alias("text")) for i, t in enumerate(texts)])
    asset = F.col(id_col) if id_col else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), asset.alias("asset_id"), F.inline(rows))


def report_text(assets: DataFrame, portfolio: DataFrame, report_date=None) -> DataFrame:
    """The report as ordered text lines: overview, financials, one block per asset.

    Columns: section, asset_id, line_no, text. Lines are formatted with
    ``format_string`` on the executors.
    """
    day = F.to_date(F.lit(str(report_date))) if report_date else F.current_date()

    def num(c, fmt="%,.2f"):
        return F.format_string(fmt, F.col(c).cast("double"))

    def cat(*parts):
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    overview = _lines(portfolio, "overview", [
        cat("PORTFOLIO PERFORMANCE REPORT - ", F.date_format(day, "yyyy-MM-dd")),
        F.format_string("Total assets: %d", F.col("total_assets")),
        cat("Total capacity: ", num("total_capacity_mw"), " MW"),
        cat("Forecast energy: ", num("total_forecast_mwh"), " MWh"),
        cat("Actual energy: ", num("total_actual_mwh"), " MWh"),
        cat("Forecast accuracy: ", num("portfolio_accuracy_pct", "%.1f"), "%"),
        cat("Capacity factor: ", num("portfolio_capacity_factor_pct", "%.1f"), "%"),
    ])
    financials = _lines(portfolio, "financials", [
        cat("Revenue: EUR ", num("total_revenue_eur")),
        cat("Imbalance cost: EUR ", num("total_imbalance_cost_eur")),
        cat("Net revenue: EUR ", num("net_revenue_eur")),
        cat("Reference price: EUR ", num("avg_market_price"), "/MWh"),
    ])
    blocks = _lines(assets, "asset", [
        cat(F.col("asset_name"), " (", F.col("asset_type"), ", ", num("capacity_mw"), " MW)"),
        cat("  Forecast/actual: ", num("total_forecast_mwh"), " / ", num("total_actual_mwh"), " MWh"),
        cat("  Accuracy: ", num("forecast_accuracy_pct", "%.1f"), "%, capacity factor: ",
            num("capacity_factor_pct", "%.1f"), "%"),
        cat("  Net revenue: EUR ", num("net_revenue_eur"), " (imbalance cost EUR ",
            num("imbalance_cost_eur"), ")"),
    ], id_col="asset_id")
    return overview.unionByName(financials).unionByName(blocks)
