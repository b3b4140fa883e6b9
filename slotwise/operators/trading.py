"""Trading operators over own trades and the public tape.

Interval trades (hour products) are expanded to the quarter-hour slots they
cover with ``explode(sequence(...))`` and then equi-joined or grouped by slot;
this replaces a range join, which Catalyst would run as a nested loop.
VWAP and PnL are kept as sums until the last step so partial aggregation
applies. A delivery hour holding a large share of the tape is therefore
combined map-side before the shuffle on slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import (asset_type_coded, covered_slots, local_date, local_hour, local_month, position_label,
                                safe_ratio, to_energy)

# --- own trades -------------------------------------------------------------


def split_trades(prepared: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """One row per trade line and covered quarter-hour slot.

    MW and price are unchanged; ``slot_revenue_eur`` is recomputed per slot
    (``sign * MW * price * slot hours``), so slot revenues of a trade sum to its
    duration-weighted revenue.
    """
    hours = slot_minutes / 60.0
    return (prepared.select("file_name", "line_no", "trade_id", "sign", "volume_mw", "price_eur_mwh",
                            F.explode(covered_slots("delivery_start", "delivery_end", slot_minutes))
                            .alias("slot_start"))
            .withColumn("slot_revenue_eur",
                        F.col("sign") * F.col("volume_mw") * F.col("price_eur_mwh") * hours)
            .select("file_name", "line_no", "trade_id", "slot_start", "sign", "volume_mw",
                    "price_eur_mwh", "slot_revenue_eur"))


def _vwap_sums(price: str = "price_eur_mwh", volume: str = "volume_mw"):
    return (F.sum(F.col(price) * F.col(volume)).alias("_pv"), F.sum(volume).alias("_v"))


def trading_by_book(prepared: DataFrame, by: str = "book_id") -> DataFrame:
    """Per trading book: revenue, net volume, trades, total volume and VWAP."""
    pv, v = _vwap_sums()
    return (prepared.groupBy(by)
            .agg(F.coalesce(F.sum("revenue_eur"), F.lit(0.0)).alias("revenue_eur"),
                 F.coalesce(F.sum("signed_volume_mw"), F.lit(0.0)).alias("net_volume_mw"),
                 F.count("trade_id").alias("num_trades"),
                 F.sum("volume_mw").alias("total_volume_mw"), pv, v)
            .withColumn("vwap_eur_mwh", safe_ratio(F.col("_pv"), F.col("_v")))
            .drop("_pv", "_v"))


def trading_totals(prepared: DataFrame) -> DataFrame:
    """Portfolio totals; an unknown side counts only in rows, total volume and VWAP."""
    pv, v = _vwap_sums()
    return (prepared.agg(F.coalesce(F.sum("revenue_eur"), F.lit(0.0)).alias("total_revenue_eur"),
                         F.count("*").alias("total_trades"),
                         F.sum("signed_volume_mw").alias("net_traded_volume_mw"), pv, v,
                         F.count_if(F.col("side_norm") == "buy").alias("buy_trades"),
                         F.count_if(F.col("side_norm") == "sell").alias("sell_trades"),
                         F.sum("volume_mw").alias("total_volume_mw"))
            .withColumn("portfolio_vwap", safe_ratio(F.col("_pv"), F.col("_v")))
            .select("total_revenue_eur", "total_trades", "net_traded_volume_mw", "portfolio_vwap",
                    "buy_trades", "sell_trades", "total_volume_mw"))


def trading_by_side(prepared: DataFrame) -> DataFrame:
    """Buy, sell and net revenue and per-side volume; an absent side gives 0."""
    def side_sum(col: str, side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side_norm") == side, F.col(col))), F.lit(0.0))
    return (prepared.agg(side_sum("revenue_eur", "sell").alias("sell_revenue_eur"),
                         side_sum("revenue_eur", "buy").alias("buy_revenue_eur"),
                         side_sum("volume_mw", "sell").alias("sell_volume_mw"),
                         side_sum("volume_mw", "buy").alias("buy_volume_mw"))
            .withColumn("net_revenue_eur", F.col("sell_revenue_eur") + F.col("buy_revenue_eur"))
            .select("sell_revenue_eur", "buy_revenue_eur", "net_revenue_eur",
                    "sell_volume_mw", "buy_volume_mw"))


def trades_by_hour(prepared: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Buy and sell trade counts per local delivery hour, zero-filled."""
    return (prepared.filter(F.col("side_norm").isin("buy", "sell") & F.col("delivery_start").isNotNull())
            .groupBy(local_hour("delivery_start", tz).alias("hour"))
            .agg(F.count_if(F.col("side_norm") == "buy").alias("buy_trades"),
                 F.count_if(F.col("side_norm") == "sell").alias("sell_trades")))


def price_histogram(prepared: DataFrame, bins: int = 20) -> DataFrame:
    """Trade counts in ``bins`` equal-width price bins between min and max price.

    The bounds are a one-row aggregate broadcast to every task; the maximum
    price falls in the last bin, and with min = max every row is in bin 1.
    Empty bins appear with 0 (the bin table has ``bins`` rows).
    """
    priced = prepared.filter(F.col("price_eur_mwh").isNotNull())
    bounds = priced.agg(F.min("price_eur_mwh").alias("lo"), F.max("price_eur_mwh").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("price_eur_mwh") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = (priced.crossJoin(F.broadcast(bounds)).groupBy(bin_of.alias("bin"))
              .agg(F.count("*").alias("trades")))
    grid = (bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("lower", F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                        .otherwise(F.col("lo") + (F.col("bin") - 1) * width))
            .withColumn("upper", F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                        .otherwise(F.col("lo") + F.col("bin") * width)))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce("trades", F.lit(0)).cast("long").alias("trades")))


def pnl_series(split: DataFrame) -> DataFrame:
    """Signed revenue per slot over every signed trade covering it."""
    return (split.filter(F.col("sign").isNotNull())
            .groupBy(F.col("slot_start").alias("delivery_start"))
            .agg(F.sum("slot_revenue_eur").alias("pnl_eur"), F.count("*").alias("trades")))


def vwap_series(split: DataFrame, signed: bool = False, time_col: str = "slot_start") -> DataFrame:
    """Volume-weighted price per slot.

    With ``signed`` the traded value is signed (sells positive, buys negative)
    and divided by the unsigned volume, a literal "revenue over volume".
    """
    value = F.col("price_eur_mwh") * F.col("volume_mw") * (F.col("sign") if signed else F.lit(1))
    return (split.groupBy(F.col(time_col).alias("delivery_start"))
            .agg(F.sum(value).alias("_pv"), F.sum("volume_mw").alias("volume_mw"),
                 F.count("*").alias("trades"))
            .withColumn("vwap_eur_mwh", safe_ratio(F.col("_pv"), F.col("volume_mw")))
            .select("delivery_start", "vwap_eur_mwh", "volume_mw", "trades"))


def mean_price_by_delivery(prepared: DataFrame) -> DataFrame:
    """Unweighted mean own-trade price per delivery start."""
    return (prepared.groupBy("delivery_start")
            .agg(F.avg("price_eur_mwh").alias("mean_price_eur_mwh"), F.count("*").alias("trades")))


def reference_price(prepared: DataFrame, default: float = 50.0) -> DataFrame:
    """One report price: the mean price at the earliest delivery start, else ``default``."""
    means = mean_price_by_delivery(prepared)
    first = means.agg(F.min_by("mean_price_eur_mwh", "delivery_start").alias("p"),
                      F.count("*").alias("n"))
    return first.select(
        F.when(F.col("n") > 0, F.col("p")).otherwise(F.lit(default)).cast("double").alias("price_eur_mwh"),
        (F.col("n") > 0).alias("using_trades"))


def book_positions(books: DataFrame) -> DataFrame:
    """Net position of each book: Long (net selling), Short or Balanced."""
    return books.select("book_id", "net_volume_mw", position_label("net_volume_mw").alias("position"))


def rank_books(books: DataFrame) -> DataFrame:
    """Books by revenue, highest first, ties by book id (one row per book)."""
    w = Window.orderBy(F.desc("revenue_eur"), F.asc("book_id"))
    return books.select(F.row_number().over(w).cast("int").alias("rank"), "book_id",
                        "revenue_eur", "num_trades")


def trading_highlights(books: DataFrame) -> DataFrame:
    """Book with the most revenue and book with the most trades; ties to the smaller id."""
    top = F.min(F.struct(-F.col("revenue_eur"), F.col("book_id"), F.col("revenue_eur")).alias("r"))
    busy = F.min(F.struct(-F.col("num_trades"), F.col("book_id"), F.col("num_trades")).alias("n"))
    return (books.agg(top.alias("r"), busy.alias("n"))
            .select(F.col("r.book_id").alias("top_revenue_book"),
                    F.col("r.revenue_eur").alias("top_revenue_eur"),
                    F.col("n.book_id").alias("busiest_book"),
                    F.col("n.num_trades").alias("busiest_trades")))


def open_position(tradeable: DataFrame, split: DataFrame) -> DataFrame:
    """Per slot: tradeable forecast energy, energy sold, and the open remainder."""
    fc = (tradeable.groupBy("delivery_start")
          .agg(F.sum(F.col("forecast_kw") / 1000.0 * 0.25).alias("forecast_mwh"))
          .withColumn("sold_mwh", F.lit(None).cast("double")))
    sold = (split.filter(F.col("sign").isNotNull())
            .groupBy(F.col("slot_start").alias("delivery_start"))
            .agg(F.sum(F.col("sign") * F.col("volume_mw") * 0.25).alias("sold_mwh"))
            .withColumn("forecast_mwh", F.lit(None).cast("double")))
    return (fc.unionByName(sold).groupBy("delivery_start")
            .agg(F.coalesce(F.sum("forecast_mwh"), F.lit(0.0)).alias("forecast_mwh"),
                 F.coalesce(F.sum("sold_mwh"), F.lit(0.0)).alias("sold_mwh"))
            .withColumn("open_mwh", F.col("forecast_mwh") - F.col("sold_mwh")))


def pnl_vwap(split_own: DataFrame, split_market: DataFrame) -> DataFrame:
    """PnL and own VWAP per slot beside the market VWAP of the same slot.

    One row per slot covered by an own trade. The market side is aggregated
    per slot first (a table bounded by the number of slots) and then joined.
    """
    own = (split_own.groupBy(F.col("slot_start").alias("delivery_start"))
           .agg(F.sum(F.when(F.col("sign").isNotNull(), F.col("slot_revenue_eur"))).alias("pnl_eur"),
                F.sum(F.col("price_eur_mwh") * F.col("volume_mw")).alias("_pv"),
                F.sum("volume_mw").alias("_v"))
           .withColumn("own_vwap", safe_ratio(F.col("_pv"), F.col("_v"))))
    market = vwap_series(split_market).select("delivery_start", F.col("vwap_eur_mwh").alias("market_vwap"))
    return (own.join(market, "delivery_start", "left")
            .select("delivery_start", F.coalesce("pnl_eur", F.lit(0.0)).alias("pnl_eur"), "own_vwap",
                    "market_vwap", (F.col("own_vwap") - F.col("market_vwap")).alias("spread")))


def trade_slippage(prepared: DataFrame, market: DataFrame) -> DataFrame:
    """Own trade price against the market VWAP of the same product, in EUR.

    Positive when selling above or buying below market.
    """
    product_vwap = (market.groupBy("delivery_start", "delivery_end")
                    .agg(F.sum(F.col("price_eur_mwh") * F.col("volume_mw")).alias("_pv"),
                         F.sum("volume_mw").alias("_v"))
                    .withColumn("market_vwap", safe_ratio(F.col("_pv"), F.col("_v")))
                    .filter(F.col("market_vwap").isNotNull())
                    .select("delivery_start", "delivery_end", "market_vwap"))
    own = prepared.filter(F.col("sign").isNotNull() & F.col("delivery_end").isNotNull())
    return (own.join(product_vwap, ["delivery_start", "delivery_end"])
            .select("file_name", "line_no", "trade_id", "market_vwap",
                    (F.col("sign") * (F.col("price_eur_mwh") - F.col("market_vwap"))
                     * F.col("volume_mw") * F.col("hours")).alias("slippage_eur")))


# --- public tape --------------------------------------------------------------

def split_market(market: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Distinct market trades expanded to the slots they cover."""
    return market.select("trade_id", "price_eur_mwh", "volume_mw",
                         F.explode(covered_slots("delivery_start", "delivery_end", slot_minutes))
                         .alias("slot_start"))


def product_liquidity(market: DataFrame) -> DataFrame:
    """Trade count, volume, VWAP, price range and trading window per product."""
    return (market.groupBy("delivery_start", "product")
            .agg(F.count("*").alias("trades"), F.sum("volume_mw").alias("volume_mw"),
                 F.sum(F.col("price_eur_mwh") * F.col("volume_mw")).alias("_pv"),
                 F.min("price_eur_mwh").alias("min_price"), F.max("price_eur_mwh").alias("max_price"),
                 F.min("executed_at").alias("first_exec"), F.max("executed_at").alias("last_exec"))
            .withColumn("vwap_eur_mwh", safe_ratio(F.col("_pv"), F.col("volume_mw")))
            .select("delivery_start", "product", "trades", "volume_mw", "vwap_eur_mwh",
                    "min_price", "max_price", "first_exec", "last_exec"))


def market_price_quantiles(market: DataFrame, tz: str = "Europe/Berlin",
                           accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per local day and product.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group is
    combined map-side; relative rank error is at most ``1 / accuracy``.
    """
    q = F.percentile_approx("price_eur_mwh", [0.1, 0.5, 0.9], accuracy)
    return (market.groupBy(local_date("delivery_start", tz).alias("local_date"), "product")
            .agg(F.count("*").alias("trades"), q.alias("q"))
            .select("local_date", "product", "trades", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def distinct_trades_approx(market_raw: DataFrame, tz: str = "Europe/Berlin", rsd: float = 0.007) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct trade ids per local day.

    ``rsd`` 0.007 gives a sketch of 2^15 registers (standard error about 0.6%),
    a fixed-size, mergeable state per day whatever the number of trades.
    """
    return (market_raw.groupBy(local_date("delivery_start", tz).alias("local_date"))
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("trade_id", rsd).alias("approx_trades")))


def intraday_indices(tape: DataFrame) -> DataFrame:
    """Prices of each traded product shortly before delivery: VWAP of the last hour and last three hours, last price.

    ``tape`` holds each trade once. Trades at or after the start of delivery don't count.
    """
    before = F.col("executed_at") < F.col("delivery_start")

    def last_hours(hours: int) -> list[F.Column]:
        inside = before & (F.col("executed_at") >= F.col("delivery_start") - F.expr(f"INTERVAL {hours} HOURS"))
        volume = F.coalesce(F.sum(F.when(inside, F.col("volume_mw"))), F.lit(0.0))
        value = F.sum(F.when(inside, F.col("price_eur_mwh") * F.col("volume_mw")))
        return [F.when(volume != 0, value / volume).alias(f"vwap_{hours}h"), volume.alias(f"volume_{hours}h_mw")]

    last = F.max(F.when(before, F.struct("executed_at", "trade_id", "price_eur_mwh")))
    return (tape.groupBy("delivery_start", "product")
            .agg(*last_hours(1), *last_hours(3), last["price_eur_mwh"].alias("last_price")))


def round_trip_pnl(prepared: DataFrame) -> DataFrame:
    """Per slot, what re-trading earned (realised) and what the energy left over is worth at trade prices (open).

    Sells and buys are paired first in, first out. As the pairs always take the
    earliest energy of both sides, their gain is the value of the first matched
    MWh sold less that of the first matched MWh bought, and no pairs are built.
    """
    lines = (prepared.filter(F.col("sign").isNotNull() & (F.col("volume_mw") > 0) & F.col("price_eur_mwh").isNotNull())
             .select("sign", "executed_at", "file_name", "line_no", "price_eur_mwh", (F.col("volume_mw") * 0.25).alias("mwh"),
                     F.explode(covered_slots("delivery_start", "delivery_end")).alias("delivery_start")))
    in_turn = (Window.partitionBy("delivery_start", "sign").orderBy(F.col("executed_at").asc_nulls_last(), "file_name", "line_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    slot = Window.partitionBy("delivery_start")
    side = lambda sign: F.coalesce(F.sum(F.when(F.col("sign") == sign, F.col("mwh"))).over(slot), F.lit(0.0))
    matched = F.greatest(F.lit(0.0), F.least("mwh", F.col("matched_mwh") - F.col("before")))
    value = F.col("sign") * F.col("price_eur_mwh")
    return (lines.withColumn("before", F.coalesce(F.sum("mwh").over(in_turn), F.lit(0.0)))
            .withColumns({"sold_mwh": side(1), "bought_mwh": side(-1)})
            .withColumn("matched_mwh", F.least("sold_mwh", "bought_mwh")).withColumn("paired", matched)
            .groupBy("delivery_start")
            .agg(*[F.first(c).alias(c) for c in ("sold_mwh", "bought_mwh", "matched_mwh")],
                 F.sum(value * F.col("paired")).alias("realised_eur"), F.sum(value * (F.col("mwh") - F.col("paired"))).alias("open_eur"))
            .select("delivery_start", "sold_mwh", "bought_mwh", "matched_mwh", "realised_eur",
                    (F.col("sold_mwh") - F.col("bought_mwh")).alias("open_mwh"), "open_eur"))


def capture_prices(infeed: DataFrame, vwap: DataFrame) -> DataFrame:
    """Market value of each asset's output per month, against its technology and the average price.

    Only slots with a market price count. ``base_price`` is the plain mean of the
    month's slot prices. A price of no energy is NULL.
    """
    prices = vwap.filter(F.col("vwap_eur_mwh").isNotNull()).select("delivery_start", F.col("vwap_eur_mwh").alias("price"))
    base = prices.groupBy(local_month("delivery_start").alias("month")).agg(F.avg("price").alias("base_price"))
    negative = lambda c: F.coalesce(F.sum(F.when(F.col("price") < 0, c)), F.lit(0.0))
    value = F.col("mwh") * F.col("price")
    months = (infeed.select("asset_id", "delivery_start", to_energy("best_kw").alias("mwh")).join(prices, "delivery_start")
              .groupBy("asset_id", local_month("delivery_start").alias("month"))
              .agg(F.sum("mwh").alias("energy_mwh"), F.sum(value).alias("market_value_eur"),
                   negative(F.col("mwh")).alias("negative_mwh"), negative(value).alias("negative_value_eur"))
              .withColumn("technology", asset_type_coded("asset_id")))
    peers = Window.partitionBy("technology", "month")
    per_mwh = lambda worth, energy: F.when(energy > 0, worth / energy)
    return (months.join(base, "month")
            .withColumns({"capture_price": per_mwh(F.col("market_value_eur"), F.col("energy_mwh")),
                          "technology_price": per_mwh(F.sum("market_value_eur").over(peers), F.sum("energy_mwh").over(peers))})
            .withColumn("capture_rate", F.when(F.col("base_price") > 0, F.col("capture_price") / F.col("base_price")))
            .select("asset_id", "month", "technology", "energy_mwh", "market_value_eur", "capture_price", "technology_price",
                    "base_price", "capture_rate", "negative_mwh", "negative_value_eur"))
