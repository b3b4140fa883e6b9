"""Declared schemas of the landed input tables; nothing is inferred on read."""

from pyspark.sql import types as T

_TS = T.TimestampType()
_D = T.DoubleType()
_S = T.StringType()

FORECAST_ENVELOPES = T.StructType([
    T.StructField("key", T.StructType([
        T.StructField("asset_id", _S), T.StructField("type_id", _S)])),
    T.StructField("column_ids", T.ArrayType(_S)),
    T.StructField("units", T.ArrayType(_S)),
    T.StructField("values", T.ArrayType(T.ArrayType(_D))),
    T.StructField("fetched_at", _TS),
])

LIVE_FILES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("key", T.StructType([
        T.StructField("asset_id", _S), T.StructField("entity_id", _S)])),
    T.StructField("values", T.ArrayType(T.ArrayType(_D))),
    T.StructField("arrived_at", _TS),
])

METER_READINGS = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("delivery_start", _S),
    T.StructField("value_kw", _D),
])

REDISPATCH_FLAGS = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("delivery_start", _S),
    T.StructField("delivery_end", _S),
    T.StructField("is_redispatched", T.IntegerType()),
])

COMPENSATION_PRICES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("delivery_start", _S),
    T.StructField("delivery_end", _S),
    T.StructField("price_eur_mwh", _D),
])

IMBALANCE_PRICES = T.StructType([
    T.StructField(name, _S) for name in (
        "file_name", "datum", "zeitzone", "von", "bis", "datenkategorie",
        "datentyp", "einheit", "rebap_unterdeckt", "rebap_ueberdeckt")
])

ASSET_SNAPSHOTS = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("asset_id", _S),
    T.StructField("name", _S),
    T.StructField("type", _S),
    T.StructField("status", _S),
    T.StructField("owner", T.StructType([T.StructField("name", _S)])),
    T.StructField("location", T.StructType([
        T.StructField("latitude", _D), T.StructField("longitude", _D),
        T.StructField("timezone", _S)])),
    T.StructField("technical_attributes", T.StructType([
        T.StructField("capacity_kw", _D),
        T.StructField("commissioning_date", T.DateType()),
        T.StructField("panel_type", _S),
        T.StructField("tracking_type", _S),
        T.StructField("turbine_model", _S),
        T.StructField("turbine_count", T.IntegerType()),
        T.StructField("hub_height_meters", T.IntegerType())])),
])

CONTRACT_SNAPSHOTS = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("contract_id", _S),
    T.StructField("asset_id", _S),
    T.StructField("metering_point_id", _S),
    T.StructField("capacity", _D),
    T.StructField("technology", _S),
    T.StructField("contract_begin", T.DateType()),
    T.StructField("contract_end", T.DateType()),
    T.StructField("price_model", _S),
    T.StructField("price", _D),
    T.StructField("fee_model", _S),
    T.StructField("fee", _D),
    T.StructField("fee_percent", _D),
    T.StructField("email", _S),
])

OWN_TRADES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("side", _S),
    T.StructField("delivery_start", _TS),
    T.StructField("delivery_end", _TS),
    T.StructField("volume_mw", _D),
    T.StructField("price_eur_mwh", _D),
    T.StructField("executed_at", _TS),
])

MARKET_TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("delivery_start", _TS),
    T.StructField("delivery_end", _TS),
    T.StructField("product", _S),
    T.StructField("volume_mw", _D),
    T.StructField("price_eur_mwh", _D),
    T.StructField("executed_at", _TS),
    T.StructField("published_at", _TS),
])

PUBLIC_TRADE_EXPORTS = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("delivery_start", _TS),
    T.StructField("delivery_end", _TS),
    T.StructField("volume_mw", _D),
    T.StructField("price_eur_mwh", _D),
    T.StructField("executed_at", _TS),
])

TARIFF_OVERRIDES = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("asset_id", _S),
    T.StructField("price", _D),
    T.StructField("fee", _D),
])

REDISPATCH_EVENTS = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("asset_id", _S),
    T.StructField("delivery_start", _S),
    T.StructField("compensation_price", _D),
])

#: Landed table name -> declared schema.
TABLES = {
    "forecast_envelopes": FORECAST_ENVELOPES,
    "live_files": LIVE_FILES,
    "meter_readings": METER_READINGS,
    "redispatch_flags": REDISPATCH_FLAGS,
    "compensation_prices": COMPENSATION_PRICES,
    "imbalance_prices": IMBALANCE_PRICES,
    "asset_snapshots": ASSET_SNAPSHOTS,
    "contract_snapshots": CONTRACT_SNAPSHOTS,
    "own_trades": OWN_TRADES,
    "market_trades": MARKET_TRADES,
    "public_trade_exports": PUBLIC_TRADE_EXPORTS,
    "tariff_overrides": TARIFF_OVERRIDES,
    "redispatch_events": REDISPATCH_EVENTS,
}

_SLOT = "asset_id string, delivery_start timestamp, "
#: Saved tables that later jobs read -> schema. A range without data saves no files, so a read can't rely on them.
RESULTS = {
    "forecast_points": _SLOT + "type_id string, delivery_end timestamp, version timestamp, forecast_kw double, fetched_at timestamp",
    "asset_forecast": _SLOT + "delivery_end timestamp, version timestamp, forecast_kw double",
    "samples": _SLOT + "file_name string, kw double",
    "resampled": _SLOT + "mean_kw double, samples long",
    "asset_infeed": _SLOT + "asset_type string, forecast_kw double, measured_kw double, best_of_infeed_kw double, data_source string",
    "portfolio_infeed": ("delivery_start timestamp, portfolio_forecast_kw double, portfolio_measured_kw double, "
                         "portfolio_best_of_infeed_kw double, assets_contributing long"),
    "best_of_infeed": _SLOT + ("final_kw double, live_kw double, forecast_kw double, is_curtailed boolean, best_kw double, "
                               "data_source string"),
    "prepared_trades": ("file_name string, line_no int, trade_id long, side_norm string, sign int, delivery_start timestamp, "
                        "delivery_end timestamp, hours double, volume_mw double, price_eur_mwh double, signed_volume_mw double, "
                        "revenue_eur double, book_id string, executed_at timestamp"),
    "tape": ("trade_id long, delivery_start timestamp, delivery_end timestamp, product string, volume_mw double, "
             "price_eur_mwh double, executed_at timestamp, published_at timestamp, delay_s double, delivery_date date"),
    "vwap": "delivery_start timestamp, vwap_eur_mwh double, volume_mw double, trades long",
    "imbalance_cost": _SLOT + ("forecast_kw double, actual_kw double, volume_mwh double, price_eur_mwh double, price_source string, "
                               "cost_eur double"),
    "slot_performance": _SLOT + ("asset_name string, asset_type string, capacity_mw double, forecast_kw double, actual_kw double, "
                                 "forecast_mwh double, actual_mwh double, market_price_eur_mwh double, revenue_eur double, "
                                 "imbalance_cost_eur double, net_revenue_eur double, hour int"),
    "compensation": _SLOT + "metering_point_id string, forecast_mwh double, price_eur_mwh double, compensation_eur double",
}
