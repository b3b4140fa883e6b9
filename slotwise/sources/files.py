"""Readers of the raw input files, producing the landed-table shapes.

Each reader takes a folder (or glob) of one kind of file and returns a
DataFrame with the columns of the corresponding landed table, so every
operator works the same on raw files and on landed Parquet. File names come
from the ``_metadata`` column of Spark's file sources; receipt times come from
the file modification time. Multi-line JSON cannot be split, so parallelism
comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.schemas import (
    ASSET_SNAPSHOTS,
    CONTRACT_SNAPSHOTS,
    FORECAST_ENVELOPES,
    LIVE_FILES,
    REDISPATCH_EVENTS,
    TARIFF_OVERRIDES,
)
from slotwise.session import prepare


def _nothing_at(spark: SparkSession, path: str) -> bool:
    """Whether no file or folder matches a path, which may be a glob."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is None or len(found) == 0


def _file() -> F.Column:
    return F.col("_metadata.file_name")


def _mtime() -> F.Column:
    return F.col("_metadata.file_modification_time")


def _fields(schema: T.StructType, drop: tuple[str, ...]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in drop])


def _json_records(spark: SparkSession, path: str, record: T.StructType) -> DataFrame:
    """Files holding one JSON object or a list of objects; one row per object."""
    raw = spark.read.text(path, wholetext=True).select("value", _file().alias("file_name"),
                                                                   _mtime().alias("mtime"))
    parsed = F.from_json("value", T.ArrayType(record))
    return raw.select("file_name", "mtime", F.explode_outer(parsed).alias("r"))


def read_forecast_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Forecast responses (one JSON envelope per file) as ``forecast_envelopes``."""
    prepare(spark)
    rec = _fields(FORECAST_ENVELOPES, ("fetched_at",))
    rows = _json_records(spark, path, rec)
    return rows.select(*[F.col(f"r.{f.name}").alias(f.name) for f in rec.fields], F.col("mtime").alias("fetched_at"))


def read_live_measurement_files(spark: SparkSession, path: str) -> DataFrame:
    """Live files (an object or a list of objects) as ``live_files``.

    A file that is not valid JSON yields one row with NULL key and values, so
    the audit reports it instead of the reader failing.
    """
    prepare(spark)
    rec = _fields(LIVE_FILES, ("file_name", "arrived_at"))
    rows = _json_records(spark, path, rec)
    return rows.select("file_name", F.col("r.key").alias("key"), F.col("r.values").alias("values"),
                       F.col("mtime").alias("arrived_at"))


def _csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    prepare(spark)
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
          .option("sep", sep).option("mode", "PERMISSIVE").csv(path))
    return df.select("*", _file().alias("file_name"))


def read_meter_files(spark: SparkSession, path: str) -> DataFrame:
    """Final production files (``delivery_start, <meter> kW`` by position) as ``meter_readings``."""
    schema = T.StructType([T.StructField("delivery_start", T.StringType()),
                           T.StructField("value_kw", T.DoubleType())])
    return _csv(spark, path, schema).select("file_name", "delivery_start", "value_kw")


def read_flag_files(spark: SparkSession, path: str) -> DataFrame:
    """Redispatch flag files as ``redispatch_flags``."""
    schema = T.StructType([T.StructField("delivery_start", T.StringType()),
                           T.StructField("delivery_end", T.StringType()),
                           T.StructField("is_redispatched", T.IntegerType())])
    return _csv(spark, path, schema).select("file_name", "delivery_start", "delivery_end", "is_redispatched")


def read_compensation_files(spark: SparkSession, path: str) -> DataFrame:
    """Compensation price files as ``compensation_prices``."""
    schema = T.StructType([T.StructField("delivery_start", T.StringType()),
                           T.StructField("delivery_end", T.StringType()),
                           T.StructField("price_eur_mwh", T.DoubleType())])
    return _csv(spark, path, schema).select("file_name", "delivery_start", "delivery_end", "price_eur_mwh")


#: Columns of the German imbalance price files, in file order.
IMBALANCE_COLUMNS = ["datum", "zeitzone", "von", "bis", "datenkategorie", "datentyp", "einheit",
                     "rebap_unterdeckt", "rebap_ueberdeckt"]


def read_imbalance_files(spark: SparkSession, path: str) -> DataFrame:
    """``;``-separated imbalance price files, every value kept as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in IMBALANCE_COLUMNS])
    return _csv(spark, path, schema, sep=";").select("file_name", *IMBALANCE_COLUMNS)


def read_contract_files(spark: SparkSession, path: str) -> DataFrame:
    """Weekly contract exports as ``contract_snapshots``."""
    schema = _fields(CONTRACT_SNAPSHOTS, ("source_file",))
    return _csv(spark, path, schema).select(F.col("file_name").alias("source_file"),
                                            *[f.name for f in schema.fields])


def read_technical_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Technical-data snapshots (``{"assets": [...]}``) as ``asset_snapshots``."""
    entry = _fields(ASSET_SNAPSHOTS, ("source_file",))
    doc = T.StructType([T.StructField("assets", T.ArrayType(entry))])
    rows = _json_records(spark, path, doc)
    return (rows.select(F.col("file_name").alias("source_file"), F.explode("r.assets").alias("a"))
            .select("source_file", *[F.col(f"a.{f.name}").alias(f.name) for f in entry.fields]))


def read_tariff_override_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of tariff override files (JSON lists) as ``tariff_overrides``; without it there are no overrides."""
    rec = _fields(TARIFF_OVERRIDES, ("file_name",))
    if _nothing_at(spark, path):
        return spark.createDataFrame([], TARIFF_OVERRIDES)
    return (_json_records(spark, path, rec).filter(F.col("r").isNotNull())
            .select("file_name", *[F.col(f"r.{f.name}").alias(f.name) for f in rec.fields]))


def read_redispatch_event_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of redispatch event files (JSON records) as ``redispatch_events``; without it there are no events."""
    rec = _fields(REDISPATCH_EVENTS, ("file_name",))
    if _nothing_at(spark, path):
        return spark.createDataFrame([], REDISPATCH_EVENTS)
    return (_json_records(spark, path, rec).filter(F.col("r").isNotNull())
            .select("file_name", *[F.col(f"r.{f.name}").alias(f.name) for f in rec.fields]))


#: Header names of the desk export columns, mapped to ``own_trades`` columns.
TRADE_HEADER = {"TradeId": "trade_id", "Side": "side", "DeliveryStart": "delivery_start",
                "DeliveryEnd": "delivery_end", "Volume": "volume_mw", "Price": "price_eur_mwh",
                "ExecutionTime": "executed_at"}


def read_trade_files(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Desk export files as ``own_trades``.

    Line 1 is a banner and line 2 the header; the column order is taken from
    each file's own header, so files with columns in another order or with
    extra columns still read correctly. Decimal commas are accepted.
    """
    prepare(spark)
    raw = spark.read.text(path, wholetext=True).select(_file().alias("file_name"), "value")
    lines = raw.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    header = (lines.filter(F.col("pos") == 1)
              .select("file_name", F.transform(F.split("line", sep), lambda c: F.trim(c)).alias("cols")))
    body = lines.filter((F.col("pos") >= 2) & (F.trim("line") != ""))
    rows = body.join(header, "file_name").select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.map_from_arrays("cols", F.slice(F.split("line", sep), 1, F.size("cols"))).alias("m"))

    def text(name: str) -> F.Column:
        return F.nullif(F.trim(F.col("m")[name]), F.lit(""))

    def number(name: str) -> F.Column:
        return F.regexp_replace(text(name), ",", ".").try_cast("double")

    def instant(name: str) -> F.Column:
        return F.try_to_timestamp(text(name))

    h = {column: header for header, column in TRADE_HEADER.items()}
    return rows.select(
        "file_name", "line_no", text(h["trade_id"]).try_cast("long").alias("trade_id"),
        F.col("m")[h["side"]].alias("side"), instant(h["delivery_start"]).alias("delivery_start"),
        instant(h["delivery_end"]).alias("delivery_end"), number(h["volume_mw"]).alias("volume_mw"),
        number(h["price_eur_mwh"]).alias("price_eur_mwh"), instant(h["executed_at"]).alias("executed_at"))


def read_public_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """The exchange's public export files as ``public_trade_exports``; they are laid out like desk exports, without a side."""
    return read_trade_files(spark, path).drop("side")


def union_batches(*frames: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order_by: list[str], n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in an explicit order, keeping only requested columns that exist."""
    keep = [c for c in (columns or df.columns) if c in df.columns]
    return df.orderBy(*order_by).limit(n).select(*keep)


def read_result(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Reload a saved stage table; CSV needs the table's schema to restore types."""
    prepare(spark)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(path)
