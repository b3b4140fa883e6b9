"""Raw-file readers: writing landed rows in the raw layouts and reading them back
gives the same rows (an exact round trip)."""

from __future__ import annotations

import csv
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from slotwise.sources import files
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def landed(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def by_file(rows: list[dict], key: str) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out


def write_csv(folder: str, name: str, header: list[str], rows: list[list], sep: str = ",") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, delimiter=sep)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def spark_rows(df, cols):
    return [r.asDict() for r in df.select(*cols).collect()]


@pytest.fixture
def base():
    return data_dir("sf0.001")


def test_meter_flag_and_compensation_files_round_trip(spark, base, scratch):
    meters = landed(base, "meter_readings")
    for name, rows in by_file(meters, "file_name").items():
        meter = name.split("_")[2]
        write_csv(f"{scratch}/meter", name, ["delivery_start__utc_", f"{meter}__kw_"],
                  [[r["delivery_start"], r["value_kw"]] for r in rows])
    cols = ["file_name", "delivery_start", "value_kw"]
    assert_same_rows(spark_rows(files.read_meter_files(spark, f"{scratch}/meter"), cols), meters, cols)

    flags = landed(base, "redispatch_flags")
    for name, rows in by_file(flags, "file_name").items():
        write_csv(f"{scratch}/flags", name, ["delivery_start", "delivery_end", "is_redispatched"],
                  [[r["delivery_start"], r["delivery_end"], r["is_redispatched"]] for r in rows])
    cols = ["file_name", "delivery_start", "delivery_end", "is_redispatched"]
    assert_same_rows(spark_rows(files.read_flag_files(spark, f"{scratch}/flags"), cols), flags, cols)

    prices = landed(base, "compensation_prices")
    for name, rows in by_file(prices, "file_name").items():
        write_csv(f"{scratch}/comp", name, ["delivery_start__utc_", "delivery_end__utc_", "price__euro_per_mwh_"],
                  [[r["delivery_start"], r["delivery_end"], r["price_eur_mwh"]] for r in rows])
    cols = ["file_name", "delivery_start", "delivery_end", "price_eur_mwh"]
    assert_same_rows(spark_rows(files.read_compensation_files(spark, f"{scratch}/comp"), cols), prices, cols)


def test_imbalance_and_contract_files_round_trip(spark, base, scratch):
    prices = landed(base, "imbalance_prices")
    header = ["Datum", "Zeitzone", "von", "bis", "Datenkategorie", "Datentyp", "Einheit",
              "reBAP unterdeckt", "reBAP ueberdeckt"]
    for name, rows in by_file(prices, "file_name").items():
        write_csv(f"{scratch}/imb", name, header, [[r[c] for c in files.IMBALANCE_COLUMNS] for r in rows], sep=";")
    cols = ["file_name", *files.IMBALANCE_COLUMNS]
    assert_same_rows(spark_rows(files.read_imbalance_files(spark, f"{scratch}/imb"), cols), prices, cols)

    contracts = landed(base, "contract_snapshots")
    names = [c for c in contracts[0] if c != "source_file"]
    for name, rows in by_file(contracts, "source_file").items():
        write_csv(f"{scratch}/crm", name, names, [[r[c] for c in names] for r in rows])
    cols = ["source_file", *names]
    got = spark_rows(files.read_contract_files(spark, f"{scratch}/crm"), cols)
    expected = [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in r.items()} for r in contracts]
    assert_same_rows(got, expected, cols)


def _jsonable(v):
    if isinstance(v, dict):
        return {k: _jsonable(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_jsonable(x) for x in v]
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def test_live_and_forecast_json_files_round_trip(spark, base, scratch):
    live = by_file(landed(base, "live_files"), "file_name")
    os.makedirs(f"{scratch}/live")
    expected = []
    for i, (name, rows) in enumerate(sorted(live.items())):
        r = rows[0]
        doc = {"key": r["key"], "values": r["values"]}
        with open(f"{scratch}/live/{name}", "w") as fh:
            json.dump([doc] if i % 2 else doc, fh)
        expected.append({"file_name": name, "key": r["key"], "values": json.dumps(r["values"])})
    df = files.read_live_measurement_files(spark, f"{scratch}/live")
    got = [{"file_name": r.file_name, "key": r.key.asDict() if r.key else None,
            "values": json.dumps(r["values"]) if r["values"] is not None else json.dumps(None)}
           for r in df.collect()]
    norm = [{**e, "key": e["key"]} for e in expected]
    assert sorted(json.dumps(g, sort_keys=True) for g in got) == sorted(json.dumps(e, sort_keys=True) for e in norm)

    env = landed(base, "forecast_envelopes")[:50]
    os.makedirs(f"{scratch}/fc")
    for i, r in enumerate(env):
        with open(f"{scratch}/fc/forecast_{i:04d}.json", "w") as fh:
            json.dump({k: r[k] for k in ("key", "column_ids", "units", "values")}, fh)
    df = files.read_forecast_envelope_files(spark, f"{scratch}/fc")
    got = sorted(json.dumps([r.key.asDict(), r["values"]]) for r in df.collect())
    assert got == sorted(json.dumps([r["key"], r["values"]]) for r in env)


def test_technical_data_and_trade_files_round_trip(spark, base, scratch):
    assets = landed(base, "asset_snapshots")
    os.makedirs(f"{scratch}/tech")
    for name, rows in by_file(assets, "source_file").items():
        with open(f"{scratch}/tech/{name}", "w") as fh:
            json.dump({"assets": [_jsonable({k: v for k, v in r.items() if k != "source_file"}) for r in rows]}, fh)
    df = files.read_technical_data_files(spark, f"{scratch}/tech")
    got = sorted(json.dumps(_jsonable(r.asDict(recursive=True)), sort_keys=True) for r in df.collect())
    assert got == sorted(json.dumps(_jsonable(r), sort_keys=True) for r in assets)

    trades = landed(base, "own_trades")
    header = ["TradeId", "Side", "DeliveryStart", "DeliveryEnd", "Volume", "Price", "ExecutionTime"]
    os.makedirs(f"{scratch}/desk")
    for name, rows in by_file(trades, "file_name").items():
        lines = ["Private trades export (made up for the test)", ";".join(header)]
        by_line = {r["line_no"]: r for r in rows}
        for n in range(3, max(by_line) + 1):
            r = by_line[n]
            vals = [r["trade_id"], r["side"], r["delivery_start"], r["delivery_end"], r["volume_mw"],
                    r["price_eur_mwh"], r["executed_at"]]
            lines.append(";".join("" if v is None else (v.strftime("%Y-%m-%dT%H:%M:%S.%f")
                                                        if hasattr(v, "strftime") else str(v)) for v in vals))
        with open(f"{scratch}/desk/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    cols = ["file_name", "line_no", "trade_id", "delivery_start", "delivery_end", "volume_mw", "price_eur_mwh",
            "executed_at"]
    got = spark_rows(files.read_trade_files(spark, f"{scratch}/desk"), cols)
    expected = [{**r, **{c: r[c].replace(tzinfo=None) if r[c] is not None else None
                         for c in ("delivery_start", "delivery_end", "executed_at")}} for r in trades]
    assert_same_rows(got, expected, cols)


def test_union_and_preview(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2,), (1,)], "id int")
    both = files.union_batches(a, b, a)
    assert both.count() == 4 and both.filter("v is null").count() == 2
    top = files.preview(both, ["id"], n=2, columns=["v", "missing", "id"])
    assert top.columns == ["v", "id"] and [r.id for r in top.collect()] == [1, 1]


def test_invalid_live_json_is_reported_not_fatal(spark, scratch):
    from slotwise.sources.live import audit_live_files, live_samples

    folder = os.path.join(scratch, "live")
    os.makedirs(folder)
    # Made-up files: one well-formed object, one list, and one truncated (invalid) file.
    with open(os.path.join(folder, "live_WND-XX-0001_20240101T1000.json"), "w") as fh:
        json.dump({"key": {"asset_id": "WND-XX-0001"}, "values": [[1704103200000.0, 1704103260000.0], [5.0, 6.0]]}, fh)
    with open(os.path.join(folder, "live_SOL-XX-0002_20240101T1000.json"), "w") as fh:
        json.dump([{"key": {"entity_id": "SOL-XX-0002"}, "values": [[1704103200000.0], [1.0]]}], fh)
    with open(os.path.join(folder, "live_WND-XX-0003_20240101T1000.json"), "w") as fh:
        fh.write('{"key": {"asset_id": "WND-XX-0003"}, "values": [[1704103200000.0], [')
    files_df = files.read_live_measurement_files(spark, folder)
    audit = {r.file_name: r.reason for r in audit_live_files(files_df).collect()}
    assert audit == {"live_WND-XX-0003_20240101T1000.json": "no_data"}
    assert {r.asset_id for r in live_samples(files_df).collect()} == {"WND-XX-0001", "SOL-XX-0002"}
