"""Builders of small landed-table frames for tests.

All rows are made up for the tests; ids, prices and readings are invented.
"""

from __future__ import annotations

import datetime as dt

from slotwise.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """UTC instant from ``YYYY-MM-DD HH:MM``."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def epoch_s(text: str) -> float:
    return ts(text).timestamp()


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def envelope(asset: str, version: str, starts: list[str], powers: list, fetched: str | None = None,
             type_id: str = "wind-fc") -> dict:
    s = [epoch_s(x) for x in starts]
    return {"key": (asset, type_id), "column_ids": ["start", "end", "version", "power"],
            "units": ["ms", "ms", "ms", "kW"],
            "values": [s, [x + 900 for x in s], [epoch_s(version)] * len(s), powers],
            "fetched_at": ts(fetched or version)}


def live_file(name: str, asset: str | None, samples: list[tuple[str, float]], arrived: str,
              entity: str | None = None, values=None) -> dict:
    if values is None:
        values = [[ts(t).timestamp() * 1000 for t, _ in samples], [k for _, k in samples]]
    return {"file_name": name, "key": (asset, entity), "values": values, "arrived_at": ts(arrived)}


def own_trade(line: int, trade_id, side, start: str, end: str | None, mw: float, price: float,
              file: str = "Private_Trades-desk01-2026-01-01.csv") -> dict:
    return {"file_name": file, "line_no": line, "trade_id": trade_id, "side": side,
            "delivery_start": ts(start), "delivery_end": ts(end) if end else None,
            "volume_mw": mw, "price_eur_mwh": price, "executed_at": ts(start) - dt.timedelta(hours=5)}
