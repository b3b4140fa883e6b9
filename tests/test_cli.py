"""The command line lists the queries and writes a query result."""

from __future__ import annotations

import os

from slotwise.__main__ import main, query_names
from slotwise.plans import queries as Q
from tests.conftest import data_dir


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == query_names()
    assert "best_of_infeed_job" in listed and "stage_measured" not in listed and len(listed) >= 85


def test_runs_a_query_into_a_table(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "books")
    assert main(["query", "trading_job", base, out]) == 0
    saved = spark.read.parquet(out)
    expected = Q.trading_job(spark, base)
    assert saved.exceptAll(expected).count() == 0 and expected.exceptAll(saved).count() == 0


def test_exports_merge_alike_in_either_order(spark, scratch, capsys):
    """Two export files made up for the test: the second amends a trade, moves one to the next day and adds a broken line."""
    head = "Public trades (made up for the test)\nTradeId;DeliveryStart;DeliveryEnd;Volume;Price;ExecutionTime\n"
    line = "{};2026-01-0{}T12:00:00;2026-01-0{}T13:00:00;1,5;{};2026-01-01T09:00:00\n".format
    contents = {"first/Public_Trades-20260101-20260101T130000000Z.csv": [line(1, 1, 1, 10), line(2, 1, 1, 20), line(3, 1, 1, 30)],
                "second/Public_Trades-20260101-20260101T140000000Z.csv": [line(1, 1, 1, 11), line(3, 2, 2, 30), line(4, 2, 1, 5)]}
    for name, lines in contents.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as fh:
            fh.write(head + "".join(lines))
    one, two = f"{scratch}/first", f"{scratch}/second"
    tapes = []
    for number, order in enumerate([[[one], [two], [one]], [[two], [one]], [[one, two]]]):
        out = f"{scratch}/out{number}"
        for arrived in order:
            assert main(["exports", out, *arrived]) == 0
        tapes.append(sorted((r.trade_id, r.delivery_date.day, r.price_eur_mwh, r.exports) for r in spark.read.parquet(f"{out}/tape").collect()))
        assert spark.read.parquet(f"{out}/rejected_lines").count() == 1
    assert tapes == [[(1, 1, 11.0, 2), (2, 1, 20.0, 1), (3, 2, 30.0, 2)]] * 3
    capsys.readouterr()
    assert main(["show", f"{scratch}/out0/tape", "--order-by", "trade_id", "--columns", "trade_id", "missing", "--rows", "2"]) == 0
    assert capsys.readouterr().out.count("|") == 6
