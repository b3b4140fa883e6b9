"""Each query with reference SQL matches DuckDB over the same landed tables."""

from __future__ import annotations

import duckdb
import pytest

from slotwise.plans import queries as Q
from slotwise.plans.sql import load_sql, sql_names
from slotwise.schemas import TABLES
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    df = con.execute(sql).fetchdf()
    return df.to_dict("records"), list(df.columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    expected, cols = duck_rows(base, load_sql(name))
    result = getattr(Q, name)(spark, base)
    assert sorted(result.columns) == sorted(cols)
    got = [r.asDict() for r in result.collect()]
    assert_same_rows(got, expected, cols)
