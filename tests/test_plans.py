"""Physical plan checks: no Python in the hot path and pruned scans."""

from __future__ import annotations

import pytest

from slotwise.plans import queries as Q
from tests.conftest import data_dir

BATCH_QUERIES = ["forecast_job", "best_of_infeed_job", "coded_infeed_job", "trading_job", "market_vwap_series",
                 "monthly_invoice_job", "imbalance_cost_job", "performance_report_job", "flat_invoice_job",
                 "pnl_vwap_job", "forecast_error_by_lead", "daily_settlement_summary"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udf_in_plan(spark, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_market_scan_reads_only_needed_columns(spark):
    plan = plan_of(Q.market_vwap_series(spark, data_dir("sf0.001")))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines
    assert all("published_at" not in line and "executed_at" not in line for line in schema_lines)


def test_flag_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(Q.redispatch_flags_ingest(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_redispatched), EqualTo(is_redispatched,1)]" in plan
