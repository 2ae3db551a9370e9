"""Plan properties of the marts: no nested-loop joins, no Python, a per-partition top-k."""

import re

import pytest

from dexlens import jobs
from dexlens.plans.chain import Chain
from dexlens.plans.marts import tvl_grid
from dexlens.sources.raw import RawTables

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_plan(spark, tiny):
    plan = plan_text(jobs.top_tokens(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_last_trades_limit_runs_before_the_shuffle(spark, tiny):
    plan = plan_text(jobs.last_trades(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_tvl_plan(spark, tiny):
    plan = plan_text(jobs.tvl_current(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize(
    "query",
    [
        "dex_reserves",
        "pool_price_history",
        "native_tvl",
        "pool_token_tvl",
        "swap_fill_rates",
        "trader_sessions",
        "non_native_tvl",
        "pool_fee_yield",
        "realized_profit_fifo",
        "pool_reconciliation",
        "unknown_pools",
        "token_candles",
        "tvl_current",
    ],
)
def test_messages_are_never_broadcast(spark, tiny, query):
    plan = getattr(jobs, query)(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[id#\d+\], \[id#\d+\]", plan)
    assert not re.search(r"BroadcastHashJoin \[id#\d+\], \[id#\d+\]", plan)


def test_rows_repeated_for_every_instant_are_never_broadcast(spark, tiny):
    raw = RawTables.load(spark, tiny)
    lines = plan_text(tvl_grid(Chain(raw, materialize=True), raw.board_snapshots, jobs.GRID_FIRST, jobs.GRID_LAST, 1200)).splitlines()
    depths = [re.search(r"[A-Z]", line + "Z").start() for line in lines]
    sent = [i for i, line in enumerate(lines) if re.search(r"BroadcastExchange", line)]
    assert any("sequence(" in line for line in lines)
    for i in sent:
        below = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
        assert not any("sequence(" in line for line in lines[i:below])
