"""Jobs over stored tables, and per-wallet and per-pool results, on small made-up inputs worked by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import N, Inputs, exchange_body, sync_body
from dexlens import jobs
from dexlens.plans import  refresh
from dexlens.session import fresh_folder
from dexlens.sources import store as store_module
from dexlens.sources.raw import in_small_tasks
from dexlens.sources.store import TableStore, few

T0 = 1700000000
COIN = 10**9


def inputs():
    """Three buys of T for the native coin, the last of which arrives an hour late, and two syncs of the pool."""
    g = Inputs()
    g.token(N, "NAT", 9)
    g.token("0:t", "T", 9)
    g.pool("0:pool", N, "0:t")
    g.message("s0", T0 - 300, exchange_body("0:ann", N, 200 * COIN, "0:t", 100 * COIN), arrived_at=T0 - 299)
    g.message("s1", T0 - 200, exchange_body("0:ann", N, 50 * COIN, "0:t", 25 * COIN), arrived_at=T0 - 199)
    g.message("s2", T0 - 100, exchange_body("0:bob", N, 400 * COIN, "0:t", 100 * COIN), arrived_at=T0 + 3600)
    g.message("y0", T0 - 250, sync_body([1000 * COIN, 500 * COIN]), arrived_at=T0 - 249)
    g.message("y1", T0 - 50, sync_body([1600 * COIN, 400 * COIN]), arrived_at=T0 - 49)
    return g


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return inputs().write(str(tmp_path_factory.mktemp("inputs")))


def test_leaderboard_as_seen_leaves_out_late_swaps(spark, folder):
    seen, full = (f(spark, folder, as_of=T0).collect() for f in (jobs.top_tokens_as_seen, jobs.top_tokens))
    assert [(r["address"], r["price"], r["market_volume"], r["active_traders_24"]) for r in seen] == [("0:t", 2.0, 250, 1)]
    assert [(r["address"], r["market_volume"], r["active_traders_24"]) for r in full] == [("0:t", 650, 2)]
    assert full[0]["price"] == pytest.approx(650 / 225)


def test_trader_volume(spark, folder):
    rows = jobs.trader_volume_24h(spark, folder, as_of=T0).collect()
    assert {(r["swap_owner"], r["legs"], r["market_volume"]) for r in rows} == {("0:ann", 2, 250), ("0:bob", 1, 400)}


def test_pool_reserve_history(spark, folder):
    rows = jobs.pool_reserve_history(spark, folder).collect()
    got = {(r["id"], r["pool"], int(r["time"].timestamp()), r["token0"], r["token1"], r["reserve0"], r["reserve1"]) for r in rows}
    assert got == {
        ("y0", "0:pool", T0 - 250, N, "0:t", 1000 * COIN, 500 * COIN),
        ("y1", "0:pool", T0 - 50, N, "0:t", 1600 * COIN, 400 * COIN),
    }


def test_ranks_share_ties_and_put_nulls_first(spark):
    volumes = [None, 0, 0, 7, 70, 700, 7000, 7001, 7001, 10**37, None]
    rows = [(1, str(i), None if v is None else Decimal(v)) for i, v in enumerate(volumes)] + [(2, "a", Decimal(3))]
    from dexlens.operators.leaderboard import volume_rank

    df = spark.createDataFrame(rows, "build_time long, token string, market_volume decimal(38,0)")
    size = lambda v: float("inf") if v is None else v
    for r in volume_rank(df).collect():
        rivals = [v for t, _, v in rows if t == r["build_time"] and size(v) > size(r["market_volume"])]
        assert r["market_volume_rank"] == 1 + len(rivals)


def test_a_snapshot_is_computed_by_many_tasks(spark):
    """Its last step isn't squeezed into the one task that writes the file."""
    store = TableStore(spark, fresh_folder(spark, "snapshots"))
    rows = spark.range(0, 8, 1, 8).select(F.spark_partition_id().alias("task"), "id")
    store.replace_snapshot(rows, "board", T0)
    assert spark.read.parquet(store.path("board")).select("task").distinct().count() == 8


def test_a_large_file_is_dealt_to_small_tasks(spark):
    sizes = in_small_tasks(spark.range(0, 1000, 1, 1), 100).groupBy(F.spark_partition_id()).count()
    assert sizes.count() == 10 and sizes.agg(F.max("count")).first()[0] <= 110


def test_few_rows_are_counted_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(store_module, "FEW_IDS", 5)
    hinted = [few(spark.range(n))._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint") for n in (5, 6)]
    assert hinted == [True, False]
