"""The hand-worked leaderboard and TVL case: every number below was worked out by hand."""

import decimal

import pytest

from builders import N, Inputs
from dexlens import jobs

AS_OF = 1700100000
A, B, C, D, X = "0:aaaa", "0:bbbb", "0:cccc", "0:dddd", "0:xxxx"
E9, E6, E12 = 10**9, 10**6, 10**12


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    g = Inputs()
    g.token(N, "NAT", 9)
    g.token(A, "A", 9)
    g.token(B, "B", 6)
    g.token(C, "C", 12)
    g.token(D, "D", None)
    swaps = [
        # id, seconds before as_of, sender, spent token, spent raw, received token, received raw
        ("s1", 10, "u1", A, 10 * E9, N, 20 * E9),
        ("s2", 20, "u2", A, 10 * E9, N, 30 * E9),
        ("s3", 30, "u1", A, 10 * E9, N, 40 * E9),
        ("s4", 30, "u3", A, 10 * E9, N, 10 * E9),
        ("s5", 40, "u4", A, 10 * E9, N, 90 * E9),
        ("s6", 50, "u2", N, 20 * E9, A, 20 * E9),
        ("s7", 60, "u1", N, 50 * E9, B, 100 * E6),
        ("s8", 70, "u5", B, 12 * E6, A, 3 * E9),
        ("s9", 80, "u6", A, 40 * E9, C, 1 * E12),
        ("s10", 86400, "u7", N, 1000 * E9, A, 1 * E9),
        ("s11", 90, "u1", N, 10499999500, D, 1 * E9),
    ]
    from builders import exchange_body, sync_body

    for sid, ago, sender, st, sa, rt, ra in swaps:
        g.message(sid, AS_OF - ago, exchange_body(sender, st, sa, rt, ra))
    pools = [
        ("p1", N, A, 1000500000000, 500 * E9),
        ("p2", B, N, 200 * E6, 100 * E9),
        ("p3", A, B, 10 * E9, 5 * E6),
        ("p4", A, C, 7 * E9, 1 * E12),
        ("p5", A, X, 1 * E9, 1 * E9),
    ]
    for i, (pool, t0, t1, r0, r1) in enumerate(pools):
        g.pool(pool, t0, t1, shape="pair" if i % 2 == 0 else "roots")
        g.message(f"y{i}", AS_OF - 1000, sync_body([r0, r1]), src=pool)
    return g.write(str(tmp_path_factory.mktemp("golden")))


def test_leaderboard(spark, golden):
    rows = {r["address"]: r for r in jobs.top_tokens(spark, golden, as_of=AS_OF).collect()}
    assert set(rows) == {A, B}
    assert rows[A]["price"] == pytest.approx(2.0, rel=1e-12)
    assert rows[A]["market_volume"] == 210 and rows[A]["market_volume_rank"] == 1
    assert rows[A]["active_traders_24"] == 6
    assert rows[B]["price"] == pytest.approx(0.5, rel=1e-12)
    assert rows[B]["market_volume"] == 56 and rows[B]["market_volume_rank"] == 3
    assert rows[B]["active_traders_24"] == 2


def test_ranks_include_unlisted_tokens(spark, golden):
    ranks = {r["token"]: (r["market_volume"], r["market_volume_rank"]) for r in jobs.volume_rank(spark, golden, as_of=AS_OF).collect()}
    assert ranks[C] == (80, 2)
    assert ranks[D] == (10, 4)  # 10.4999995 rounds once, to 10


def test_last_trades_keep_ties(spark, golden):
    legs = jobs.last_trades(spark, golden, as_of=AS_OF).where(f"token = '{A}'").collect()
    assert sorted((r["direction"], r["id"], r["rank"]) for r in legs) == [
        ("buy", "s6", 1), ("sell", "s1", 1), ("sell", "s2", 2), ("sell", "s3", 3), ("sell", "s4", 3)]


def test_indirect_legs(spark, golden):
    legs = {(r["id"], r["direction"]): r for r in jobs.indirect_trades(spark, golden, as_of=AS_OF).collect()}
    assert set(legs) == {("s8", "sell"), ("s9", "buy")}
    assert legs[("s8", "sell")]["amount_native"] == 6 * E9
    assert legs[("s9", "buy")]["amount_native"] == 80 * E9


def test_tvl(spark, golden):
    tvl = {(r["id"], r["token"]): r["tvl_native"] for r in jobs.tvl_current(spark, golden, as_of=AS_OF).collect()}
    assert tvl == {
        ("p1", N): pytest.approx(1000.5), ("p1", A): pytest.approx(1000.5),
        ("p2", B): pytest.approx(100.0), ("p2", N): pytest.approx(100.0),
        ("p3", A): pytest.approx(20.0), ("p3", B): pytest.approx(2.0),
        ("p4", A): pytest.approx(14.0), ("p4", C): None,
    }


def test_tvl_history(spark, golden):
    rows = {(r["pool"], r["token"]): r["reserve"] for r in jobs.tvl_history_snapshot(spark, golden, as_of=AS_OF).collect()}
    assert rows[("p1", N)] == decimal.Decimal(1001) and rows[("p1", A)] == decimal.Decimal(1001)
    assert rows[("p3", B)] == 2 and rows[("p4", C)] is None
    assert ("p5", A) not in rows


def test_refresh_reports_both_marts(spark, golden):
    out = {r["mart"]: r["rows"] for r in jobs.refresh_marts(spark, golden, as_of=AS_OF).collect()}
    assert out == {"top_tokens_datamart": 2, "tvl_history": 8}
