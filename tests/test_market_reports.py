"""Reports on wallets, prices and pools, checked against plain Python versions and hand-worked inputs.

All addresses, ids and amounts here are made up.
"""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import Inputs, exchange_body, sync_body, ts

from dexlens import jobs
from dexlens.config import NATIVE
from dexlens.plans.chain import Chain
from dexlens.sources.raw import RawTables

NOW = 1710244800
HOUR = NOW - NOW % 3600 - 3600


@pytest.fixture(scope="module")
def tables(spark, small):
    chain = Chain(RawTables.load(spark, small), materialize=True)
    return {
        "swaps": chain.swaps_with_pool.collect(),
        "syncs": chain.pool_syncs.collect(),
        "pairs": {r.id: r for r in chain.pairs.collect()},
        "tokens": {r.id: r for r in chain.tokens.collect()},
    }


def order(row):
    return tuple((v is not None, v) for v in (row.created_at, row.created_lt, row.id))


def test_flows_match_plain_sums(spark, small, tables):
    want = defaultdict(lambda: [0, 0, 0])
    for s in tables["swaps"]:
        if s.sender is None or s.pool is None:
            continue
        for token in {s.src_token, s.dst_token} - {None}:
            flow = want[s.sender, s.pool, token]
            flow[0] += 1
            flow[1] += s.src_amount if s.src_token == token else 0
            flow[2] += s.dst_amount if s.dst_token == token else 0
    got = {(r.wallet, r.pool, r.token): [r.swaps, r.spent, r.received] for r in jobs.trader_pool_flows(spark, small).collect()}
    assert got == dict(want)


def test_fill_rates_match_a_search_per_swap(spark, small, tables):
    by_pool = defaultdict(list)
    for s in tables["syncs"]:
        by_pool[s.pool].append(s)
    got = {r.id: r for r in jobs.swap_fill_rates(spark, small).collect()}
    assert len(got) == len(tables["swaps"])
    for s in tables["swaps"]:
        last = max((y for y in by_pool[s.pool] if order(y) < order(s)), key=order, default=None)
        assert got[s.id].sync_id == (last and last.id)
        pair, rate = tables["pairs"].get(s.pool), None
        if last and pair and s.src_token != s.dst_token and {s.src_token, s.dst_token} == {pair.token0, pair.token1}:
            a, b = (last.reserve0, last.reserve1) if s.src_token == pair.token0 else (last.reserve1, last.reserve0)
            if s.src_amount * b:
                rate = float(s.dst_amount) * float(a) / (float(s.src_amount) * float(b))
        assert got[s.id].fill_rate == (rate if rate is None else pytest.approx(rate))
    assert any(r.fill_rate for r in got.values())


def test_candles_match_sorted_legs(spark, small, tables):
    legs = defaultdict(list)
    for s in tables["swaps"]:
        for token, amount, native, other in (
            (s.src_token, s.src_amount, s.dst_amount, s.dst_token),
            (s.dst_token, s.dst_amount, s.src_amount, s.src_token),
        ):
            if other == NATIVE and token != NATIVE and token in tables["tokens"] and amount and s.created_at is not None:
                decimals = tables["tokens"][token].decimals
                price = float(native) / float(amount) * 10.0 ** ((9 if decimals is None else decimals) - 9)
                legs[token, s.created_at // 3600 * 3600].append((order(s), price, int(native)))
    got = {(r.token, int(r.hour.timestamp())): r for r in jobs.token_candles(spark, small).collect()}
    assert set(got) == set(legs)
    for key, rows in legs.items():
        rows.sort()
        prices, r = [p for _, p, _ in rows], got[key]
        assert [r.open, r.high, r.low, r.close] == pytest.approx([prices[0], max(prices), min(prices), prices[-1]])
        assert r.trades == len(rows) and int(r.volume) == (sum(n for *_, n in rows) + 5 * 10**8) // 10**9


def test_fee_yield_matches_a_search_per_day(spark, small, tables):
    fees = defaultdict(lambda: [0, 0])
    for s in tables["swaps"]:
        pair = tables["pairs"].get(s.pool)
        if pair and s.created_at is not None and s.src_token in (pair.token0, pair.token1):
            fees[s.pool, s.created_at // 86400][s.src_token != pair.token0] += int(s.pool_fee)
    got = {(r.pool, (r.day - ts(0).date()).days): r for r in jobs.pool_fee_yield(spark, small).collect()}
    assert set(got) == set(fees)
    for (pool, day), (fee0, fee1) in fees.items():
        r = got[pool, day]
        before = [y for y in tables["syncs"] if y.pool == pool and y.created_at is not None and y.created_at < (day + 1) * 86400]
        last = max(before, key=order, default=None)
        assert (int(r.fees0), int(r.fees1)) == (fee0, fee1)
        if last is None or not last.reserve0 or not last.reserve1:
            assert r.fee_yield is None
        else:
            assert r.fee_yield == pytest.approx((fee0 / int(last.reserve0) + fee1 / int(last.reserve1)) / 2)


def test_profit_matches_plain_sums(spark, small, tables):
    prices = {}
    earlier = RawTables.load(spark, small).board_snapshots.where(F.col("build_time") <= F.timestamp_seconds(F.lit(NOW)))
    new = jobs.top_tokens(spark, small, NOW)
    for r in earlier.collect() + new.collect():
        best = prices.get(r.address)
        here = (r.build_time, -math.inf if r.price is None else r.price)
        prices[r.address] = max(best, here) if best else here
    nets, swaps = defaultdict(int), defaultdict(int)
    for s in tables["swaps"]:
        if s.created_at is not None and s.created_at <= NOW and s.sender is not None:
            swaps[s.sender] += 1
            nets[s.sender, s.src_token] -= int(s.src_amount)
            nets[s.sender, s.dst_token] += int(s.dst_amount)
    profit, scale, unpriced = defaultdict(float), defaultdict(float), defaultdict(int)
    for (wallet, token), net in nets.items():
        if token is None or net == 0:
            continue
        row, price = tables["tokens"].get(token), prices.get(token, (None, -math.inf))[1]
        if token == NATIVE:
            worth = net / 10**9
        elif row is None or price == -math.inf:
            unpriced[wallet] += 1
            continue
        else:
            worth = net * price / 10.0 ** (9 if row.decimals is None else row.decimals)
        profit[wallet] += worth
        scale[wallet] += abs(worth)
    got = {r.wallet: r for r in jobs.trader_profit(spark, small).collect()}
    assert set(got) == set(swaps)
    for wallet, r in got.items():
        assert (r.swaps, r.unpriced) == (swaps[wallet], unpriced[wallet])
        assert abs(r.profit - profit[wallet]) <= 1e-9 * scale[wallet]


def test_route_prices_take_the_fewest_pools_and_the_deepest(spark, tmp_path):
    g = Inputs()
    pools = {
        "0:shallow": (NATIVE, "0:a", 100, 400),
        "0:deep": ("0:a", NATIVE, 1000, 2000),
        "0:ab": ("0:a", "0:b", 50, 200),
        "0:bc": ("0:c", "0:b", 10, 10),
        "0:island": ("0:x", "0:y", 5, 5),
        "0:dry": (NATIVE, "0:x", 0, 5),
        "0:self": ("0:z", "0:z", 5, 5),
    }
    for i, (pool, (token0, token1, reserve0, reserve1)) in enumerate(pools.items()):
        g.pool(pool, token0, token1)
        g.message(f"y{i}", NOW - 9, sync_body([reserve0, reserve1]), src=pool)
    got = {r.token: (r.hops, r.price_raw, r.pool) for r in jobs.token_route_prices(spark, g.write(str(tmp_path))).collect()}
    nothing = (None, None, None)
    assert got == {
        NATIVE: (0, 1.0, None), "0:a": (1, 2.0, "0:deep"), "0:b": (2, 0.5, "0:ab"), "0:c": (3, 0.5, "0:bc"),
        "0:x": nothing, "0:y": nothing, "0:z": nothing,
    }


def test_reports_on_odd_rows(spark, tmp_path):
    """Null wallets, pools, tokens and times, amounts of zero and of 38 digits, a swap of a token for itself."""
    huge = 10**38 - 1
    g = Inputs()
    g.token("0:t", "T", None)
    g.pool("0:pool", "0:t", NATIVE)
    g.message("first", HOUR + 5, exchange_body("0:w", "0:t", huge, NATIVE, huge))
    g.message("second", HOUR + 6, exchange_body("0:w", "0:t", huge, NATIVE, huge))
    g.message("same", HOUR + 7, exchange_body("0:w", "0:t", 3, "0:t", 2))
    g.message("zero", HOUR + 8, exchange_body("0:w", "0:t", 0, NATIVE, 0))
    g.message("timeless", None, exchange_body("0:w", "0:t", 5, NATIVE, 5), arrived_at=NOW)
    g.message("poolless", HOUR + 9, exchange_body("0:v", None, 5, NATIVE, 5), src=None)
    g.message("nobody", HOUR + 9, exchange_body(None, "0:t", 1, NATIVE, 1))
    g.message("sync", HOUR + 5, sync_body([7, 7]), created_lt="0x0")
    folder = g.write(str(tmp_path))
    flows = {(r.wallet, r.token): r for r in jobs.trader_pool_flows(spark, folder).collect()}
    assert set(flows) == {("0:w", "0:t"), ("0:w", NATIVE)}
    assert flows["0:w", "0:t"].spent is None and flows["0:w", "0:t"].received == 2 and flows["0:w", "0:t"].swaps == 5
    rates = {r.id: (r.sync_id, r.fill_rate) for r in jobs.swap_fill_rates(spark, folder).collect()}
    assert rates["first"] == ("sync", pytest.approx(1)) and rates["same"] == rates["zero"] == ("sync", None)
    assert rates["timeless"] == rates["poolless"] == (None, None)
    candle = jobs.token_candles(spark, folder).collect()
    assert [(r.token, r.trades, int(r.volume)) for r in candle] == [("0:t", 3, (2 * huge + 1 + 5 * 10**8) // 10**9)]
    (fees,) = jobs.pool_fee_yield(spark, folder).collect()
    assert (fees.fees0, fees.fees1, fees.fee_yield) == (0, 0, 0.0)
    profit = {r.wallet: r for r in jobs.trader_profit(spark, folder, NOW).collect()}
    assert profit["0:v"].swaps == 1 and profit["0:v"].profit == pytest.approx(5e-9) and profit["0:v"].unpriced == 0
    assert profit["0:w"].swaps == 4
