"""The leaderboard and TVL of whole tables, worked out swap by swap in plain Python."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dexlens import jobs
from dexlens.config import NATIVE

AS_OF, EARLIER, DAY = 1710244800, 1709683200, 86400
up = lambda x: int(Decimal(x).quantize(0, rounding=ROUND_HALF_UP))


def legs_by_token(swaps, price=None):
    """Native-valued legs (token, direction, time, amount, native, sender): direct ones, or those that
    ``price`` values through the other token."""
    for s in swaps:
        for token, amount, other, paid, direction in (
            (s.src_token, s.src_amount, s.dst_token, s.dst_amount, "sell"),
            (s.dst_token, s.dst_amount, s.src_token, s.src_amount, "buy"),
        ):
            if price is None and other == NATIVE:
                yield token, direction, s.created_at, int(amount), int(paid), s.sender
            elif price and NATIVE not in (token, other) and other in price:
                yield token, direction, s.created_at, int(amount), up(float(paid) * price[other]), s.sender


def leaderboard(swaps, tokens, as_of):
    swaps = [s for s in swaps if s.created_at is not None and as_of - DAY < s.created_at <= as_of]
    direct = list(legs_by_token(swaps))
    volume, sides = defaultdict(int), defaultdict(list)
    for leg in direct:
        volume[leg[0]] += leg[4]
        sides[leg[:2]].append(leg)
    recent = defaultdict(lambda: [0, 0])
    for (token, _), legs in sides.items():
        for leg in legs:
            if sum(other[2] > leg[2] for other in legs) < 3:
                recent[token][0] += leg[4]
                recent[token][1] += leg[3]
    raw = {t: n / a for t, (n, a) in recent.items() if a > 0}
    known = {t: p for t, p in raw.items() if up(Decimal(volume[t]) / 10**9) > 100}
    for leg in legs_by_token(swaps, known):
        volume[leg[0]] += leg[4]
    whole = {t: up(Decimal(v) / 10**9) for t, v in volume.items()}
    rank = {t: 1 + sum(o > v for o in whole.values()) for t, v in whole.items()}
    top = {}
    for t in whole:
        if t in tokens and t in raw and (rank[t] > 100 or whole[t] > 10):
            decimals = 9 if tokens[t].decimals is None else tokens[t].decimals
            traders = {s.sender for s in swaps if t in (s.src_token, s.dst_token)} - {None}
            top[t] = raw[t] * 10.0 ** (decimals - 9), whole[t], rank[t], len(traders)
    return rank, top


@pytest.mark.parametrize("as_of", [AS_OF, EARLIER])
def test_leaderboard(spark, small, as_of):
    swaps = jobs.exchange_events(spark, small).collect()
    tokens = {r.id: r for r in jobs.enrich_tokens(spark, small).collect()}
    rank, top = leaderboard(swaps, tokens, as_of)
    assert {r.token: r.market_volume_rank for r in jobs.volume_rank(spark, small, as_of).collect()} == rank
    found = {
        r.address: (r.price, int(r.market_volume), r.market_volume_rank, r.active_traders_24)
        for r in jobs.top_tokens(spark, small, as_of).collect()
    }
    assert found.keys() == top.keys() and len(top) > 3
    assert all(found[t] == pytest.approx(top[t], rel=1e-12) for t in top)


def test_total_value_locked(spark, small):
    latest = {}
    board = [(r.address, r.build_time, r.price) for r in jobs.latest_prices(spark, small, AS_OF).collect()]
    for token, at, price in sorted(board, key=lambda r: r[1]) + [(r.address, r.build_time, r.price) for r in jobs.top_tokens(spark, small, AS_OF).collect()]:
        latest[token] = price
    expected = defaultdict(list)
    for r in jobs.dex_reserves(spark, small, AS_OF).collect():
        sides = [(r.token0, r.reserve0, r.token0_decimals), (r.token1, r.reserve1, r.token1_decimals)]
        whole = [None if d is None else float(n) / 10**d for _, n, d in sides]
        for i, (token, _, _) in enumerate(sides):
            if NATIVE in (r.token0, r.token1):
                expected[r.id, token] += [w for (t, _, _), w in zip(sides, whole) if t == NATIVE]
            else:
                value = None if whole[i] is None or token not in latest else round(whole[i] * latest[token])
                expected[r.id, token].append(value)
    found = {(r.id, r.token): r.tvl_native for r in jobs.tvl_current(spark, small, AS_OF).collect()}
    most = {k: max((x for x in v if x is not None), default=None) for k, v in expected.items()}
    assert found.keys() == most.keys() and len(found) > 10
    assert all(found[k] == (v if v is None else pytest.approx(v, rel=1e-9)) for k, v in most.items())
