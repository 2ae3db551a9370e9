"""Profits by oldest purchase and surrounded swaps, against plain loops over all swaps in order."""

import random
from collections import defaultdict, deque

import pytest

from dexlens import jobs
from dexlens.config import NATIVE as N
from dexlens.operators.sandwiches import sandwich_trades
from dexlens.plans.chain import Chain
from dexlens.sources.raw import RawTables

SCHEMA = (
    "id string, created_at long, created_lt long, pool string, sender string, src_token string, src_amount decimal(38,0), "
    "dst_token string, dst_amount decimal(38,0)"
)


def table(spark, rows):
    """Amounts given as integers, since a Python decimal context would round long ones."""
    whole = SCHEMA.replace("decimal(38,0)", "string")
    return spark.createDataFrame([(*r[:6], str(r[6]), r[7], str(r[8])) for r in rows], whole).selectExpr(
        "* EXCEPT (src_amount, dst_amount)", "cast(src_amount AS decimal(38,0))", "cast(dst_amount AS decimal(38,0))"
    )


def in_order(rows):
    low = lambda v: (v is not None, v if v is not None else 0)
    return sorted(rows, key=lambda r: (low(r["created_at"]), low(r["created_lt"]), r["id"]))


def fifo(rows):
    stock, out = defaultdict(deque), defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for r in in_order(rows):
        wallet = r["sender"]
        if wallet is None:
            continue
        spent, bought = int(r["src_amount"]), int(r["dst_amount"])
        if r["src_token"] not in (None, N):
            key, left = (wallet, r["src_token"]), spent
            row = out[key]
            price = bought / spent if r["dst_token"] == N and spent else None
            while left and stock[key]:
                units, cost = stock[key][0]
                taken = min(units, left)
                left -= taken
                if price is None or cost is None:
                    row[2] += taken
                else:
                    row[3] += taken * price / 1e9
                    row[4] += taken * cost / 1e9
                stock[key].popleft()
                if units > taken:
                    stock[key].appendleft((units - taken, cost))
            row[1] += left
        if r["dst_token"] not in (None, N):
            key = wallet, r["dst_token"]
            out[key]
            if bought:
                stock[key].append((bought, spent / bought if r["src_token"] == N else None))
    for key, row in out.items():
        row[0] = sum(units for units, _ in stock[key])
    return out


def sandwiches(rows, span):
    pools, out = defaultdict(list), set()
    for r in in_order(rows):
        if None not in (r["sender"], r["pool"], r["src_token"], r["dst_token"], r["created_at"]) and r["src_token"] != r["dst_token"]:
            pools[r["pool"]].append(r)
    for pool, own in pools.items():
        last = {}
        for i, back in enumerate(own):
            j = last.get(back["sender"])
            last[back["sender"]] = i
            if j is None:
                continue
            front = own[j]
            way = front["src_token"], front["dst_token"]
            if (back["dst_token"], back["src_token"]) == way and back["created_at"] - front["created_at"] <= span:
                for v in own[j + 1 : i]:
                    if (v["src_token"], v["dst_token"]) == way:
                        out.add((v["id"], front["id"], back["id"], pool, front["sender"], int(back["dst_amount"]) - int(front["src_amount"])))
    return out


def same(found, want):
    assert {(r.wallet, r.token) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        held, uncovered, unvalued, proceeds, cost = want[r.wallet, r.token]
        assert (r.held, r.uncovered, r.unvalued) == (held, uncovered, unvalued), r
        assert (r.proceeds, r.cost, r.profit) == pytest.approx((proceeds, cost, proceeds - cost), rel=1e-9, abs=1e-6)


@pytest.fixture(scope="module")
def made_up():
    """Swaps made up for the test: few wallets and tokens, ties, nulls, zero amounts and quiet hours."""
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        t = draw.choice([None] + [1_700_000_000 + draw.randrange(6) * 3600 + draw.randrange(40) * 3] * 40)
        src, dst = draw.choice([(N, "a"), ("a", N), ("a", "b"), ("b", "a"), ("b", N), (N, "b"), ("a", "a"), (None, "a"), ("b", None)])
        amounts = [draw.choice([0, 1, 7, 100, 12345, 10**20]) for _ in range(2)]
        rows.append((f"m{i}", t, draw.choice([None, 1, 2]), draw.choice(["p", "q", None]), draw.choice(["u", "v", "w", None]), src, amounts[0], dst, amounts[1]))
    return rows


def test_sandwiches_of_made_up_swaps(spark, made_up):
    swaps = table(spark, made_up)
    for span in (0, 60, 3600, 7200):
        found = [tuple(r) for r in sandwich_trades(swaps, span).collect()]
        want = sandwiches([r.asDict() for r in swaps.collect()], span)
        assert set(found) == want and len(found) == len(want)
        assert want or not span


def test_stored_swaps(spark, small):
    swaps = [r.asDict() for r in Chain(RawTables.load(spark, small)).swaps_with_pool.collect()]
    same(jobs.realized_profit_fifo(spark, small).collect(), fifo(swaps))
    for span in (60, 3600):
        assert {tuple(r) for r in jobs.sandwich_trades(spark, small, span).collect()} == sandwiches(swaps, span)
