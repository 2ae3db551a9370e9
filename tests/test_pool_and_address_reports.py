"""Liquidity, balances, arbitrage, addresses and sessions against plain loops over all rows.

All events, wallets and amounts here are made up for the tests, but for those read from the sample tables.
"""

import json
import random
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from builders import Inputs, exchange_body, sync_body

from dexlens import jobs
from dexlens.operators.addresses import address_activity
from dexlens.operators.arbitrage import arbitrage_cycles
from dexlens.operators.wallets import trader_sessions
from dexlens.plans.chain import Chain
from dexlens.sources.raw import RawTables

MOST = 10**38 - 1


def fits(n):
    return n if abs(n) <= MOST else None


def whole(value):
    return None if value is None else int(value)


def in_order(row):
    low = lambda v: (v is not None, v if v is not None else 0)
    return low(row["created_at"]), low(row["created_lt"]), row["id"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def event(name, owner, amounts, lp):
    return json.dumps({"parsed_type": "Event", "function_id": 3, "name": name, "headers": {}, "tokens": {"owner": owner, "amounts": amounts, "lp_amount": lp}})


def stored_liquidity(folder):
    """Deposits and withdrawals read from the answers' text, earliest answer per message first."""
    first = {}
    for a in pq.read_table(f"{folder}/decode_results.parquet").to_pylist():
        key = a["fetched_at"], a["status"] != 200, a["body"] is None, a["body"] or ""
        if a["id"] not in first or key < first[a["id"]][0]:
            first[a["id"]] = key, a
    amount = lambda v: int(v) if isinstance(v, str) and v.isascii() and v.isdigit() and len(v) <= 38 else None
    out = {}
    for mid, (_, a) in first.items():
        try:
            body = json.loads(a["body"] or "")
        except ValueError:
            continue
        if a["status"] == 204 or not isinstance(body, dict) or body.get("parsed_type") != "Event" or body.get("headers") != {}:
            continue
        if body.get("name") in ("DepositLiquidity", "WithdrawLiquidity"):
            t = body["tokens"]
            values = [amount(v) for v in [*t["amounts"][:2], t["lp_amount"]]]
            if isinstance(t["owner"], str) and len(t["amounts"]) >= 2 and None not in values:
                out[mid] = 1 if body["name"][0] == "D" else -1, t["owner"], values
    return out


def positions(moves):
    sums = defaultdict(lambda: [0, 0, 0, 0, 0])
    for pool, sign, owner, values in moves:
        own = sums[pool, owner]
        own[0 if sign > 0 else 1] += 1
        for i, v in enumerate(values):
            own[2 + i] += sign * v
    return {(*key, *own[:2], *map(fits, own[2:])) for key, own in sums.items()}


def test_positions_of_stored_events(spark, small):
    senders = {m["id"]: m["src"] for m in rows(Chain(RawTables.load(spark, small)).senders)}
    want = positions((senders[i], *e) for i, e in stored_liquidity(small).items() if senders.get(i) is not None)
    found = [(r[0], r[1], r[2], r[3], *map(whole, r[4:])) for r in jobs.liquidity_positions(spark, small).collect()]
    assert want and set(found) == want and len(found) == len(want)


def test_positions_of_odd_events(spark, tmp_path):
    made = Inputs()
    most = str(MOST)
    for i, (name, owner, amounts, lp) in enumerate([
        ("DepositLiquidity", "u", [most, "5"], "1"), ("DepositLiquidity", "u", [most, 7, "9"], "1"), ("WithdrawLiquidity", "u", [most, "20"], "1"),
        ("DepositLiquidity", "v", [most, "1000000000"], "0"), ("DepositLiquidity", "v", ["1", "0"], "0"), ("WithdrawLiquidity", "v", ["0", "1"], "5"),
        ("DepositLiquidity", "w", ["1"], "1"), ("DepositLiquidity", None, ["1", "1"], "1"), ("DepositLiquidity", "w", ["1", "-1"], "1"), ("depositLiquidity", "w", ["1", "1"], "1"),
        ("DepositLiquidity", "w", "11", "1"), ("DepositLiquidity", "w", ["1", "1"], None),
    ]):
        made.message(f"m{i}", 1_710_000_000 + i, event(name, owner, amounts, lp), src="p")
    made.message("m0", 1_710_000_000, src="p", arrived_at=1_710_009_000)
    found = {r.owner: (r.deposits, r.withdrawals, whole(r.amount0), whole(r.amount1), whole(r.lp_amount)) for r in jobs.liquidity_positions(spark, made.write(str(tmp_path / "raw"))).collect()}
    assert found == {"u": (2, 1, MOST, -8, 1), "v": (2, 1, None, 999999999, -5)}


def reconciled(pairs, syncs, swaps, liquidity):
    tokens = {p["id"]: (p["token0"], p["token1"]) for p in pairs if None not in (p["token0"], p["token1"]) and p["token0"] != p["token1"]}
    by_pool, out = defaultdict(list), set()
    for kind, table in enumerate((syncs, swaps, liquidity)):
        for r in table:
            if r["pool"] in tokens:
                by_pool[r["pool"]].append((in_order(r), kind, r))
    for pool, own in by_pool.items():
        last, change, events = None, [0, 0], 0
        for _, kind, r in sorted(own, key=lambda e: e[0]):
            if kind == 0:
                now = int(r["reserve0"]), int(r["reserve1"])
                if last:
                    out.add((r["id"], pool, last[0], events, *[fits(now[i] - last[1][i] - change[i]) for i in (0, 1)]))
                last, change, events = (r["id"], now), [0, 0], 0
                continue
            events += 1
            for i, token in enumerate(tokens[pool]):
                if kind == 2:
                    change[i] += (1 if r["deposit"] else -1) * int(r[f"amount{i}"])
                else:
                    change[i] += int(r["src_amount"]) - int(r["beneficiary_fee"]) if r["src_token"] == token else 0
                    change[i] -= int(r["dst_amount"]) if r["dst_token"] == token else 0
    return out


def check_reconciliation(spark, folder):
    chain = Chain(RawTables.load(spark, folder))
    want = reconciled(*map(rows, (chain.pairs, chain.pool_syncs, chain.swaps_with_pool, chain.liquidity_with_pool)))
    found = [(*r[:4], whole(r[4]), whole(r[5])) for r in jobs.pool_reconciliation(spark, folder).collect()]
    assert want and set(found) == want and len(found) == len(want)
    return found


def test_reconciliation_of_stored_events(spark, small):
    check_reconciliation(spark, small)


def test_reconciliation_of_odd_events(spark, tmp_path):
    draw, made = random.Random(3), Inputs()
    made.pool("p", "a", "b")
    made.pool("q", "a", "a")
    made.pool("r", "b", "c")
    for i in range(400):
        amount = lambda: draw.choice([0, 1, 999_999_999, 10**9, 123_456_789_012, 10**20, MOST])
        fee = [{"pool_fee": "0", "beneficiary_fee": str(amount()), "beneficiary": "f"}]
        body = draw.choice([
            sync_body([amount(), amount()]), exchange_body("u", draw.choice("abc"), amount(), draw.choice("abc"), amount(), fee),
            event(draw.choice(["DepositLiquidity", "WithdrawLiquidity"]), "u", [str(amount()), str(amount())], "1"),
        ])
        at = draw.choice([None, *[1_710_000_000 + draw.randrange(60) * 1500] * 30])
        made.message(f"m{i:03}", at, body, src=draw.choice("pqr"), created_lt=draw.choice(["0x1", "0x2"]), arrived_at=1_710_100_000 + i)
    found = check_reconciliation(spark, made.write(str(tmp_path / "raw")))
    assert {r[1] for r in found} == {"p", "r"} and any(r[4] is None for r in found)


def round_trips(offers, min_gain):
    rate = {(o["pool"], o["give"], o["get"]): o["rate"] for o in offers}
    by_step = defaultdict(list)
    for (pool, give, get), r in rate.items():
        by_step[give, get].append((pool, r))
    tokens, out = sorted({give for _, give, _ in rate}), {}
    for n in (2, 3):
        for cycle in permutations(tokens, n):
            if cycle[0] != min(cycle):
                continue
            walks = [((), 1.0)]
            for i, give in enumerate(cycle):
                walks = [((*pools, p), g * r) for pools, g in walks for p, r in by_step[give, cycle[(i + 1) % n]] if p not in pools]
            pad = (None,) * (3 - n)
            out |= {(*cycle, *pad, *pools, *pad): g for pools, g in walks if g > min_gain}
    return out


@pytest.mark.parametrize("min_gain", [1.0, 0.99, 0.5])
def test_cycles_of_made_up_pools(spark, min_gain):
    draw = random.Random(9)
    pools = [(f"p{i}", *(draw.sample("abcdef", 2) if i % 2 else ["h", draw.choice("abcdef")]), draw.uniform(0.9, 1.1)) for i in range(45)]
    offers = [o for p, a, b, r in pools for o in ((p, a, b, 0.997 * r), (p, b, a, 0.997 / r))]
    table = spark.createDataFrame(offers, "pool string, give string, get string, rate double")
    found = arbitrage_cycles(table, min_gain).collect()
    want = round_trips(rows(table), min_gain)
    assert want and len(found) == len(want)
    assert {tuple(r[:6]): r.gain for r in found} == pytest.approx(want)


def test_cycles_of_stored_pools(spark, small):
    chain = Chain(RawTables.load(spark, small))
    syncs = {s["id"]: s for s in rows(chain.pool_syncs)}
    offers = []
    for p in rows(chain.pairs):
        left, right = (float(syncs[p["sync_id"]][r]) for r in ("reserve0", "reserve1"))
        if p["token0"] != p["token1"] and left and right:
            offers += [{"pool": p["id"], "give": p[f"token{i}"], "get": p[f"token{1 - i}"], "rate": 0.997 * r} for i, r in enumerate((right / left, left / right))]
    found = jobs.arbitrage_cycles(spark, small, min_gain=0.99).collect()
    assert {tuple(r[:6]): r.gain for r in found} == pytest.approx(round_trips(offers, 0.99))


def activity(messages):
    out = defaultdict(lambda: [0, 0, 0, 0, set(), []])
    for m in messages:
        for way, (own, other) in enumerate(((m["src"], m["dst"]), (m["dst"], m["src"]))):
            if own:
                row = out[own]
                row[way] += 1
                row[2 + way] += int(m["value"] or 0)
                row[4] |= {other} - {None, "", own}
                row[5] += [m["created_at"]] if m["created_at"] is not None else []
    return {(a, s, r, fits(o), fits(i), len(c), min(t, default=None), max(t, default=None)) for a, (s, r, o, i, c, t) in out.items()}


def check_activity(df, messages):
    found = [(*r[:3], whole(r[3]), whole(r[4]), *r[5:]) for r in df.select("address", "sent", "received", "value_out", "value_in", "counterparties", "first_seen", "last_seen").collect()]
    want = activity(messages)
    assert want and set(found) == want and len(found) == len(want)


def test_activity_of_addresses(spark, small):
    check_activity(jobs.address_activity(spark, small), rows(Chain(RawTables.load(spark, small)).messages.select("src", "dst", "value", "created_at")))
    draw = random.Random(2)
    made = [(draw.choice([None, "", "a", "b", "c"]), draw.choice([None, "", "a", "b", "d"]), draw.choice([None, "0", "7", str(MOST)]), draw.choice([None, 5, 9])) for _ in range(60)]
    made += [("e", "f", str(MOST), None), ("e", "e", "0", None)]
    table = spark.createDataFrame(made, "src string, dst string, value string, created_at long").selectExpr("src", "dst", "cast(value AS decimal(38,0)) AS value", "created_at")
    check_activity(address_activity(table), rows(table))


def sessions(swaps, gap):
    by_wallet, out = defaultdict(list), Counter()
    for s in swaps:
        if s["sender"] is not None and s["created_at"] is not None:
            by_wallet[s["sender"]].append(s)
    for wallet, own in by_wallet.items():
        own.sort(key=lambda s: s["created_at"])
        starts = [i for i, s in enumerate(own) if not i or s["created_at"] - own[i - 1]["created_at"] > gap]
        for i, j in zip(starts, [*starts[1:], len(own)]):
            part = own[i:j]
            tokens = {s[t] for s in part for t in ("src_token", "dst_token")} - {None}
            out[wallet, part[0]["created_at"], part[-1]["created_at"], len(part), len(tokens), len({s["pool"] for s in part} - {None})] += 1
    return out


def test_sessions_of_traders(spark, small):
    swaps = rows(Chain(RawTables.load(spark, small)).swaps_with_pool)
    assert Counter(map(tuple, jobs.trader_sessions(spark, small).collect())) == sessions(swaps, 1800)
    draw = random.Random(4)
    pick = lambda *of: draw.choice(of)
    made = [(pick("u", "v", None), pick(None, *[draw.randrange(-200, 2000)] * 9), pick("a", "b", None), pick("a", None), pick("p", "q", None)) for _ in range(300)]
    table = spark.createDataFrame(made, "sender string, created_at long, src_token string, dst_token string, pool string")
    for gap in (0, 1, 10, 50):
        assert Counter(map(tuple, trader_sessions(table, gap).collect())) == sessions(rows(table), gap)
