"""The trade tape across arrival orders, restarts and replays, and distinct traders from daily sketches."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dexlens import jobs, streaming
from dexlens.operators import trader_sketches as S
from dexlens.plans.chain import Chain
from dexlens.schemas import SWAP_TAPE, TAPE_SWAPS, TAPE_SYNCS
from dexlens.sources.raw import RawTables
from dexlens.sources.store import TableStore
from dexlens.streaming import tape as T

DAY = dt.timedelta(days=1)


def place(row):
    low = lambda v: (v is not None, v if v is not None else 0)
    return low(row["created_lt"]), row["id"]


def tape(swaps, syncs):
    by_key, out = defaultdict(list), {}
    for s in syncs:
        by_key[s["pool"], s["created_at"]].append(s)
    for s in swaps:
        later = [] if None in (s["pool"], s["created_at"]) else [y for y in by_key[s["pool"], s["created_at"]] if place(y) > place(s)]
        sync = min(later, key=place, default=defaultdict(lambda: None))
        own = [s[c] for c in SWAP_TAPE.fieldNames()[:7]]
        out[s["id"]] = (*own, sync["id"], sync["reserve0"], sync["reserve1"])
    return out


def check_tape(found, swaps, syncs):
    found, want = found.collect(), tape([r.asDict() for r in swaps.collect()], [r.asDict() for r in syncs.collect()])
    assert len(found) == len(want) and {r.id: tuple(r) for r in found} == want
    return [r.sync_id for r in found]


def test_tape_of_stored_swaps(spark, small):
    chain = Chain(RawTables.load(spark, small))
    partners = check_tape(streaming.stream_swap_with_sync(spark, small), chain.swaps_with_pool, chain.pool_syncs)
    assert any(partners) and None in partners


def test_tape_in_any_order_with_restart_and_replay(spark, tmp_path):
    # Made-up swaps and syncs of few pools and seconds, two days apart, with ties and nulls.
    draw = random.Random(8)
    key = lambda i: (f"m{i:03}", draw.choice(["p", "q", None]), draw.choice([None, *[1_710_000_000 + draw.randrange(3) * 86_400 + draw.randrange(4)] * 12]), draw.choice([None, 1, 2, 3]))
    swaps = spark.createDataFrame([(*key(i), "a", None, "b", None) for i in range(120)], TAPE_SWAPS)
    syncs = spark.createDataFrame([(*key(i), None, None) for i in range(120, 220)], TAPE_SYNCS).selectExpr("* EXCEPT (reserve0)", "cast(substr(id, 2) AS decimal(38,0)) AS reserve0").select(*TAPE_SYNCS.fieldNames())
    store = TableStore(spark, str(tmp_path / "tables"))
    for part in range(3):
        for name, rows in (("swaps", swaps), ("syncs", syncs)):
            rows.where(f"crc32(id) % 3 = {part}").coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        T.tape_stream(spark, str(tmp_path / "swaps"), str(tmp_path / "syncs"), store, str(tmp_path / "cp"), max_files=1)
    partners = check_tape(T.read_tape(store), swaps, syncs)
    assert any(partners) and None in partners
    again = swaps.withColumn("is_swap", F.lit(True)).unionByName(syncs.withColumn("is_swap", F.lit(False)), allowMissingColumns=True)
    last = max(store.written("swap_tape", "batch"))
    T.tape_batch(again.where("crc32(id) % 3 = 2"), store, last)
    check_tape(T.read_tape(store), swaps, syncs)


def test_tape_without_rows(spark):
    assert T.with_next_sync(spark.createDataFrame([], TAPE_SWAPS), spark.createDataFrame([], TAPE_SYNCS)).count() == 0


def ranges(swaps, first, last):
    days = [first + i * DAY for i in range((last - first).days + 1)]
    active, out = defaultdict(lambda: defaultdict(set)), {}
    for s in swaps:
        if s["sender"] is not None and s["created_at"] is not None:
            day = dt.datetime.fromtimestamp(s["created_at"], dt.timezone.utc).date()
            for token in {s["src_token"], s["dst_token"]} - {None}:
                active[token][day].add(s["sender"])
    for token, by_day in active.items():
        for i, a in enumerate(days):
            wallets = set()
            for b in days[i:]:
                wallets |= by_day.get(b, set())
                if wallets:
                    out[token, a, b] = len(wallets)
    return out


def check_ranges(found, want):
    found = found.collect()
    assert want and {tuple(r[:3]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        exact = want[tuple(r[:3])]
        assert abs(r.traders - exact) <= max(1, 0.05 * exact), r


def test_traders_of_stored_swaps(spark, small):
    swaps = [r.asDict() for r in jobs.exchange_events(spark, small).collect()]
    check_ranges(jobs.distinct_traders_any_range(spark, small), ranges(swaps, jobs.FIRST_DAY, jobs.LAST_DAY))


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up swaps of thousands of wallets, most of them active on several days; day 3 has none."""
    return spark.range(60_000).selectExpr(
        "if(id % 97 = 0, null, concat('w', hash(id) % 9000)) AS sender", "1709251200 + 86400 * element_at(array(0, 1, 2, 4, 5), cast(1 + id % 5 AS int)) + id % 86400 AS created_at",
        "if(id % 3 = 0, 'a', null) AS src_token", "if(id % 7 = 0, 'b', 'a') AS dst_token",
    )


def test_traders_of_a_crowd(spark, crowd, tmp_path):
    first, last, path = dt.date(2024, 3, 1), dt.date(2024, 3, 7), str(tmp_path / "sketches")
    want = ranges([r.asDict() for r in crowd.collect()], first, last)
    early = "created_at < 1709251200 + 86400 * 2"
    S.store_sketches(S.daily_sketches(crowd.where(early)), path)
    S.store_sketches(S.daily_sketches(crowd.where(f"NOT {early}")), path)  # further days leave the earlier ones alone
    check_ranges(S.traders_of_all_ranges(S.stored_sketches(spark, path, first, last), first, last), want)
    part = S.traders_in_range(S.stored_sketches(spark, path, first + DAY, first + 4 * DAY)).collect()
    for r in part:
        assert r.traders == pytest.approx(want[r.token, first + DAY, first + 4 * DAY], rel=0.05)
    assert {r.token for r in part} == {"a", "b"}
