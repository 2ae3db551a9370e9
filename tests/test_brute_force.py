"""Queries without a reference statement, checked against brute-force versions."""

import pytest
from pyspark.sql import functions as F

from compare import diff
from dexlens import jobs
from dexlens.plans import refresh
from dexlens.plans.chain import Chain
from dexlens.session import fresh_folder
from dexlens.sources.raw import RawTables
from dexlens.sources.store import TableStore

FIRST, LAST, STEP = 1710240000, 1710244800, 1200
TOP = ["build_time", "address", "symbol", "price", "market_volume", "market_volume_rank", "active_traders_24"]


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def same(a, b):
    extra, missing = diff(a, b)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_top_tokens_backfill_is_each_snapshot(spark, tiny):
    backfill = rows(jobs.top_tokens_backfill(spark, tiny, FIRST, LAST, STEP), TOP)
    one_by_one = []
    for t in range(FIRST, LAST + 1, STEP):
        one_by_one += rows(jobs.top_tokens(spark, tiny, as_of=t), TOP)
    assert one_by_one
    same(backfill, one_by_one)


def test_tvl_history_backfill_is_a_sequence_of_refreshes(spark, tiny):
    backfill = rows(jobs.tvl_history_backfill(spark, tiny, FIRST, LAST, STEP), ["build_time", "pool", "token", "reserve"])
    raw = RawTables.load(spark, tiny)
    store = TableStore(spark, fresh_folder(spark, "sequential"))
    refresh.seed_board(store, raw.board_snapshots)
    sequential = []
    for t in range(FIRST, LAST + 1, STEP):
        chain = Chain(raw, created_until=t, materialize=True)
        refresh.append_top_tokens(store, chain, t)
        sequential += rows(refresh.append_tvl(store, chain, t), ["build_time", "pool", "token", "reserve"])
    assert sequential
    same(backfill, sequential)


def test_late_swaps_per_build_counts(spark, tiny):
    got = {r["build_time"]: (r["window_swaps"], r["late_swaps"]) for r in jobs.late_swaps_per_build(spark, tiny, FIRST, LAST, STEP).collect()}
    swaps = Chain(RawTables.load(spark, tiny)).swaps_with_pool.select("created_at", "arrived_at").collect()
    for t in range(FIRST, LAST + 1, STEP):
        inside = [s for s in swaps if s["created_at"] is not None and t - 86400 < s["created_at"] <= t]
        late = [s for s in inside if s["arrived_at"].timestamp() > t]
        key = [k for k in got if int(k.timestamp()) == t][0]
        assert got[key] == (len(inside), len(late))


def test_approx_active_traders_bound(spark, small):
    exact = {r["token"]: r["active_traders_24"] for r in jobs.active_traders(spark, small).collect()}
    approx = {r["token"]: r["active_traders_24"] for r in jobs.approx_active_traders(spark, small).collect()}
    assert set(exact) == set(approx)
    for token, n in exact.items():
        assert abs(approx[token] - n) <= max(1, 0.05 * n)


def test_ingest_lag_quantiles_ranks(spark, tiny):
    lags = jobs.ingest_lag(spark, tiny).join(
        jobs.normalize_messages(spark, tiny).select("feed_offset", "arrived_at"), "feed_offset"
    ).where("lag_seconds IS NOT NULL").withColumn("hour", F.date_trunc("hour", "arrived_at"))
    per_hour = {}
    for r in lags.select("hour", "lag_seconds").collect():
        per_hour.setdefault(r["hour"], []).append(r["lag_seconds"])
    for r in jobs.ingest_lag_quantiles(spark, tiny).collect():
        values = sorted(per_hour[r["hour"]])
        n = len(values)
        assert r["records"] == n and r["max_lag"] == values[-1]
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks), (q, v)


def test_ingest_lag_reports_max_and_average(spark, tiny):
    from pyspark.sql import Observation

    seen = Observation("lag")
    lags = [r["lag_seconds"] for r in jobs.ingest_lag(spark, tiny, observation=seen).collect()]
    values = [x for x in lags if x is not None]
    assert seen.get["max_lag_seconds"] == max(values)
    assert seen.get["avg_lag_seconds"] == pytest.approx(sum(values) / len(values))


def test_insert_if_absent_law(spark, tiny):
    cols = ["id", "src", "dst", "created_at", "created_lt", "value", "type"]
    inserted = rows(jobs.insert_if_absent(spark, tiny), cols)
    at = F.timestamp_seconds(F.lit(jobs.START))
    raw = RawTables.load(spark, tiny)
    early = Chain(RawTables(raw.feed_records.where(F.col("arrived_at") < at), raw.decode_results, raw.token_metadata,
                            raw.pool_root_results, raw.board_snapshots)).messages
    same(rows(early, cols) + inserted, rows(jobs.index_messages(spark, tiny), cols))


def test_pool_state_upsert_law(spark, tiny):
    cols = ["id", "token0", "token1", "lp", "sync_id", "sync_created_at", "sync_created_lt"]
    same(rows(jobs.pool_state_upsert(spark, tiny), cols), rows(jobs.register_pools(spark, tiny), cols))


def test_token_info_view(spark, tiny):
    cols = ["id", "standard", "symbol", "name", "decimals", "created_at", "root_owner", "total_supply"]
    view = jobs.token_info_view(spark, tiny)
    same(rows(spark.table("token_info"), cols), rows(jobs.enrich_tokens(spark, tiny), cols))
    assert view.columns == ["id", "standard", "symbol", "name", "decimals", "created_at", "root_owner", "total_supply", "updated_at"]


def test_top_tokens_snapshot_replaces_its_build_time(spark, tiny):
    board = jobs.top_tokens_snapshot(spark, tiny)
    raw = RawTables.load(spark, tiny)
    top = jobs.top_tokens(spark, tiny)
    same(rows(board, TOP), rows(raw.board_snapshots, TOP) + rows(top, TOP))


def test_top_tokens_as_seen_without_late_input(spark, tmp_path):
    from builders import N, Inputs, exchange_body

    g = Inputs()
    g.token(N, "NAT", 9)
    g.token("0:t", "T", 9)
    t0 = 1700000000
    for i in range(5):
        g.message(f"s{i}", t0 - 100 * i, exchange_body(f"u{i}", N, 30 * 10**9, "0:t", 10**9), arrived_at=t0 - 100 * i + 1)
    folder = g.write(str(tmp_path))
    same(rows(jobs.top_tokens_as_seen(spark, folder, as_of=t0 + 10), TOP), rows(jobs.top_tokens(spark, folder, as_of=t0 + 10), TOP))


def test_message_round_trips(spark, tiny):
    import json

    scanned = {r["feed_offset"]: r for r in jobs.message_feed_scan(spark, tiny).collect()}
    published = [json.loads(r["payload"]) for r in jobs.message_feed_publish(spark, tiny).collect()]
    assert len(published) == len(scanned)
    assert all(set(p["messages"]) == {"created_at", "created_lt", "id", "src", "dst", "msg_type_name", "value",
                                       "fwd_fee", "ihr_fee", "import_fee", "bounce", "bounced"} for p in published)
    cols = ["id", "msg_type_name", "created_at"]
    same(rows(jobs.decode_queue_roundtrip(spark, tiny), cols), rows(jobs.route_external_messages(spark, tiny), cols))
