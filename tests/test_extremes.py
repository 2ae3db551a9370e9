"""Amounts, times and texts at the edge of what a feed can hold, and reruns that find nothing.

All addresses, ids and amounts are made up.
"""

import pytest
from builders import Inputs, envelope, exchange_body, ts

from dexlens import jobs, schemas
from dexlens.config import NATIVE
from dexlens.plans import refresh
from dexlens.sources.store import TableStore

NOW, HUGE, TOKEN = 1710244800, 10**38 - 1, "0:token"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    g = Inputs()
    g.token(NATIVE, "NAT", 9)
    g.token(TOKEN, "T", 9)
    g.pool("0:pool", NATIVE, TOKEN)
    for i in range(3):
        g.message(f"s{i}", NOW - 60 - i, exchange_body("0:wallet", TOKEN, HUGE, NATIVE, HUGE))
    g.message("far", 1710244800000000, exchange_body("0:wallet", TOKEN, 5, NATIVE, 5), arrived_at=NOW)
    fraction = exchange_body("0:wallet", TOKEN, 5, NATIVE, 7).replace('"7"', "7.0")
    g.message("fraction", NOW - 5, fraction)
    g.message("integer", NOW - 90000, fraction.replace("7.0", "7"))
    g.message("newline", NOW - 5, exchange_body("0:wallet", TOKEN, "5\n", NATIVE, 7))
    g.record(envelope("hexline", NOW - 5, fwd_fee="0x1f\n"), NOW)
    g.record(envelope("twice", NOW - 5).replace('"id": "twice"', '"id": "once", "id": "twice"'), NOW)
    return g.write(str(tmp_path_factory.mktemp("extremes")))


def test_sums_beyond_38_digits(spark, folder):
    volume = (3 * HUGE + 5 * 10**8) // 10**9
    assert int(jobs.direct_volume(spark, folder, NOW).first().market_volume_native) == volume
    assert int(jobs.market_volume(spark, folder, NOW).first().market_volume) == volume
    assert int(jobs.trader_volume_24h(spark, folder, NOW).first().market_volume) == volume
    assert jobs.recent_vwap(spark, folder, NOW).first().price_raw == pytest.approx(1)
    assert volume in {int(r.native_volume) for r in jobs.pool_swap_activity(spark, folder).collect()}
    assert volume in {int(r.volume) for r in jobs.token_daily_volume(spark, folder).collect()}


def test_a_time_beyond_the_calendar_keeps_its_rows(spark, folder):
    assert {r.id: r.time for r in jobs.dex_swaps(spark, folder).collect()}["far"] is None
    assert sum(r.requests for r in jobs.decode_outcome_summary(spark, folder).collect()) == 8
    lag = {r.id: r.lag_seconds for r in jobs.ingest_lag(spark, folder).collect()}
    assert lag["far"] == NOW - 1710244800000000 and lag["s0"] == 1


def test_strict_texts_and_numbers(spark, folder):
    reasons = {(r.stage, r.reason) for r in jobs.rejected_records(spark, folder).collect()}
    swaps = {r.id for r in jobs.exchange_events(spark, folder).collect()}
    assert ("exchange", "bad_amount") in reasons and any(reason == "bad_hex" for _, reason in reasons)
    assert swaps == {"s0", "s1", "s2", "far", "integer"}
    assert "twice" in {r.id for r in jobs.normalize_messages(spark, folder).collect()}


def test_an_empty_result_replaces_the_earlier_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    row = spark.createDataFrame([(ts(NOW), TOKEN, "T", 1.0, None, 1, 1)], schemas.BOARD)
    store.replace_snapshot(row, refresh.BOARD, NOW)
    store.replace_snapshot(row.limit(0), refresh.BOARD, NOW)
    assert refresh.board(store).count() == 0
    pending = spark.createDataFrame([("m", NOW)], schemas.PENDING)
    store.write_batch(pending, "pending", 0)
    store.write_batch(pending.limit(0), "pending", 1)
    assert store.newest_before("pending", schemas.PENDING, 1).count() == 1
    assert store.newest_before("pending", schemas.PENDING, 2).count() == 0
