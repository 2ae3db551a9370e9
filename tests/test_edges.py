"""Edge cases of the indexer, decoder and leaderboard on rows built by the test.

Payloads below are made up for the tests, including the deliberately broken ones.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import N, Inputs, envelope, exchange_body, sync_body
from dexlens import jobs
from dexlens.config import MartParams
from dexlens.functions.hex import hex_to_bigint
from dexlens.operators import leaderboard as LB
from dexlens.operators import trades as T

T0 = 1709900000


def hex_model(text):
    """Plain-Python statement of the hex rule."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(?:0[xX])?0*([0-9a-fA-F]{1,16})", text)
    if not m:
        return None
    v = int(m.group(1), 16)
    return v if v <= 2**63 - 1 else None


HEX_CASES = [None, "0x0", "0x1f", "0X1F", "1f", "0x7fffffffffffffff", "0x8000000000000000", "0x1zz", " 0x1f",
             "", "0x_ff", "0x", "0x00000000000000000001", "-1", "0xffffffffffffffff", "0x+1"]


def test_hex_examples(spark):
    df = spark.createDataFrame([(t,) for t in HEX_CASES], "t string")
    got = [r[0] for r in df.select(hex_to_bigint(F.col("t"))).collect()]
    assert got == [hex_model(t) for t in HEX_CASES]
    assert got[:4] == [None, 0, 31, 31] and got[5] == 2**63 - 1 and got[6] is None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789abcdefABCDEFxX _+-z", max_size=20),
                          st.integers(0, 2**64).map(hex)), min_size=200, max_size=200))
def test_hex_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hex_to_bigint(F.col("t"))).collect()]
    assert got == [hex_model(t) for t in texts]


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    g = Inputs()
    # the same id delivered twice with a changed value: the first arrival wins
    g.record(envelope("m1", T0, value="0x1"), T0 + 5)
    g.record(envelope("m1", T0, value="0x2"), T0 + 9)
    # unusable records, one per rule
    g.record("{not json", T0)
    g.record(json.dumps({"messages": None}), T0)
    g.record(json.dumps({"messages": {"id": ""}}), T0)
    g.record(envelope("m2", T0, value="0x1zz"), T0)
    g.record(envelope("m3", T0, bounced="true"), T0)
    g.record(envelope("m4", 1.5), T0)
    # decoder answers: parsed_type null, unknown event with extra keys, fee and reserve problems
    g.message("e1", T0, json.dumps({"parsed_type": None, "name": "Exchange", "headers": {}}))
    g.message("e2", T0, json.dumps({"parsed_type": "Event", "function_id": 7, "name": "Odd", "headers": {},
                                   "memo": "x" * 500, "trace": {"a": [1, {"b": None}]}}))
    g.message("e3", T0, exchange_body("u", "0:a", 1, N, 1, fees=[]))
    g.message("e4", T0, exchange_body("u", "0:a", 1, N, 1, fees=[{"pool_fee": "1", "beneficiary_fee": "1", "beneficiary": "b"}] * 2))
    g.message("e5", T0, exchange_body("u", "0:a", "1" * 39, N, 1))
    g.message("e6", T0, sync_body([5]), src="0:p")
    g.message("e7", T0, sync_body([5, 6, 7]), src="0:p")
    g.message("e8", T0, None, status=204)
    g.message("e9", T0, json.dumps({"parsed_type": "Event", "name": "Sync", "headers": {"expire": 1}}))
    g.message("e10", T0)  # no answer yet
    g.pool("0:p", "0:a", N)
    return g.write(str(tmp_path_factory.mktemp("dirty")))


def test_first_arrival_wins(spark, dirty):
    rows = {r["id"]: r for r in jobs.index_messages(spark, dirty).collect()}
    assert rows["m1"]["value"] == 1
    assert "m2" not in rows and "m3" not in rows and "m4" not in rows


def test_feed_rejects_have_reasons(spark, dirty):
    feed = sorted(r["reason"] for r in jobs.rejected_records(spark, dirty).where("stage = 'feed'").collect())
    assert feed == sorted(["bad_json", "no_messages", "no_id", "bad_hex", "bad_type", "bad_type"])


def test_decoder_outcomes(spark, dirty):
    out = {r["id"]: r["outcome"] for r in jobs.classify_decodes(spark, dirty).collect()}
    assert out["e1"] == "unsupported_type"
    assert out["e8"] == "no_content"
    assert out["e9"] == "bad_headers"
    assert out["e10"] == "pending"
    assert out["e2"] == "event"


def test_unknown_event_keeps_extra_keys(spark, dirty):
    row = jobs.decoded_events(spark, dirty).where("id = 'e2'").first()
    assert row["name"] == "Odd" and row["function_id"] == 7
    assert json.loads(row["data"]) == {"memo": "x" * 500, "trace": {"a": [1, {"b": None}]}}


def test_swap_and_sync_rejects(spark, dirty):
    rej = {(r["id"], r["stage"]): r["reason"] for r in jobs.rejected_records(spark, dirty).collect()}
    assert rej[("e3", "exchange")] == "fee_count"
    assert rej[("e4", "exchange")] == "fee_count"
    assert rej[("e5", "exchange")] == "bad_amount"
    assert rej[("e6", "sync")] == "short_reserves"
    assert ("e7", "sync") not in rej
    syncs = {r["id"]: r for r in jobs.sync_events(spark, dirty).collect()}
    assert (syncs["e7"]["reserve0"], syncs["e7"]["reserve1"]) == (5, 6)
    # the event rows of rejected swaps are kept for reprocessing
    assert {"e3", "e4", "e5"} <= {r["id"] for r in jobs.decoded_events(spark, dirty).collect()}


def _legs(spark, rows, as_of=T0):
    import decimal

    rows = [tuple(decimal.Decimal(v) if i in (4, 6, 7) else v for i, v in enumerate(r)) for r in rows]
    swaps = spark.createDataFrame(rows, "id string, created_at long, sender string, src_token string, "
                                  "src_amount decimal(38,0), dst_token string, dst_amount decimal(38,0), pool_fee decimal(38,0)")
    return T.trades_window(swaps, as_of)


def test_price_keeps_small_ratios(spark):
    # 1 native buys 3 whole tokens of an 18-decimal token: price 1/3, not 0
    trades = _legs(spark, [("b", T0, "u", N, 10**9, "0:t18", 3 * 10**18, 0)])
    board = LB.Leaderboard(trades, spark.createDataFrame([("0:t18", "T", 18)], "id string, symbol string, decimals long"))
    assert board.prices.first()["price"] == pytest.approx(1 / 3, rel=1e-12)


@pytest.mark.parametrize("raw,whole", [(10499999500, 10), (10500000000, 11), (100400000000, 100), (100500000000, 101)])
def test_volume_rounds_once(spark, raw, whole):
    trades = _legs(spark, [("b", T0, "u", N, raw, "0:t", 1, 0)])
    assert LB.Leaderboard(trades, spark.createDataFrame([], "id string, symbol string, decimals long")).direct_volume.first()[
        "market_volume_native"] == whole


def test_native_to_native_swap(spark):
    trades = _legs(spark, [("nn", T0, "u", N, 5 * 10**9, N, 5 * 10**9, 0)])
    tokens = spark.createDataFrame([(N, "NAT", 9)], "id string, symbol string, decimals long")
    board = LB.Leaderboard(trades, tokens, MartParams(min_volume=1))
    assert sorted(r["direction"] for r in board.direct.collect()) == ["buy", "sell"]
    top = board.top.collect()
    assert len(top) == 1 and top[0]["active_traders_24"] == 1 and top[0]["market_volume"] == 10


def test_rank_cutoff_branch(spark):
    # two small tokens: with a cutoff of 1 the second-ranked one is listed although its volume is tiny
    trades = _legs(spark, [("a", T0, "u", N, 5 * 10**9, "0:x", 1, 0), ("b", T0, "v", N, 3 * 10**9, "0:y", 1, 0)])
    tokens = spark.createDataFrame([("0:x", "X", 9), ("0:y", "Y", 9)], "id string, symbol string, decimals long")
    board = LB.Leaderboard(trades, tokens, MartParams(rank_cutoff=1))
    assert [r["address"] for r in board.top.collect()] == ["0:y"]


def test_window_bounds(spark):
    trades = _legs(spark, [("edge", T0 - 86400, "u", N, 1, "0:t", 1, 0), ("now", T0, "u", N, 1, "0:t", 1, 0)])
    assert [r["id"] for r in trades.collect()] == ["now"]


def test_older_sync_arriving_last_keeps_pointer(spark, tmp_path):
    g = Inputs()
    g.pool("0:p", "0:a", N)
    g.message("new", T0 + 100, sync_body([1, 2]), src="0:p", arrived_at=T0 + 101)
    g.message("old", T0, sync_body([3, 4]), src="0:p", arrived_at=T0 + 500)
    folder = g.write(str(tmp_path))
    assert jobs.register_pools(spark, folder).first()["sync_id"] == "new"
    assert jobs.track_pool_state(spark, folder).first()["sync_id"] == "new"


def test_pool_price_history_handles_zero_reserves(spark, tmp_path):
    g = Inputs()
    g.token(N, "NAT", 9)
    g.token("0:t6", "T6", 6)
    g.pool("0:p", N, "0:t6")
    g.message("swap", T0, exchange_body("u", N, 10**9, "0:t6", 2 * 10**6))  # makes both tokens known
    g.message("y1", T0 + 1, sync_body([4 * 10**9, 10 * 10**6]), src="0:p")
    g.message("y2", T0 + 2, sync_body([0, 10 * 10**6]), src="0:p")
    folder = g.write(str(tmp_path))
    prices = {r["id"]: r["price"] for r in jobs.pool_price_history(spark, folder).collect()}
    assert prices["y1"] == pytest.approx(2.5)  # 10 whole T6 per 4 whole native
    assert prices["y2"] is None
