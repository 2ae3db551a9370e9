"""Reports and lookups with hand-worked results, exact JSON values, and how much a late micro-batch reads.

All ids, addresses and amounts are made up for the tests.
"""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from builders import N, Inputs, exchange_body, sync_body, ts
from dexlens import jobs
from dexlens.operators.decode import decode_requests
from dexlens.plans import refresh
from dexlens.sources.store import TableStore

T0 = 1709900000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    a = Inputs()
    fee = lambda pool, own: [{"pool_fee": str(pool), "beneficiary_fee": str(own), "beneficiary": "0:fee"}]
    a.message("m1", T0, exchange_body("0:u", N, 10, "0:a", 20, fees=fee(3, 1)), src="0:p1")
    a.message("m2", T0 + 1, exchange_body("0:u", N, 10, "0:b", 20, fees=fee(4, 0)), src="0:p1")
    a.message("m3", T0 + 2, exchange_body("0:v", "0:b", 5, "0:b", 6, fees=fee(5, 2)), src="0:p2")
    a.message("m4", T0 + 3, sync_body([1, 2]), src="0:p1")
    a.message("m5", T0 + 4, sync_body([3, 4]), src="0:p2")
    a.message("m6", T0 + 5, sync_body([5, 6]), src="0:p2")
    a.message("m7", T0 + 6)
    # m1 comes again later, the same and then with another value; m4 is answered twice.
    a.message("m1", T0, src="0:p1", arrived_at=T0 + 50)
    a.message("m1", T0, src="0:p1", arrived_at=T0 + 60, value="0x5")
    a.answers.append(("m4", 204, None, ts(T0 + 99)))
    a.token("0:a", "A", 9)
    a.token(N, "N", 9)
    a.token("0:a", "A2", 9, fetched_at=1600000001)
    a.token("0:c", None, 9)
    a.token("0:c", None, 9, fetched_at=1600000001)
    a.pool("0:p1", N, "0:a")
    return a.write(str(tmp_path_factory.mktemp("lookups")))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_reports_by_hand(spark, folder):
    assert rows(jobs.unknown_tokens(spark, folder)) == Counter([("0:b", 2)])
    assert rows(jobs.unknown_pools(spark, folder)) == Counter([("0:p2", 2)])
    fees = Counter([("0:fee", N, 2, Decimal(1), Decimal(7)), ("0:fee", "0:b", 1, Decimal(2), Decimal(5))])
    assert rows(jobs.beneficiary_fee_totals(spark, folder)) == fees
    (again,) = jobs.duplicate_delivery_report(spark, folder).collect()
    assert (again.id, again.deliveries, again.versions, again.first_offset) == ("m1", 3, 2, 0)
    assert (again.last_arrived_at - again.first_arrived_at).total_seconds() == 59
    drift = Counter([("0:a", 2, 2, "A", "A2", True), ("0:c", 2, 1, None, None, False)])
    assert rows(jobs.token_metadata_drift(spark, folder)) == drift


def test_answers_by_hand(spark, folder):
    found = {r.id: r for r in jobs.attach_decodes(spark, folder).collect()}
    assert len(found) == 7
    assert [i for i, r in found.items() if r.pending] == ["m7"] and found["m7"].status is None
    assert found["m4"].status == 200 and json.loads(found["m4"].body)["name"] == "Sync"


def test_latest_prices_in_python(spark, small):
    board = spark.read.parquet(f"{small}/board_snapshots.parquet").selectExpr("address", "unix_micros(build_time) AS at", "price").collect()
    for as_of in (1709251200, 1709230000):
        latest = defaultdict(int)
        for r in board:
            if r.at <= as_of * 1_000_000:
                latest[r.address] = max(latest[r.address], r.at)
        want = Counter((r.address, r.at, r.price) for r in board if latest.get(r.address) == r.at)
        assert rows(jobs.latest_prices(spark, small, as_of).selectExpr("address", "unix_micros(build_time)", "price")) == want


def test_json_values_stay_exact(spark, tmp_path):
    long = 1234567890123456789012345678901234567890
    head = '"parsed_type":"Event","function_id":1,"headers":{}'
    sync = '{%s,"name":"Sync","tokens":{"reserves":[1.0,%s,3],"reserves":[7,8],"lp_supply":5,"lp_supply":12345678901234567890}}'
    swap = exchange_body("0:u", N, 10, "0:a", 20).replace('"spentAmount": "10"', '"spentAmount": 5, "spentAmount": 7')
    other = '{%s,"name":"Mint","amount":%d,"amount":%d,"memo":"say \\"%d\\" \\u00e9\\n","nested":{"x":[-%d,1.5,null]},"none":null,"q\\"":true}'
    a = Inputs()
    a.message("s", T0, sync % (head, 2))
    a.message("f", T0, (sync % (head, 2)).replace("[7,8]", "[7,8.0]"))
    a.message("x", T0, swap)
    a.message("o", T0, other % (head, 1, long, long, long))
    folder = a.write(str(tmp_path))
    data = {r.id: json.loads(r.data) for r in jobs.decoded_events(spark, folder).collect()}
    assert data["o"] == {"amount": long, "memo": f'say "{long}" é\n', "nested": {"x": [-long, 1.5, None]}, "none": None, 'q"': True}
    (stored,) = jobs.sync_events(spark, folder).collect()
    assert stored.id == "s"
    tokens = data["s"]["tokens"]
    assert [stored.reserve0, stored.reserve1, stored.lp_supply] == [*tokens["reserves"], tokens["lp_supply"]] == [7, 8, 12345678901234567890]
    (swapped,) = jobs.exchange_events(spark, folder).collect()
    assert swapped.src_amount == data["x"]["tokens"]["spentAmount"] == 7


def test_rerun_empties_snapshots_without_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    frame = lambda *hours: spark.createDataFrame([(h * 3600, "0:a", 1.0) for h in hours], "t long, address string, price double").selectExpr(
        "timestamp_seconds(t) AS build_time", "address", "'A' AS symbol", "price", "cast(1 AS decimal(38,0)) AS market_volume",
        "1L AS market_volume_rank", "1L AS active_traders_24",
    )
    at = lambda: sorted(r[0] for r in refresh.board(store).selectExpr("unix_seconds(build_time) div 3600").collect())
    store.write_snapshot(frame(1, 2, 3), refresh.BOARD)
    store.write_snapshot(frame(3), refresh.BOARD, instants=[2 * 3600, 3 * 3600])
    assert at() == [1, 3]
    store.write_snapshot(frame(), refresh.BOARD, instants=[3 * 3600])
    assert at() == [1]
