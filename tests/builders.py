"""Builds small raw input folders (feed records and lookup answers) for tests.

All addresses, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from dexlens.config import NATIVE

UTC = dt.timezone.utc


def ts(epoch: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch, UTC)


def envelope(mid, created_at, src="0:pool", dst="", type_="ExtOut", created_lt="0x1", **extra):
    msg = {
        "created_at": created_at,
        "created_lt": created_lt,
        "id": mid,
        "src": src,
        "dst": dst,
        "msg_type_name": type_,
        "value": None,
        "fwd_fee": "0x0",
        "ihr_fee": None,
        "import_fee": None,
        "bounce": None,
        "bounced": None,
    }
    msg.update(extra)
    return json.dumps({"messages": msg})


def exchange_body(sender, spent_token, spent, received_token, received, fees=None, recipient=None):
    if fees is None:
        fees = [{"pool_fee": "0", "beneficiary_fee": "0", "beneficiary": "0:fee"}]
    return json.dumps(
        {
            "parsed_type": "Event",
            "function_id": 1,
            "name": "Exchange",
            "headers": {},
            "tokens": {
                "sender": sender,
                "recipient": recipient or sender,
                "spentTokenRoot": spent_token,
                "spentAmount": str(spent),
                "receiveTokenRoot": received_token,
                "receiveAmount": str(received),
                "fees": fees,
            },
        }
    )


def sync_body(reserves, lp=1):
    return json.dumps(
        {"parsed_type": "Event", "function_id": 2, "name": "Sync", "headers": {},
         "tokens": {"reserves": [str(r) for r in reserves], "lp_supply": str(lp)}}
    )


class Inputs:
    """Accumulates raw rows and writes them as the five Parquet inputs of a folder."""

    def __init__(self):
        self.feed = []
        self.answers = []
        self.metadata = []
        self.roots = []
        self.board = []
        self._offset = 0

    def record(self, payload, arrived_at):
        self.feed.append((self._offset, ts(arrived_at), payload))
        self._offset += 1

    def message(self, mid, created_at, body=None, src="0:pool", arrived_at=None, status=200, fetched_at=None, **extra):
        arrived_at = created_at + 1 if arrived_at is None else arrived_at
        self.record(envelope(mid, created_at, src=src, **extra), arrived_at)
        if body is not None or status == 204:
            self.answers.append((mid, status, body, ts(fetched_at if fetched_at is not None else arrived_at + 1)))

    def token(self, address, symbol, decimals, fetched_at=1600000000, **extra):
        row = {
            "address": address, "standard": "ft-v2", "symbol": symbol, "name": symbol, "decimals": decimals,
            "updateTime": 1, "createdAt": 1, "lastTransferTimestamp": 1, "rootOwner": "0:owner",
            "totalSupply": "1000", "fetched_at": ts(fetched_at),
        }
        row.update(extra)
        self.metadata.append(row)

    def pool(self, pool, token0, token1, lp="0:lp", shape="pair", fetched_at=1600000000):
        if shape == "pair":
            out = {"left": token0, "right": token1, "lp": lp}
        else:
            out = {"roots": [token0, token1], "lp": lp}
        self.roots.append((pool, json.dumps(out), ts(fetched_at)))

    def write(self, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        tz = pa.timestamp("us", tz="UTC")
        amount = pa.decimal128(38, 0)
        pq.write_table(pa.table({
            "feed_offset": pa.array([r[0] for r in self.feed], pa.int64()),
            "arrived_at": pa.array([r[1] for r in self.feed], tz),
            "payload": pa.array([r[2] for r in self.feed], pa.string()),
        }), f"{folder}/feed_records.parquet")
        pq.write_table(pa.table({
            "id": pa.array([r[0] for r in self.answers], pa.string()),
            "status": pa.array([r[1] for r in self.answers], pa.int32()),
            "body": pa.array([r[2] for r in self.answers], pa.string()),
            "fetched_at": pa.array([r[3] for r in self.answers], tz),
        }), f"{folder}/decode_results.parquet")
        cols = ["address", "standard", "symbol", "name", "decimals", "updateTime", "createdAt",
                "lastTransferTimestamp", "rootOwner", "totalSupply", "fetched_at"]
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(),
                 pa.int64(), pa.string(), pa.string(), tz]
        pq.write_table(pa.table({c: pa.array([r[c] for r in self.metadata], t) for c, t in zip(cols, types)}),
                       f"{folder}/token_metadata.parquet")
        pq.write_table(pa.table({
            "pool": pa.array([r[0] for r in self.roots], pa.string()),
            "output": pa.array([r[1] for r in self.roots], pa.string()),
            "fetched_at": pa.array([r[2] for r in self.roots], tz),
        }), f"{folder}/pool_root_results.parquet")
        pq.write_table(pa.table({
            "build_time": pa.array([r[0] for r in self.board], tz),
            "address": pa.array([r[1] for r in self.board], pa.string()),
            "symbol": pa.array([r[2] for r in self.board], pa.string()),
            "price": pa.array([r[3] for r in self.board], pa.float64()),
            "market_volume": pa.array([r[4] for r in self.board], amount),
            "market_volume_rank": pa.array([r[5] for r in self.board], pa.int64()),
            "active_traders_24": pa.array([r[6] for r in self.board], pa.int64()),
        }), f"{folder}/board_snapshots.parquet")
        return folder


N = NATIVE
