"""The deployed services and the live refresh give what the batch jobs give."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff
from dexlens import jobs
from dexlens.plans import refresh
from dexlens.plans.chain import Chain
from dexlens.session import fresh_folder
from dexlens.sources.raw import RawTables
from dexlens.sources.store import TableStore

TRACE = ["id", "type", "requests", "outcome", "stored_in", "pool"]


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def same(a, b):
    extra, missing = diff(a, b)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{'sf0.001' if request.param == 'tiny' else 'odd'}"


def expected_trace(spark, folder):
    chain = Chain(RawTables.load(spark, folder))
    sent = chain.normalized.where("type = 'ExtOut'").groupBy("id").agg(F.count("*").alias("requests"))
    outcomes = chain.classified.select("id", "outcome")
    stored = {r.id: "decoded_events" for r in chain.events.select("id").collect()}
    stored |= {r.id: "exchange_event" for r in chain.swaps.select("id").collect()}
    stored |= {r.id: "sync_event" for r in chain.syncs.select("id").collect()}
    pools = {r.id for r in chain.pairs.select("id").collect()}
    found = chain.messages.select("id", "type", "src").join(sent, "id", "left").join(outcomes, "id", "left").collect()
    return [
        (r.id, r.type, r.requests or 0, r.outcome, stored.get(r.id), r.src if stored.get(r.id) == "sync_event" and r.src in pools else None)
        for r in found
    ]


@pytest.mark.parametrize("as_of", [1710244800, 1709683200])
def test_live_refresh_is_a_refresh_over_what_had_arrived(spark, folder, as_of):
    if not os.path.isdir(folder):
        pytest.skip("no odd copy of the tables")
    columns = ["build_time", "pool", "token", "reserve"]
    got = rows(jobs.tvl_refresh_stored(spark, folder, as_of), columns)
    raw = RawTables.load(spark, folder).arrived_by(as_of)
    store = TableStore(spark, fresh_folder(spark, "expected"))
    refresh.seed_board(store, raw.board_snapshots)
    chain = Chain(raw, created_until=as_of, materialize=True)
    refresh.append_top_tokens(store, chain, as_of)
    same(got, rows(refresh.append_tvl(store, chain, as_of), columns))
    assert got
