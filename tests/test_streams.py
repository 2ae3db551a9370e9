"""Streaming jobs equal the batch jobs, across restarts, replays and arrival order."""

import datetime as dt
import json
import time

import pyarrow.parquet as pq
import pytest

from builders import envelope
from compare import diff
from dexlens import jobs, schemas
from dexlens.streaming import pools as SP
from dexlens.sources.raw import RawTables

MESSAGE_COLS = [c for c in schemas.MESSAGES.fieldNames() if c != "inserted_at"]


def stage(table, folder, parts, order="feed_offset"):
    """Write ``table`` sorted by ``order`` as ``parts`` files, oldest first."""
    rows = table.sort_by(order)
    step = (rows.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(rows.slice(i * step, step), name)
        names.append(name)
        time.sleep(0.01)
    return names


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def feed_table(tiny):
    return pq.read_table(f"{tiny}/feed_records.parquet")


def test_pool_stream_ignores_arrival_order(spark, tiny, tmp_path):
    syncs = SP.arrival_ordered_syncs(RawTables.load(spark, tiny))
    src = tmp_path / "syncs"
    src.mkdir()
    # newest arrivals first: older syncs arrive after newer ones
    stage(pq.read_table(_to_parquet(syncs, str(tmp_path / "all"))), str(src), 4, order=[("feed_offset", "descending")])
    held_back = src / "part-003.parquet"
    newer = tmp_path / "later"
    newer.mkdir()
    held_back.rename(newer / held_back.name)
    SP.stream_pool_state(spark, tiny, source=str(src), root=str(tmp_path / "r"), max_files=1)
    (newer / held_back.name).rename(held_back)  # a restart takes up the state where the first run left it
    out = SP.stream_pool_state(spark, tiny, source=str(src), root=str(tmp_path / "r"), max_files=1)
    cols = ["id", "token0", "token1", "lp", "sync_id", "sync_created_at", "sync_created_lt"]
    extra, missing = diff(rows(out, cols), rows(jobs.register_pools(spark, tiny), cols))
    assert not extra and not missing


def _to_parquet(df, path):
    df.coalesce(1).write.parquet(path)
    return path
