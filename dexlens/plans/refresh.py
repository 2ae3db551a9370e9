"""Scheduled refresh of the two marts, and their backfills.

A refresh at ``as_of`` appends the leaderboard to the board table, then
values every pool with the board as it now stands (new snapshot included)
and appends that to the TVL history.  Each snapshot is its own partition, so
rerunning the same ``as_of`` replaces both snapshots; no clock is read, so
any scheduler can call it every 20 minutes and a backfill repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens import schemas
from dexlens.operators import tvl as V
from dexlens.operators.leaderboard import TOP_COLUMNS
from dexlens.plans import marts as M
from dexlens.plans.chain import Chain
from dexlens.sources.store import TableStore

BOARD = "top_tokens_datamart"
TVL = "tvl_history"


def seed_board(store: TableStore, snapshots: DataFrame) -> None:
    """Start the board table from earlier snapshots."""
    store.write_snapshot(snapshots.select(*TOP_COLUMNS), BOARD)


def board(store: TableStore) -> DataFrame:
    return store.read_snapshots(BOARD, schemas.BOARD)


def tvl_history(store: TableStore) -> DataFrame:
    return store.read_snapshots(TVL, schemas.TVL_HISTORY)


def append_top_tokens(store: TableStore, chain: Chain, as_of: int) -> DataFrame:
    """Write the leaderboard at ``as_of`` as that build time's snapshot; returns it."""
    top = M.top_tokens(chain, as_of)
    store.replace_snapshot(top, BOARD, as_of)
    return board(store).where(F.col("build_time") == F.timestamp_seconds(F.lit(as_of)))


def append_tvl(store: TableStore, chain: Chain, as_of: int) -> DataFrame:
    """Write TVL at ``as_of`` priced by the stored board; returns the appended rows."""
    rows = V.tvl_history_rows(M.tvl_at(chain, board(store), as_of))
    store.replace_snapshot(rows, TVL, as_of)
    return tvl_history(store).where(F.col("build_time") == F.timestamp_seconds(F.lit(as_of)))


def refresh(store: TableStore, chain: Chain, as_of: int) -> DataFrame:
    """Leaderboard first, then TVL; returns (mart, build_time, rows appended)."""
    spark = store.spark
    top_rows = append_top_tokens(store, chain, as_of).count()
    tvl_rows = append_tvl(store, chain, as_of).count()
    return spark.createDataFrame(
        [(BOARD, as_of, top_rows), (TVL, as_of, tvl_rows)], "mart string, epoch long, rows long"
    ).select("mart", F.timestamp_seconds("epoch").alias("build_time"), "rows")


def backfill_top_tokens(store: TableStore, chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """Every snapshot of the grid, computed in one plan and written one partition per build time."""
    store.write_snapshot(M.top_tokens_grid(chain, first, last, step), BOARD, instants=range(first, last + 1, step))
    lo, hi = F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last))
    return board(store).where((F.col("build_time") >= lo) & (F.col("build_time") <= hi))


def backfill_tvl(store: TableStore, chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """TVL at every grid instant priced with the board as it stood then (the
    leaderboard snapshots of the grid included, each from its own instant on)."""
    backfill_top_tokens(store, chain, first, last, step)
    rows = V.tvl_history_rows(M.tvl_grid(chain, board(store), first, last, step))
    store.write_snapshot(rows, TVL, instants=range(first, last + 1, step))
    lo, hi = F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last))
    return tvl_history(store).where((F.col("build_time") >= lo) & (F.col("build_time") <= hi))
