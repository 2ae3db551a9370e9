"""Which tokens' prices move together.

The tokens are dealt into blocks, and each pair of blocks is one group of rows: its correlations are matrix products.
A group holds at most two blocks of hourly returns, however many tokens there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
#: Tokens in a block, on average.
BLOCK = 256


def hourly_returns(candles: DataFrame, first: int, last: int) -> DataFrame:
    """Per token: the number of its first hour since ``first``, and its returns in the later hours that have a candle.

    In hours without trades the price stays, so these returns are 0 and left out.
    """
    hour = ((F.unix_seconds("hour") - first) / HOUR).cast("int")
    closes = candles.where((F.unix_seconds("hour") >= first) & (F.unix_seconds("hour") < last) & (F.col("close") > 0))
    before = F.lag("close").over(Window.partitionBy("token").orderBy("_hour"))
    steps = closes.select("token", "close", hour.alias("_hour")).withColumn("_return", F.log(F.col("close") / before))
    moved = F.when(F.col("_return").isNotNull(), F.struct(F.col("_hour").alias("hour"), F.col("_return").alias("value")))
    listed = F.collect_list(moved)
    return steps.groupBy("token").agg(
        F.min("_hour").alias("start"), listed["hour"].alias("hours"), listed["value"].alias("returns")
    )


def _standardised(rows: np.ndarray) -> np.ndarray:
    """Rows with mean 0 and length 1; NaN where a row's values are all equal."""
    if not rows.shape[1]:
        return np.full((len(rows), 1), np.nan)
    centred = rows - rows.mean(axis=1, keepdims=True)
    length = np.sqrt((centred**2).sum(axis=1, keepdims=True))
    return centred / np.where(rows.max(axis=1, keepdims=True) == rows.min(axis=1, keepdims=True), np.nan, length)


def correlations(starts: np.ndarray, returns: np.ndarray, other_starts: np.ndarray, other_returns: np.ndarray) -> np.ndarray:
    """Pearson's coefficient of each row of ``returns`` with each of ``other_returns`` over the hours after both starts.

    NaN where either's values are all equal there.  Rows that start together are compared at once with all that
    started by then, so every mean is that of the hours compared.
    """
    found = np.full((len(starts), len(other_starts)), np.nan)
    for start in np.union1d(starts, other_starts):
        i, j = np.flatnonzero(starts <= start), np.flatnonzero(other_starts <= start)
        mine, theirs = _standardised(returns[i, start + 1 :]), _standardised(other_returns[j, start + 1 :])
        new, other_new = starts[i] == start, other_starts[j] == start
        found[np.ix_(i[new], j)] = mine[new] @ theirs.T
        found[np.ix_(i, j[other_new])] = mine @ theirs[other_new].T
    return np.clip(found, -1, 1)


def return_correlation(candles: DataFrame, first: int, last: int) -> DataFrame:
    """One row per pair of tokens: the ``hours`` in which both have a return, and the returns' ``correlation``.

    It is null where either's returns are all equal in these hours, or there are none.
    """
    n_hours = (last - first) // HOUR
    tokens = hourly_returns(candles, first, last).checkpoint()
    blocks = -(-tokens.count() // BLOCK) or 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("token", ignore_index=True)
        returns = np.zeros((len(rows), n_hours))
        for line, hours, values in zip(returns, rows["hours"], rows["returns"]):
            line[hours] = values
        starts = rows["start"].to_numpy()
        here, there = (np.flatnonzero(rows["block"] == rows[side].iloc[0]) for side in ("low", "high"))
        found = correlations(starts[here], returns[here], starts[there], returns[there])
        i, j = np.indices(found.shape).reshape(2, -1)
        # Within one block, each pair is met both ways round.
        once = (here[i] < there[j]) | (rows["low"].iloc[0] != rows["high"].iloc[0])
        a, b = here[i[once]], there[j[once]]
        names = rows["token"].to_numpy()
        hours = n_hours - 1 - np.maximum(starts[a], starts[b])
        return pd.DataFrame({"one": names[a], "two": names[b], "hours": hours.astype("int64"), "correlation": found.reshape(-1)[once]})

    dealt = tokens.withColumn("block", F.expr(f"pmod(xxhash64(token), {blocks})"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    pairs = met.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other")
    found = pairs.groupBy("low", "high").applyInPandas(compare, "one string, two string, hours long, correlation double")
    return found.select(
        F.least("one", "two").alias("token_a"), F.greatest("one", "two").alias("token_b"), "hours",
        F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"),
    )
