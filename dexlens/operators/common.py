"""Small relational building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """For each key, the one row that is smallest by ``order`` (SQL expressions or Columns).

    Runs as an aggregate (``min_by`` over a struct), so it combines map-side
    before the shuffle and a hot key never lands whole in one task.  The price
    is a sort by key before the shuffle as well as after it.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if all(isinstance(o, str) for o in order):
        named = ", ".join(f"'_o{i}', {o}" for i, o in enumerate(order))
        row = ", ".join(f"`{c}`" for c in rest)
        picked = df.groupBy(*keys).agg(F.expr(f"min_by(struct({row}), named_struct({named})) AS _row"))
    else:
        picked = df.groupBy(*keys).agg(
            F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_row")
        )
    return picked.selectExpr(*[f"`{k}`" for k in keys], *[f"_row.`{c}` AS `{c}`" for c in rest])
