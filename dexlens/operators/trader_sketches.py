"""Distinct traders of tokens over any range of days, from one stored sketch per token and day.

Sketches of several days merge into that of the whole range, so a wallet that trades on many days counts once and no
swap is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens.functions.times import chain_time

#: 2^14 registers: a standard error of 0.8 %, in at most 16 kB per token and day.
LOG_REGISTERS = 14
SCHEMA = "token string, sketch binary, day date"


def daily_sketches(swaps: DataFrame) -> DataFrame:
    """Per token and UTC day, a sketch of the wallets that sent swaps spending or receiving it."""
    return (
        swaps.where("sender IS NOT NULL")
        .select(F.to_date(chain_time()).alias("day"), "sender", F.explode(F.array("src_token", "dst_token")).alias("token"))
        .where("token IS NOT NULL AND day IS NOT NULL")
        .groupBy("token", "day")
        .agg(F.hll_sketch_agg("sender", LOG_REGISTERS).alias("sketch"))
    )


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Adds days to the stored sketches, replacing those that ``sketches`` has too and no others."""
    writer = sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def stored_sketches(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The sketches of the days from ``first`` to ``last``; other days are not read."""
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))


def traders_in_range(sketches: DataFrame) -> DataFrame:
    """Per token, the estimated distinct traders over all days of ``sketches``."""
    return sketches.groupBy("token").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("traders"))


def traders_of_all_ranges(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per token and range of days between ``first`` and ``last``, its estimated distinct traders.

    Ranges without a trader have no row.  Ranges with one first day are merged day by day, each from the one before.
    """
    days = lambda start, end: F.explode(F.sequence(start, end))
    onward = Window.partitionBy("token", "first_day").orderBy("day")
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(onward.rowsBetween(Window.unboundedPreceding, 0)))
    # Until the token's next day with traders, longer ranges have no others.
    until = F.coalesce(F.date_sub(F.lead("day").over(onward), 1), F.lit(last))
    return (
        sketches.select("token", "day", "sketch", days(F.lit(first), F.col("day")).alias("first_day"))
        .select("token", "first_day", "day", merged.alias("traders"), until.alias("until"))
        .select("token", "first_day", days(F.col("day"), F.col("until")).alias("last_day"), "traders")
    )
