"""Token dimension from swaps and the token-metadata lookup.

A token is described by its first metadata answer and never refreshed; tokens
are discovered only from swaps, never from syncs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.amounts import amount_from_text
from dexlens.operators.common import first_per_key

TOKEN_COLUMNS = ["id", "standard", "symbol", "name", "decimals", "created_at", "root_owner", "total_supply", "updated_at"]
METADATA_VALUE_COLUMNS = [
    "standard",
    "symbol",
    "name",
    "decimals",
    "updateTime",
    "createdAt",
    "lastTransferTimestamp",
    "rootOwner",
    "totalSupply",
]


def swap_tokens(swaps: DataFrame) -> DataFrame:
    """(id, created_at, token) for each distinct non-null token of each swap."""
    return swaps.select(
        "id", "created_at", F.explode(F.array_distinct(F.array("src_token", "dst_token"))).alias("token")
    ).where(F.col("token").isNotNull())


def first_metadata(metadata: DataFrame) -> DataFrame:
    """One answer per address: the earliest; ties broken by the answer's values."""
    order = ["fetched_at"] + METADATA_VALUE_COLUMNS
    return first_per_key(metadata.select("address", *METADATA_VALUE_COLUMNS, "fetched_at"), ["address"], order)


def unknown_tokens(swaps: DataFrame, metadata: DataFrame) -> DataFrame:
    """Swapped tokens the lookup has no answer for, with how many swaps contain each."""
    known = metadata.select(F.col("address").alias("token")).where(F.col("token").isNotNull())
    counts = swap_tokens(swaps).groupBy("token").agg(F.count(F.lit(1)).cast("long").alias("swaps"))
    return counts.join(known, "token", "left_anti")


def enrich_tokens(swaps: DataFrame, metadata: DataFrame, updated_at=None) -> DataFrame:
    """tokens_info rows: every traded token the lookup knows, from its first answer."""
    return describe_tokens(swap_tokens(swaps).select("token").distinct(), metadata, updated_at)


def describe_tokens(tokens: DataFrame, metadata: DataFrame, updated_at=None) -> DataFrame:
    """tokens_info rows of the given tokens (column ``token``), as far as the lookup knows them."""
    stamp = F.current_timestamp() if updated_at is None else updated_at
    first = first_metadata(metadata).join(tokens.select(F.col("token").alias("address")), "address", "left_semi")
    return first.select(
        F.col("address").alias("id"),
        "standard",
        "symbol",
        "name",
        "decimals",
        F.col("createdAt").alias("created_at"),
        F.col("rootOwner").alias("root_owner"),
        amount_from_text(F.col("totalSupply")).alias("total_supply"),
        stamp.alias("updated_at"),
    )


def token_metadata_drift(metadata: DataFrame) -> DataFrame:
    """Addresses answered at least twice: answer count, distinct versions, first and last symbol."""
    version = F.struct(*[F.col(c) for c in ["address"] + METADATA_VALUE_COLUMNS])
    sym = F.col("symbol")
    per_version = metadata.groupBy("address", version.alias("_v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("fetched_at"), sym.isNull(), sym)).alias("first"),
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("neg"), sym.isNull(), sym)).alias("last"),
    )
    return (
        per_version.groupBy("address")
        .agg(
            F.sum("n").cast("long").alias("answers"),
            F.count(F.lit(1)).cast("long").alias("versions"),
            F.min("first").alias("first"),
            F.min("last").alias("last"),
        )
        .where(F.col("answers") >= 2)
        .select(
            "address",
            "answers",
            "versions",
            F.col("first.symbol").alias("first_symbol"),
            F.col("last.symbol").alias("last_symbol"),
            (F.col("versions") > 1).alias("drifted"),
        )
    )
