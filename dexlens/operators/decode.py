"""Decoder answers to typed events, swaps and pool syncs.

The remote decoder is a lookup table here: ``decode_results`` holds one or
more answers per message id.  A request is paired with its earliest answer
(``attach_decodes``), given one outcome (``classify_decodes``), and usable
events are split by name into swaps (``Exchange``) and syncs (``Sync``).
The parsed body travels along as a VARIANT column ``_body`` so each answer is
parsed once however many tables it feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions import json as J
from dexlens.functions.amounts import amount_from_text_sql
from dexlens.functions.times import chain_time
from dexlens.operators.common import first_per_key

OUTCOMES = ["pending", "no_content", "bad_body", "no_parsed_type", "unsupported_type", "bad_headers", "event"]
REJECTED_OUTCOMES = ["no_content", "bad_body", "no_parsed_type", "unsupported_type", "bad_headers"]
EVENT_KEYS = ["parsed_type", "function_id", "name", "headers"]


def decode_requests(messages: DataFrame) -> DataFrame:
    """Distinct ExtOut message ids with the stored message's created_at."""
    return messages.where(F.col("type") == "ExtOut").select("id", "created_at")


def first_answers(decode_results: DataFrame) -> DataFrame:
    """The earliest answer per id; ties prefer status 200, then the smallest body, null last."""
    return first_per_key(
        decode_results.select("id", "status", "body", "fetched_at"),
        ["id"],
        ["fetched_at", "status != 200", "body IS NULL", "body"],
    ).select("id", "status", "body")


def attach_decodes(requests: DataFrame, decode_results: DataFrame) -> DataFrame:
    """Each request with its answer's status and body; ``pending`` when there is none yet.

    The answers are as many as the requests, so they are merged with them rather than broadcast.
    """
    answers = first_answers(decode_results).withColumn("_answered", F.lit(True)).hint("merge")
    return requests.join(answers, "id", "left").select(
        "id", "created_at", "status", "body", F.col("_answered").isNull().alias("pending")
    )


def classify_decodes(attached: DataFrame) -> DataFrame:
    """Adds ``outcome`` (first match wins) and the parsed body ``_body``."""
    parsed = J.parse_once(attached, "body", "_body")
    typed = J.with_leaves(parsed, "_body", {"parsed_type": "$.parsed_type", "headers": "$.headers"})
    outcome = (
        "CASE WHEN pending THEN 'pending' "
        "WHEN status = 204 THEN 'no_content' "
        f"WHEN NOT {J.object_test('_body', '_j_parsed_type')} THEN 'bad_body' "
        "WHEN _j_parsed_type IS NULL THEN 'no_parsed_type' "
        f"WHEN NOT coalesce({J.string_of('parsed_type')} = 'Event', false) THEN 'unsupported_type' "
        "WHEN NOT coalesce(_t_headers = 'OBJECT<>', false) THEN 'bad_headers' "
        "ELSE 'event' END"
    )
    return J.barrier(typed.selectExpr(*attached.columns, "_body", f"{outcome} AS outcome"))


def decoded_events(classified: DataFrame, inserted_at=None) -> DataFrame:
    """Events of any name: function id, name and the rest of the body as JSON ``data``."""
    stamp = "current_timestamp()" if inserted_at is None else inserted_at
    usable = classified.where("outcome = 'event'")
    typed = J.with_leaves(usable, "_body", {"function_id": "$.function_id", "name": "$.name"})
    return typed.selectExpr(
        "id",
        f"{J.bigint_of('function_id')} AS function_id",
        "created_at",
        f"{J.string_of('name')} AS name",
        f"{J.object_without('_body', 'body', EVENT_KEYS)} AS data",
        f"{stamp} AS inserted_at",
        "_body",
        "body",
    )


EXCHANGE_LEAVES = {
    "sender": "$.tokens.sender",
    "recipient": "$.tokens.recipient",
    "src_token": "$.tokens.spentTokenRoot",
    "src_amount": "$.tokens.spentAmount",
    "dst_token": "$.tokens.receiveTokenRoot",
    "dst_amount": "$.tokens.receiveAmount",
    "fees": "$.tokens.fees",
    "pool_fee": "$.tokens.fees[0].pool_fee",
    "beneficiary_fee": "$.tokens.fees[0].beneficiary_fee",
    "beneficiary": "$.tokens.fees[0].beneficiary",
}
SYNC_LEAVES = {
    "reserves": "$.tokens.reserves",
    "reserve0": "$.tokens.reserves[0]",
    "reserve1": "$.tokens.reserves[1]",
    "lp_supply": "$.tokens.lp_supply",
}


def _exchange_checked(events: DataFrame) -> DataFrame:
    typed = J.with_leaves(events.where("name = 'Exchange'"), "_body", EXCHANGE_LEAVES, "body")
    swaps = typed.selectExpr(
        "id",
        "created_at",
        "body",
        f"{J.string_of('sender')} AS sender",
        f"{J.string_of('recipient')} AS recipient",
        f"{J.string_of('src_token')} AS src_token",
        f"{amount_from_text_sql(J.integral_text_of('src_amount'))} AS src_amount",
        f"{J.string_of('dst_token')} AS dst_token",
        f"{amount_from_text_sql(J.integral_text_of('dst_amount'))} AS dst_amount",
        f"{amount_from_text_sql(J.integral_text_of('pool_fee'))} AS pool_fee",
        f"{amount_from_text_sql(J.integral_text_of('beneficiary_fee'))} AS beneficiary_fee",
        f"{J.string_of('beneficiary')} AS beneficiary",
        f"coalesce({J.array_size_of('fees')} = 1, false) AS _one_fee",
        "inserted_at",
    )
    reason = (
        "CASE WHEN NOT _one_fee THEN 'fee_count' WHEN src_amount IS NULL OR dst_amount IS NULL "
        "OR pool_fee IS NULL OR beneficiary_fee IS NULL THEN 'bad_amount' END"
    )
    return J.barrier(swaps.selectExpr("*", f"{reason} AS reason"))


EXCHANGE_COLUMNS = [
    "id",
    "created_at",
    "sender",
    "recipient",
    "src_token",
    "src_amount",
    "dst_token",
    "dst_amount",
    "pool_fee",
    "beneficiary_fee",
    "beneficiary",
    "inserted_at",
]
SYNC_COLUMNS = ["id", "created_at", "reserve0", "reserve1", "lp_supply", "inserted_at"]


def exchange_events(events: DataFrame) -> DataFrame:
    """Valid swaps: exactly one fee and all four amounts of 1 to 38 digits."""
    return _exchange_checked(events).where(F.col("reason").isNull()).select(*EXCHANGE_COLUMNS)


def exchange_rejects(events: DataFrame) -> DataFrame:
    return _exchange_checked(events).where(F.col("reason").isNotNull()).select(
        "id", F.lit("exchange").alias("stage"), "reason", F.col("body").alias("raw")
    )


def _sync_checked(events: DataFrame) -> DataFrame:
    typed = J.with_leaves(events.where("name = 'Sync'"), "_body", SYNC_LEAVES, "body")
    syncs = typed.selectExpr(
        "id",
        "created_at",
        "body",
        f"{amount_from_text_sql(J.integral_text_of('reserve0'))} AS reserve0",
        f"{amount_from_text_sql(J.integral_text_of('reserve1'))} AS reserve1",
        f"{amount_from_text_sql(J.integral_text_of('lp_supply'))} AS lp_supply",
        f"coalesce({J.array_size_of('reserves')} >= 2, false) AS _two_reserves",
        "inserted_at",
    )
    reason = (
        "CASE WHEN NOT _two_reserves THEN 'short_reserves' "
        "WHEN reserve0 IS NULL OR reserve1 IS NULL OR lp_supply IS NULL THEN 'bad_amount' END"
    )
    return J.barrier(syncs.selectExpr("*", f"{reason} AS reason"))


def sync_events(events: DataFrame) -> DataFrame:
    """Valid syncs: at least two reserves; the first two and the LP supply are amounts."""
    return _sync_checked(events).where(F.col("reason").isNull()).select(*SYNC_COLUMNS)


def sync_rejects(events: DataFrame) -> DataFrame:
    return _sync_checked(events).where(F.col("reason").isNotNull()).select(
        "id", F.lit("sync").alias("stage"), "reason", F.col("body").alias("raw")
    )


def decode_rejects(classified: DataFrame) -> DataFrame:
    """Requests whose answer is empty or unusable, with the answer body as raw text."""
    return classified.where(F.col("outcome").isin(REJECTED_OUTCOMES)).select(
        "id", F.lit("decode").alias("stage"), F.col("outcome").alias("reason"), F.col("body").alias("raw")
    )


def events_table(events: DataFrame) -> DataFrame:
    """Columns of the stored events table."""
    return events.select("id", "function_id", "created_at", "name", "data", "inserted_at")


def decode_outcome_summary(classified: DataFrame) -> DataFrame:
    """Requests per UTC chain day and outcome."""
    day = F.to_date(chain_time())
    return classified.groupBy(day.alias("day"), "outcome").agg(F.count(F.lit(1)).cast("long").alias("requests"))
