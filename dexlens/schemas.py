"""Explicit schemas of the raw inputs and of the stored tables.

Amounts are ``decimal(38,0)``: raw token units with at most 38 digits.  Longer
amounts cannot be stored and are quarantined instead of truncated.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 0)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw inputs.
FEED_RECORDS = _schema(("feed_offset", LongType()), ("arrived_at", TimestampType()), ("payload", StringType()))
DECODE_RESULTS = _schema(
    ("id", StringType()), ("status", IntegerType()), ("body", StringType()), ("fetched_at", TimestampType())
)
TOKEN_METADATA = _schema(
    ("address", StringType()),
    ("standard", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("decimals", LongType()),
    ("updateTime", LongType()),
    ("createdAt", LongType()),
    ("lastTransferTimestamp", LongType()),
    ("rootOwner", StringType()),
    ("totalSupply", StringType()),
    ("fetched_at", TimestampType()),
)
POOL_ROOT_RESULTS = _schema(("pool", StringType()), ("output", StringType()), ("fetched_at", TimestampType()))
BOARD = _schema(
    ("build_time", TimestampType()),
    ("address", StringType()),
    ("symbol", StringType()),
    ("price", DoubleType()),
    ("market_volume", AMOUNT),
    ("market_volume_rank", LongType()),
    ("active_traders_24", LongType()),
)

# Queue record between the message indexer and the event decoder.
DECODE_REQUEST = _schema(("id", StringType()), ("msg_type_name", StringType()), ("created_at", LongType()))

# Requests still waiting for a decoder answer.
PENDING = _schema(("id", StringType()), ("created_at", LongType()))

# Tokens seen in swaps, each listed once.
TRADED_TOKENS = _schema(("token", StringType()))

# Stored tables.
MESSAGES = _schema(
    ("id", StringType()),
    ("src", StringType()),
    ("dst", StringType()),
    ("created_at", LongType()),
    ("created_lt", LongType()),
    ("fwd_fee", LongType()),
    ("ihr_fee", LongType()),
    ("import_fee", LongType()),
    ("bounce", BooleanType()),
    ("bounced", BooleanType()),
    ("value", LongType()),
    ("type", StringType()),
    ("inserted_at", TimestampType()),
)
DECODED_EVENTS = _schema(
    ("id", StringType()),
    ("function_id", LongType()),
    ("created_at", LongType()),
    ("name", StringType()),
    ("data", StringType()),
    ("inserted_at", TimestampType()),
)
EXCHANGE_EVENT = _schema(
    ("id", StringType()),
    ("created_at", LongType()),
    ("sender", StringType()),
    ("recipient", StringType()),
    ("src_token", StringType()),
    ("src_amount", AMOUNT),
    ("dst_token", StringType()),
    ("dst_amount", AMOUNT),
    ("pool_fee", AMOUNT),
    ("beneficiary_fee", AMOUNT),
    ("beneficiary", StringType()),
    ("inserted_at", TimestampType()),
)
SYNC_EVENT = _schema(
    ("id", StringType()),
    ("created_at", LongType()),
    ("reserve0", AMOUNT),
    ("reserve1", AMOUNT),
    ("lp_supply", AMOUNT),
    ("inserted_at", TimestampType()),
)
TOKENS_INFO = _schema(
    ("id", StringType()),
    ("standard", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("decimals", LongType()),
    ("created_at", LongType()),
    ("root_owner", StringType()),
    ("total_supply", AMOUNT),
    ("updated_at", TimestampType()),
)
DEX_PAIR = _schema(
    ("id", StringType()),
    ("token0", StringType()),
    ("token1", StringType()),
    ("lp", StringType()),
    ("sync_id", StringType()),
    ("sync_created_at", LongType()),
    ("sync_created_lt", LongType()),
    ("inserted_at", TimestampType()),
)
REJECTED = _schema(("id", StringType()), ("stage", StringType()), ("reason", StringType()), ("raw", StringType()))
TVL_HISTORY = _schema(
    ("build_time", TimestampType()), ("pool", StringType()), ("token", StringType()), ("reserve", AMOUNT)
)

# The trade tape, and the swaps and syncs it is made of.
_PLACE = [("id", StringType()), ("pool", StringType()), ("created_at", LongType())]
_TRADE = [("src_token", StringType()), ("src_amount", AMOUNT), ("dst_token", StringType()), ("dst_amount", AMOUNT)]
_BALANCES = [("reserve0", AMOUNT), ("reserve1", AMOUNT)]
TAPE_SWAPS = _schema(*_PLACE, ("created_lt", LongType()), *_TRADE)
TAPE_SYNCS = _schema(*_PLACE, ("created_lt", LongType()), *_BALANCES)
SWAP_TAPE = _schema(*_PLACE, *_TRADE, ("sync_id", StringType()), *_BALANCES)

# The alerts for silent pools, and what is remembered between micro-batches: ids that were heard, and each sender's last report.
HEARD = _schema(("id", StringType()))
LAST_REPORTS = _schema(("pool", StringType()), ("last", TimestampType()), ("alerted", BooleanType()))
SILENCES = _schema(
    ("pool", StringType()), ("silent_since", TimestampType()), ("alerted_at", TimestampType()), ("resumed_at", TimestampType())
)
