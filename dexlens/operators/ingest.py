"""Message feed: scan, validation, deduplication, the decode queue and lag.

A feed record carries a JSON envelope ``{"messages": {...}}`` with twelve
fields.  ``check_feed`` parses each payload once and derives everything the
other functions need: the unconverted fields (``message_feed_scan``), the
converted ones (``normalize_messages``) and the reason a record is unusable
(``feed_rejects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions import json as J
from dexlens.functions.hex import hex_to_bigint_sql
from dexlens.operators.common import first_per_key

STRING_FIELDS = ["id", "src", "dst", "msg_type_name"]
HEX_FIELDS = ["created_lt", "value", "fwd_fee", "ihr_fee", "import_fee"]
BOOL_FIELDS = ["bounce", "bounced"]
ENVELOPE_FIELDS = [
    "created_at",
    "created_lt",
    "id",
    "src",
    "dst",
    "msg_type_name",
    "value",
    "fwd_fee",
    "ihr_fee",
    "import_fee",
    "bounce",
    "bounced",
]
SCAN_COLUMNS = [
    "feed_offset",
    "arrived_at",
    "id",
    "src",
    "dst",
    "msg_type_name",
    "created_at",
    "created_lt",
    "value",
    "fwd_fee",
    "ihr_fee",
    "import_fee",
    "bounce",
    "bounced",
]
MESSAGE_COLUMNS = [
    "id",
    "src",
    "dst",
    "created_at",
    "created_lt",
    "fwd_fee",
    "ihr_fee",
    "import_fee",
    "bounce",
    "bounced",
    "value",
    "type",
]
NORMALIZED_COLUMNS = ["feed_offset", "arrived_at"] + MESSAGE_COLUMNS


def check_feed(feed: DataFrame) -> DataFrame:
    """Parse and validate every feed record.

    Adds ``readable`` (the payload is an object whose ``messages`` is an
    object), the scanned fields, the converted hex fields (``*_int``) and
    ``reason``: null for a valid record, else the first failing rule of
    bad_json, no_messages, no_id, bad_hex, bad_type.
    """
    parsed = J.parse_once(feed.select("feed_offset", "arrived_at", "payload"), "payload", "_v")
    parsed = parsed.selectExpr("*", "try_variant_get(_v, '$.messages', 'variant') AS _j_m")
    parsed = parsed.selectExpr(
        "*", "schema_of_variant(_j_m) AS _t_m", *[f"try_variant_get(_j_m, '$.{k}', 'variant') AS _j_{k}" for k in ENVELOPE_FIELDS]
    )
    leaves = parsed.selectExpr("*", *[f"schema_of_variant(_j_{k}) AS _t_{k}" for k in ENVELOPE_FIELDS])
    scanned = leaves.selectExpr(
        "feed_offset",
        "arrived_at",
        "payload",
        f"{J.object_test('_v', '_j_m')} AS _is_obj",
        "coalesce(startswith(_t_m, 'OBJECT<'), false) AS _has_messages",
        *[f"{J.string_of(k)} AS {k}" for k in STRING_FIELDS + HEX_FIELDS],
        f"{J.bigint_of('created_at')} AS created_at",
        *[f"{J.boolean_of(k)} AS {k}" for k in BOOL_FIELDS],
        *[f"{J.wrong_type(k, 'STRING')} AS _wrong_{k}" for k in HEX_FIELDS],
        f"{J.wrong_type('created_at', 'BIGINT')} AS _wrong_created_at",
        *[f"{J.wrong_type(k, 'BOOLEAN')} AS _wrong_{k}" for k in BOOL_FIELDS],
    )
    converted = scanned.selectExpr("*", *[f"{hex_to_bigint_sql(k)} AS {k}_int" for k in HEX_FIELDS])
    bad_hex = " OR ".join(f"_wrong_{k} OR ({k} IS NOT NULL AND {k}_int IS NULL)" for k in HEX_FIELDS)
    reason = (
        "CASE WHEN NOT _is_obj THEN 'bad_json' "
        "WHEN NOT _has_messages THEN 'no_messages' "
        "WHEN coalesce(id = '', true) THEN 'no_id' "
        f"WHEN {bad_hex} THEN 'bad_hex' "
        "WHEN _wrong_created_at OR _wrong_bounce OR _wrong_bounced THEN 'bad_type' END"
    )
    return J.barrier(converted.selectExpr("*", "_is_obj AND _has_messages AS readable", f"{reason} AS reason"))


def message_feed_scan(feed: DataFrame) -> DataFrame:
    """Readable records with their twelve fields as given (hex left as text)."""
    return check_feed(feed).where("readable").select(*SCAN_COLUMNS)


def messages_since(scanned: DataFrame, start: int) -> DataFrame:
    """Scanned records created strictly after ``start`` (epoch seconds)."""
    return scanned.where(F.col("created_at") > F.lit(start))


def normalized_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "feed_offset",
        "arrived_at",
        "id",
        "src",
        "dst",
        "created_at",
        F.col("created_lt_int").alias("created_lt"),
        F.col("fwd_fee_int").alias("fwd_fee"),
        F.col("ihr_fee_int").alias("ihr_fee"),
        F.col("import_fee_int").alias("import_fee"),
        "bounce",
        "bounced",
        F.col("value_int").alias("value"),
        F.col("msg_type_name").alias("type"),
    )


def normalize_messages(feed: DataFrame) -> DataFrame:
    """Valid records, hex converted to bigint and ``msg_type_name`` renamed ``type``; repeats kept."""
    return normalized_from_checked(check_feed(feed))


def feed_rejects_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "id", F.lit("feed").alias("stage"), "reason", F.col("payload").alias("raw")
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """One quarantine row per unusable feed record: id, stage 'feed', reason, raw payload."""
    return feed_rejects_from_checked(check_feed(feed))


def first_arrivals(normalized: DataFrame) -> DataFrame:
    """One row per id: its earliest-arriving valid record (then smallest offset)."""
    return first_per_key(normalized, ["id"], ["arrived_at", "feed_offset"])


def index_messages(normalized: DataFrame, inserted_at=None) -> DataFrame:
    """The messages table: one row per id from its first valid arrival."""
    stamp = F.current_timestamp() if inserted_at is None else inserted_at
    return first_arrivals(normalized).select(*MESSAGE_COLUMNS, stamp.alias("inserted_at"))


def route_external_messages(normalized: DataFrame) -> DataFrame:
    """Decode requests: every valid ExtOut record (repeats forwarded again)."""
    return normalized.where(F.col("type") == "ExtOut").select(
        "id", F.col("type").alias("msg_type_name"), "created_at"
    )


def ingest_lag(normalized: DataFrame) -> DataFrame:
    """Whole seconds from chain creation to feed arrival, truncated toward zero."""
    return normalized.select("feed_offset", "id", "created_at", lag_seconds().alias("lag_seconds"))


def lag_seconds(arrived_at: str = "arrived_at", created_at: str = "created_at"):
    """``arrived_at`` minus ``created_at`` in whole seconds, truncated toward zero
    and null only when created_at is; decimals hold the microseconds of any bigint."""
    micros = f"(cast(unix_micros({arrived_at}) AS decimal(38,0)) - cast({created_at} AS decimal(20,0)) * 1000000)"
    return F.expr(f"try_cast(({micros} - {micros} % 1000000) / 1000000 AS bigint)")


def lag_summary(lags: DataFrame) -> list:
    """Aggregates reported next to the lag rows: maximum and average."""
    return [F.max("lag_seconds").alias("max_lag_seconds"), F.avg("lag_seconds").alias("avg_lag_seconds")]


def duplicate_delivery_report(normalized: DataFrame) -> DataFrame:
    """Ids delivered at least twice: deliveries, distinct versions, the winning offset and arrival range."""
    version = F.struct(*[F.col(c) for c in MESSAGE_COLUMNS if c != "id"])
    per_version = normalized.groupBy("id", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("arrived_at", "feed_offset")).alias("first"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "id",
            F.col("deliveries").cast("long").alias("deliveries"),
            F.col("versions").cast("long").alias("versions"),
            F.col("first.feed_offset").alias("first_offset"),
            F.col("first.arrived_at").alias("first_arrived_at"),
            "last_arrived_at",
        )
    )
