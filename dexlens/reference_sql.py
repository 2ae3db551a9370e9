"""Reference SQL for DuckDB that states what each job returns.

These statements are an independent, row-at-a-time-style restatement of the
jobs' rules over the same raw tables (registered as views under their
names), used by the test-suite to check the Spark plans.  They favour
obviousness over speed: window ``row_number`` where the jobs aggregate,
``ROUND``/integer arithmetic where the jobs use Spark's decimal functions.

``chain_sql()`` returns the common table expressions that derive the chain
tables from the raw inputs; ``QUERIES`` maps a job name to its final SELECT.
"""

from __future__ import annotations

from dexlens.config import NATIVE

# Common table expressions: checked feed -> messages -> requests -> answers
# -> outcomes -> events -> swaps / syncs -> tokens / pools.
CHAIN_TABLES_SQL = r"""
feed_json AS (
  SELECT feed_offset, arrived_at, payload,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS j
  FROM feed_records
),
feed_typed AS (
  SELECT *, json_type(j) AS t_j, json_type(j, '$.messages') AS t_m, j -> '$.messages' AS m
  FROM feed_json
),
feed_fields AS (
  SELECT feed_offset, arrived_at, payload, t_j, t_m,
    json_type(m, '$.id') AS t_id, json_type(m, '$.created_at') AS t_created_at,
    json_type(m, '$.bounce') AS t_bounce, json_type(m, '$.bounced') AS t_bounced,
    json_type(m, '$.created_lt') AS t_created_lt, json_type(m, '$.value') AS t_value,
    json_type(m, '$.fwd_fee') AS t_fwd_fee, json_type(m, '$.ihr_fee') AS t_ihr_fee,
    json_type(m, '$.import_fee') AS t_import_fee,
    CASE WHEN json_type(m, '$.id') = 'VARCHAR' THEN json_extract_string(m, '$.id') END AS id,
    CASE WHEN json_type(m, '$.src') = 'VARCHAR' THEN json_extract_string(m, '$.src') END AS src,
    CASE WHEN json_type(m, '$.dst') = 'VARCHAR' THEN json_extract_string(m, '$.dst') END AS dst,
    CASE WHEN json_type(m, '$.msg_type_name') = 'VARCHAR' THEN json_extract_string(m, '$.msg_type_name') END AS msg_type_name,
    CASE WHEN json_type(m, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(m, '$.created_at') AS BIGINT) END AS created_at,
    CASE WHEN json_type(m, '$.created_lt') = 'VARCHAR' THEN json_extract_string(m, '$.created_lt') END AS created_lt_text,
    CASE WHEN json_type(m, '$.value') = 'VARCHAR' THEN json_extract_string(m, '$.value') END AS value_text,
    CASE WHEN json_type(m, '$.fwd_fee') = 'VARCHAR' THEN json_extract_string(m, '$.fwd_fee') END AS fwd_fee_text,
    CASE WHEN json_type(m, '$.ihr_fee') = 'VARCHAR' THEN json_extract_string(m, '$.ihr_fee') END AS ihr_fee_text,
    CASE WHEN json_type(m, '$.import_fee') = 'VARCHAR' THEN json_extract_string(m, '$.import_fee') END AS import_fee_text,
    CASE WHEN json_type(m, '$.bounce') = 'BOOLEAN' THEN json_extract(m, '$.bounce')::BOOLEAN END AS bounce,
    CASE WHEN json_type(m, '$.bounced') = 'BOOLEAN' THEN json_extract(m, '$.bounced')::BOOLEAN END AS bounced
  FROM feed_typed
),
feed_hex AS (
  SELECT *,
    TRY_CAST('0x' || regexp_extract(created_lt_text, '^(?:0[xX])?0*([0-9a-fA-F]{1,16})$', 1) AS BIGINT) AS created_lt,
    TRY_CAST('0x' || regexp_extract(value_text, '^(?:0[xX])?0*([0-9a-fA-F]{1,16})$', 1) AS BIGINT) AS value,
    TRY_CAST('0x' || regexp_extract(fwd_fee_text, '^(?:0[xX])?0*([0-9a-fA-F]{1,16})$', 1) AS BIGINT) AS fwd_fee,
    TRY_CAST('0x' || regexp_extract(ihr_fee_text, '^(?:0[xX])?0*([0-9a-fA-F]{1,16})$', 1) AS BIGINT) AS ihr_fee,
    TRY_CAST('0x' || regexp_extract(import_fee_text, '^(?:0[xX])?0*([0-9a-fA-F]{1,16})$', 1) AS BIGINT) AS import_fee
  FROM feed_fields
),
feed_checked AS (
  SELECT *,
    CASE
      WHEN t_j IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
      WHEN t_m IS DISTINCT FROM 'OBJECT' THEN 'no_messages'
      WHEN id IS NULL OR id = '' THEN 'no_id'
      WHEN (coalesce(t_created_lt, 'NULL') <> 'NULL' AND created_lt IS NULL)
        OR (coalesce(t_value, 'NULL') <> 'NULL' AND value IS NULL)
        OR (coalesce(t_fwd_fee, 'NULL') <> 'NULL' AND fwd_fee IS NULL)
        OR (coalesce(t_ihr_fee, 'NULL') <> 'NULL' AND ihr_fee IS NULL)
        OR (coalesce(t_import_fee, 'NULL') <> 'NULL' AND import_fee IS NULL) THEN 'bad_hex'
      WHEN (coalesce(t_created_at, 'NULL') <> 'NULL' AND created_at IS NULL)
        OR coalesce(t_bounce, 'NULL') NOT IN ('NULL', 'BOOLEAN')
        OR coalesce(t_bounced, 'NULL') NOT IN ('NULL', 'BOOLEAN') THEN 'bad_type'
    END AS reason
  FROM feed_hex
),
normalized AS (
  SELECT feed_offset, arrived_at, id, src, dst, created_at, created_lt, fwd_fee, ihr_fee, import_fee,
         bounce, bounced, value, msg_type_name AS type
  FROM feed_checked WHERE reason IS NULL
),
messages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, feed_offset) AS rn FROM normalized
  ) WHERE rn = 1 AND ({until} IS NULL OR created_at <= {until})
),
requests AS (
  SELECT id, created_at FROM messages WHERE type = 'ExtOut'
),
answers AS (
  SELECT id, status, body FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY fetched_at, (status <> 200), body NULLS LAST) AS rn
    FROM decode_results
  ) WHERE rn = 1
),
attached AS (
  SELECT r.id, r.created_at, a.status, a.body, a.id IS NULL AS pending
  FROM requests r LEFT JOIN answers a ON a.id = r.id
),
classified AS (
  SELECT *,
    CASE
      WHEN pending THEN 'pending'
      WHEN status = 204 THEN 'no_content'
      WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'bad_body'
      WHEN json_type(b, '$.parsed_type') IS NULL THEN 'no_parsed_type'
      WHEN json_type(b, '$.parsed_type') IS DISTINCT FROM 'VARCHAR'
        OR json_extract_string(b, '$.parsed_type') IS DISTINCT FROM 'Event' THEN 'unsupported_type'
      WHEN json_type(b, '$.headers') IS DISTINCT FROM 'OBJECT'
        OR json_keys(b, '$.headers') <> [] THEN 'bad_headers'
      ELSE 'event'
    END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM attached)
),
events AS (
  SELECT id,
    CASE WHEN json_type(b, '$.function_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(b, '$.function_id') AS BIGINT) END AS function_id,
    created_at,
    CASE WHEN json_type(b, '$.name') = 'VARCHAR' THEN json_extract_string(b, '$.name') END AS name,
    b, body
  FROM classified WHERE outcome = 'event'
),
exchange_checked AS (
  SELECT id, created_at, body,
    CASE WHEN json_type(b, '$.tokens.sender') = 'VARCHAR' THEN json_extract_string(b, '$.tokens.sender') END AS sender,
    CASE WHEN json_type(b, '$.tokens.recipient') = 'VARCHAR' THEN json_extract_string(b, '$.tokens.recipient') END AS recipient,
    CASE WHEN json_type(b, '$.tokens.spentTokenRoot') = 'VARCHAR' THEN json_extract_string(b, '$.tokens.spentTokenRoot') END AS src_token,
    CASE WHEN json_type(b, '$.tokens.receiveTokenRoot') = 'VARCHAR' THEN json_extract_string(b, '$.tokens.receiveTokenRoot') END AS dst_token,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.spentAmount'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.spentAmount')::DECIMAL(38,0) END AS src_amount,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.receiveAmount'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.receiveAmount')::DECIMAL(38,0) END AS dst_amount,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.fees[0].pool_fee'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.fees[0].pool_fee')::DECIMAL(38,0) END AS pool_fee,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.fees[0].beneficiary_fee'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.fees[0].beneficiary_fee')::DECIMAL(38,0) END AS beneficiary_fee,
    CASE WHEN json_type(b, '$.tokens.fees[0].beneficiary') = 'VARCHAR' THEN json_extract_string(b, '$.tokens.fees[0].beneficiary') END AS beneficiary,
    json_type(b, '$.tokens.fees') = 'ARRAY' AND json_array_length(b, '$.tokens.fees') = 1 AS one_fee
  FROM events WHERE name = 'Exchange'
),
swaps AS (
  SELECT id, created_at, sender, recipient, src_token, src_amount, dst_token, dst_amount,
         pool_fee, beneficiary_fee, beneficiary
  FROM exchange_checked
  WHERE coalesce(one_fee, false) AND src_amount IS NOT NULL AND dst_amount IS NOT NULL
    AND pool_fee IS NOT NULL AND beneficiary_fee IS NOT NULL
),
sync_checked AS (
  SELECT id, created_at, body,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.reserves[0]'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.reserves[0]')::DECIMAL(38,0) END AS reserve0,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.reserves[1]'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.reserves[1]')::DECIMAL(38,0) END AS reserve1,
    CASE WHEN regexp_full_match(json_extract_string(b, '$.tokens.lp_supply'), '[0-9]{1,38}')
         THEN json_extract_string(b, '$.tokens.lp_supply')::DECIMAL(38,0) END AS lp_supply,
    json_type(b, '$.tokens.reserves') = 'ARRAY' AND json_array_length(b, '$.tokens.reserves') >= 2 AS two_reserves
  FROM events WHERE name = 'Sync'
),
syncs AS (
  SELECT id, created_at, reserve0, reserve1, lp_supply FROM sync_checked
  WHERE coalesce(two_reserves, false) AND reserve0 IS NOT NULL AND reserve1 IS NOT NULL AND lp_supply IS NOT NULL
),
traded_tokens AS (
  SELECT DISTINCT token FROM (
    SELECT src_token AS token FROM swaps UNION ALL SELECT dst_token FROM swaps
  ) WHERE token IS NOT NULL
),
first_metadata AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at, standard, symbol, name, decimals,
      updateTime, createdAt, lastTransferTimestamp, rootOwner, totalSupply) AS rn
    FROM token_metadata
  ) WHERE rn = 1
),
tokens AS (
  SELECT m.address AS id, m.standard, m.symbol, m.name, m.decimals, m.createdAt AS created_at,
         m.rootOwner AS root_owner,
         CASE WHEN regexp_full_match(m.totalSupply, '[0-9]{1,38}') THEN m.totalSupply::DECIMAL(38,0) END AS total_supply
  FROM first_metadata m JOIN traded_tokens t ON t.token = m.address
),
pool_syncs AS (
  SELECT s.id, m.src AS pool, s.created_at, m.created_lt, s.reserve0, s.reserve1, s.lp_supply
  FROM syncs s JOIN messages m ON m.id = s.id
),
roots_typed AS (
  SELECT pool, output, fetched_at, o,
    json_type(o) AS t_o, json_type(o, '$.left') AS t_left, json_type(o, '$.right') AS t_right,
    json_type(o, '$.lp') AS t_lp, json_type(o, '$.roots') AS t_roots,
    json_type(o, '$.roots[0]') AS t_r0, json_type(o, '$.roots[1]') AS t_r1
  FROM (SELECT *, CASE WHEN json_valid(output) THEN output::JSON END AS o FROM pool_root_results)
),
roots AS (
  SELECT pool, token0, token1, lp FROM (
    SELECT pool,
      CASE WHEN coalesce(t_left, 'NULL') <> 'NULL' THEN json_extract_string(o, '$.left') ELSE json_extract_string(o, '$.roots[0]') END AS token0,
      CASE WHEN coalesce(t_left, 'NULL') <> 'NULL' THEN json_extract_string(o, '$.right') ELSE json_extract_string(o, '$.roots[1]') END AS token1,
      json_extract_string(o, '$.lp') AS lp,
      row_number() OVER (PARTITION BY pool ORDER BY fetched_at, output) AS rn
    FROM roots_typed
    WHERE t_o = 'OBJECT' AND (
      (coalesce(t_left, 'NULL') <> 'NULL' AND t_left = 'VARCHAR' AND t_right = 'VARCHAR' AND t_lp = 'VARCHAR')
      OR (coalesce(t_left, 'NULL') = 'NULL' AND t_roots = 'ARRAY' AND t_r0 = 'VARCHAR' AND t_r1 = 'VARCHAR' AND t_lp = 'VARCHAR'))
  ) WHERE rn = 1
),
latest_syncs AS (
  SELECT pool, id AS sync_id, created_at, created_lt FROM (
    SELECT *, row_number() OVER (PARTITION BY pool ORDER BY created_at DESC NULLS LAST,
                                 created_lt DESC NULLS LAST, id DESC) AS rn
    FROM pool_syncs
  ) WHERE rn = 1
),
pairs AS (
  SELECT l.pool AS id, r.token0, r.token1, r.lp, l.sync_id, l.created_at AS sync_created_at,
         l.created_lt AS sync_created_lt
  FROM latest_syncs l JOIN roots r ON r.pool = l.pool
)
"""

QUERIES = {
    "pool_price_history": (
        "SELECT s.id, s.pool, to_timestamp(s.created_at) AS time, s.created_lt, p.token0, p.token1, "
        "CASE WHEN s.reserve0 <> 0 THEN (s.reserve1::DOUBLE / pow(10, t1.decimals)) / (s.reserve0::DOUBLE / pow(10, t0.decimals)) END AS price "
        "FROM pool_syncs s JOIN pairs p ON p.id = s.pool JOIN tokens t0 ON t0.id = p.token0 JOIN tokens t1 ON t1.id = p.token1"
    ),
    "normalize_messages": "SELECT * FROM normalized",
    "index_messages": "SELECT id, src, dst, created_at, created_lt, fwd_fee, ihr_fee, import_fee, bounce, bounced, value, type FROM messages",
    "route_external_messages": "SELECT id, type AS msg_type_name, created_at FROM normalized WHERE type = 'ExtOut'",
    "attach_decodes": "SELECT * FROM attached",
    "classify_decodes": "SELECT id, created_at, outcome FROM classified",
    "exchange_events": "SELECT * FROM swaps",
    "sync_events": "SELECT * FROM syncs",
    "enrich_tokens": "SELECT * FROM tokens",
    "pool_roots": "SELECT * FROM roots",
    "sync_pools": "SELECT * FROM pool_syncs",
    "latest_sync": "SELECT * FROM latest_syncs",
    "register_pools": "SELECT * FROM pairs",
    "unknown_pools": (
        "SELECT pool, count(*)::BIGINT AS syncs FROM pool_syncs "
        "WHERE pool NOT IN (SELECT pool FROM roots) GROUP BY pool"
    ),
    "unknown_tokens": (
        "SELECT token, count(DISTINCT id)::BIGINT AS swaps FROM ("
        "SELECT id, src_token AS token FROM swaps UNION ALL SELECT id, dst_token FROM swaps) "
        "WHERE token IS NOT NULL AND token NOT IN (SELECT address FROM token_metadata WHERE address IS NOT NULL) "
        "GROUP BY token"
    ),
    "rejected_records": (
        "SELECT id, 'feed' AS stage, reason, payload AS raw FROM feed_checked WHERE reason IS NOT NULL "
        "UNION ALL SELECT id, 'decode', outcome, body FROM classified "
        "WHERE outcome IN ('no_content', 'bad_body', 'no_parsed_type', 'unsupported_type', 'bad_headers') "
        "UNION ALL SELECT id, 'exchange', CASE WHEN NOT coalesce(one_fee, false) THEN 'fee_count' ELSE 'bad_amount' END, body "
        "FROM exchange_checked WHERE id NOT IN (SELECT id FROM swaps) "
        "UNION ALL SELECT id, 'sync', CASE WHEN NOT coalesce(two_reserves, false) THEN 'short_reserves' ELSE 'bad_amount' END, body "
        "FROM sync_checked WHERE id NOT IN (SELECT id FROM syncs)"
    ),
    "dex_swaps": (
        "SELECT s.id, to_timestamp(s.created_at) AS time, s.sender, s.src_token, a.symbol AS src_token_symbol, "
        "s.src_amount, a.decimals AS src_decimals, s.dst_token, b.symbol AS dst_token_symbol, s.dst_amount, "
        "b.decimals AS dst_decimals FROM swaps s JOIN tokens a ON a.id = s.src_token JOIN tokens b ON b.id = s.dst_token"
    ),
    "beneficiary_fee_totals": (
        "SELECT beneficiary, src_token AS token, count(*)::BIGINT AS swaps, sum(beneficiary_fee)::DECIMAL(38,0) AS beneficiary_fee, "
        "sum(pool_fee)::DECIMAL(38,0) AS pool_fee FROM swaps WHERE beneficiary IS NOT NULL AND src_token IS NOT NULL "
        "GROUP BY beneficiary, src_token"
    ),
    "token_daily_volume": (
        "SELECT token, day, count(*) FILTER (WHERE direction = 'buy')::BIGINT AS buys, "
        "count(*) FILTER (WHERE direction = 'sell')::BIGINT AS sells, "
        "((sum(native_amount::HUGEINT) + 500000000) // 1000000000)::DECIMAL(38,0) AS volume FROM ("
        "SELECT src_token AS token, to_timestamp(created_at)::DATE AS day, dst_amount AS native_amount, 'sell' AS direction "
        "FROM swaps WHERE dst_token = '{native}' AND created_at IS NOT NULL UNION ALL "
        "SELECT dst_token, to_timestamp(created_at)::DATE, src_amount, 'buy' FROM swaps "
        "WHERE src_token = '{native}' AND created_at IS NOT NULL) GROUP BY token, day"
    ),
    "pool_swap_activity": (
        "SELECT m.src AS pool, to_timestamp(s.created_at)::DATE AS day, count(*)::BIGINT AS swaps, "
        "count(DISTINCT s.sender)::BIGINT AS traders, "
        "((coalesce(sum(CASE WHEN s.src_token = '{native}' THEN s.src_amount WHEN s.dst_token = '{native}' "
        "THEN s.dst_amount END::HUGEINT), 0) + 500000000) // 1000000000)::DECIMAL(38,0) AS native_volume "
        "FROM swaps s JOIN messages m ON m.id = s.id WHERE s.created_at IS NOT NULL GROUP BY m.src, day"
    ),
    "decode_outcome_summary": (
        "SELECT to_timestamp(created_at)::DATE AS day, outcome, count(*)::BIGINT AS requests FROM classified GROUP BY ALL"
    ),
    "duplicate_delivery_report": (
        "SELECT id, count(*)::BIGINT AS deliveries, count(DISTINCT (src, dst, created_at, created_lt, fwd_fee, ihr_fee, "
        "import_fee, bounce, bounced, value, type))::BIGINT AS versions, "
        "arg_min(feed_offset, (arrived_at, feed_offset)) AS first_offset, min(arrived_at) AS first_arrived_at, "
        "max(arrived_at) AS last_arrived_at FROM normalized GROUP BY id HAVING count(*) >= 2"
    ),
    "ingest_lag": (
        "SELECT feed_offset, id, created_at, CASE WHEN created_at IS NOT NULL THEN "
        "trunc((epoch_us(arrived_at) - created_at * 1000000) / 1000000.0)::BIGINT END AS lag_seconds FROM normalized"
    ),
    "message_feed_scan": (
        "SELECT feed_offset, arrived_at, id, src, dst, msg_type_name, created_at, created_lt_text AS created_lt, "
        "value_text AS value, fwd_fee_text AS fwd_fee, ihr_fee_text AS ihr_fee, import_fee_text AS import_fee, "
        "bounce, bounced FROM feed_checked WHERE t_j = 'OBJECT' AND t_m = 'OBJECT'"
    ),
    "messages_since": (
        "SELECT feed_offset, arrived_at, id, src, dst, msg_type_name, created_at, created_lt_text AS created_lt, "
        "value_text AS value, fwd_fee_text AS fwd_fee, ihr_fee_text AS ihr_fee, import_fee_text AS import_fee, "
        "bounce, bounced FROM feed_checked WHERE t_j = 'OBJECT' AND t_m = 'OBJECT' AND created_at > {start}"
    ),
    "token_metadata_drift": (
        "SELECT address, count(*)::BIGINT AS answers, count(DISTINCT (standard, symbol, name, decimals, updateTime, createdAt, "
        "lastTransferTimestamp, rootOwner, totalSupply))::BIGINT AS versions, "
        "arg_min(symbol, (fetched_at, symbol IS NULL, symbol)) AS first_symbol, "
        "arg_min(symbol, (-epoch_us(fetched_at), symbol IS NULL, symbol)) AS last_symbol, "
        "count(DISTINCT (standard, symbol, name, decimals, updateTime, createdAt, lastTransferTimestamp, rootOwner, "
        "totalSupply)) > 1 AS drifted FROM token_metadata GROUP BY address HAVING count(*) >= 2"
    ),
}

DEFAULTS = {"native": NATIVE, "as_of": 1710244800, "start": 1709856000}


def query_sql(name: str, **params) -> str:
    """A complete DuckDB statement for one job, over views named like the raw inputs."""
    values = {**DEFAULTS, "until": "NULL", **params}
    ctes = CHAIN_TABLES_SQL.strip()
    text = "WITH " + ctes + "\n" + QUERIES[name]
    for key, value in values.items():
        text = text.replace("{" + key + "}", str(value))
    return text
