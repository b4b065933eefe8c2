"""Reference SQL for stage and topic bookkeeping, in DuckDB's dialect over the tables as views."""

STAGE_PENDING_SQL = """
SELECT id, event_type, payload, event_dts, load_dts, batch_id FROM stg_events WHERE NOT is_processed
"""

HAS_PENDING_SQL = """
SELECT count(*) > 0 AS has_pending, count(DISTINCT batch_id) AS pending_batches
FROM stg_events WHERE NOT is_processed
"""

STAGE_BATCH_COUNTS_SQL = """
SELECT batch_id, count(*) AS row_count, count(*) FILTER (WHERE NOT is_processed) AS pending_count,
       min(load_dts) AS first_load, max(load_dts) AS last_load, count(DISTINCT event_type) AS type_count
FROM stg_events GROUP BY batch_id
"""

PENDING_BY_TYPE_SQL = """
SELECT event_type, count(*) AS rows,
       coalesce(event_type IN ('LOGIN', 'ACTION', 'PROFILE_UPDATE', 'PLATFORM_UPDATE'), false) AS routed
FROM stg_events WHERE NOT is_processed GROUP BY event_type
"""

LATE_EVENTS_SQL = """
SELECT id, event_type, event_dts, load_dts, is_processed,
       CAST(floor(date_diff('microsecond', event_dts, load_dts) / 1000000) AS BIGINT) AS delay_seconds
FROM stg_events
WHERE event_dts IS NOT NULL AND date_diff('microsecond', event_dts, load_dts) > CAST(3600 AS BIGINT) * 1000000
"""

INGEST_DELAY_SQL = """
WITH d AS (
  SELECT event_type, date_diff('microsecond', event_dts, load_dts) AS delay_us
  FROM stg_events WHERE event_type IS NOT NULL AND event_dts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY delay_us) AS rn,
         count(*) OVER (PARTITION BY event_type) AS n
  FROM d
)
SELECT event_type, max(n) AS rows,
       max(delay_us) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_us,
       max(delay_us) FILTER (WHERE rn = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_us,
       max(delay_us) AS max_us
FROM r GROUP BY event_type
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS frames, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM topic_records GROUP BY topic, "partition"
"""

# A payload is a clean object when it is valid JSON, an object, and no top-level key repeats.
_CLEAN = """json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))"""

HASH_KEYS_SQL = f"""
SELECT id,
       md5(json_extract_string(payload, '$.event_id')) AS event_hk,
       md5(json_extract_string(payload, '$.user_id')) AS user_hk,
       md5(json_extract_string(payload, '$.platform')) AS platform_hk,
       md5(json_extract_string(payload, '$.content_id')) AS content_hk
FROM stg_events WHERE {_CLEAN}
"""

USER_ID_CAST_SQL = f"""
WITH t AS (
  SELECT id, json_extract_string(payload, '$.user_id') AS user_id_text
  FROM stg_events WHERE {_CLEAN} AND json_exists(payload, '$.user_id')
), v AS (
  SELECT id, user_id_text,
         CASE WHEN regexp_full_match(user_id_text, '[+-]?[0-9]+')
              THEN TRY_CAST(user_id_text AS HUGEINT) END AS n
  FROM t
)
SELECT id, user_id_text,
       CASE WHEN n BETWEEN -2147483648 AND 2147483647 THEN CAST(n AS INTEGER) END AS user_id,
       coalesce(n BETWEEN -2147483648 AND 2147483647, false) AS valid
FROM v
"""

PROFILE_HASH_DIFF_SQL = f"""
WITH p AS (
  SELECT id, json_extract_string(payload, '$.subscription_level') AS subscription_level,
         json_extract_string(payload, '$.city') AS city
  FROM stg_events WHERE event_type = 'PROFILE_UPDATE' AND {_CLEAN}
)
SELECT id, subscription_level, city, md5(concat_ws('', subscription_level, city)) AS hash_diff FROM p
"""

STAGE_HOT_KEYS_SQL = """
WITH u AS (
  SELECT json_extract_string(payload, '$.user_id') AS user_id_text
  FROM stg_events
  WHERE NOT is_processed AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), c AS (
  SELECT user_id_text, count(*) AS rows FROM u WHERE user_id_text IS NOT NULL GROUP BY 1
)
SELECT user_id_text, rows, rows / (SELECT sum(rows) FROM c) AS share
FROM c WHERE rows / (SELECT sum(rows) FROM c) >= 0.01
"""

KEY_PRESENCE_SQL = """
WITH p AS (
  SELECT event_type, payload FROM stg_events
  WHERE NOT is_processed AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT unnest(['user_id', 'platform', 'content_id']) AS key_name, event_type, payload FROM p
)
SELECT key_name, event_type, count(*) AS with_key,
       count(*) FILTER (WHERE json_type(json_extract(payload, '$.' || key_name)) = 'NULL') AS null_value
FROM k WHERE json_exists(payload, '$.' || key_name)
GROUP BY key_name, event_type
"""

EVENT_TIME_CAST_SQL = f"""
WITH p AS (
  SELECT id, event_dts, json_extract_string(payload, '$.timestamp') AS ts_text
  FROM stg_events WHERE {_CLEAN}
), w AS (
  SELECT *, {{wall}} AS event_time,
         CASE WHEN regexp_full_match(ts_text, '{{iso}}')
              THEN nullif(regexp_extract(ts_text, '(Z|[+-]\\d{{{{2}}}}(:?\\d{{{{2}}}})?)$', 1), '') END AS zone_offset
  FROM p
)
SELECT id, ts_text, event_time, zone_offset, event_time IS NOT DISTINCT FROM event_dts AS agrees FROM w
"""


def _event_time_cast_sql() -> str:
    from vaultweave.plans.loader_sql import ISO_PATTERN, wall_clock

    return EVENT_TIME_CAST_SQL.format(wall=wall_clock("ts_text"), iso=ISO_PATTERN)


EVENT_TIME_CAST_SQL = _event_time_cast_sql()
