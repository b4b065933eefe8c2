"""Reference SQL for the single-table loaders, in DuckDB's dialect over the tables as views.

Rows carry the load time and source the packaged jobs stamp (``JOB_LOAD_TS``, ``JOB_REC_SRC``).
"""

from vaultweave.plans.vault import JOB_LOAD_TS, JOB_REC_SRC

CLEAN_OBJECT = """json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))"""

_STAMP = f"TIMESTAMP '{JOB_LOAD_TS}' AS load_dts, '{JOB_REC_SRC}' AS rec_src"


def _int32(t: str) -> str:
    """SQL for a text's 32-bit id value, NULL when it is not one."""
    n = f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS HUGEINT) END"
    return f"CASE WHEN ({n}) BETWEEN -2147483648 AND 2147483647 THEN CAST(({n}) AS INTEGER) END"


# ISO-8601 date-time: date, 'T', time, optional fraction, optional offset.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def wall_clock(t: str) -> str:
    """SQL for an ISO timestamp text read as wall-clock time, offset dropped."""
    iso = ISO_PATTERN
    frac = rf"coalesce(substr(nullif(regexp_extract({t}, 'T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)', 1), ''), 1, 7), '')"
    parts = rf"regexp_extract({t}, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1) || ' ' || regexp_extract({t}, 'T(\d{{2}}:\d{{2}}:\d{{2}})', 1) || {frac}"
    return f"CASE WHEN regexp_full_match({t}, '{iso}') THEN TRY_CAST({parts} AS TIMESTAMP) END"


def _hub(field: str, hk: str, value: str, table: str, kind: str) -> str:
    t = f"json_extract_string(payload, '$.{field}')"
    if kind == "id":
        val, ok = _int32("t"), f"({_int32('t')}) IS NOT NULL"
    else:
        val, ok = "t", "t IS NOT NULL AND length(t) <= 50"
    return f"""
WITH p AS (
  SELECT {t} AS t FROM stg_events
  WHERE NOT is_processed AND {CLEAN_OBJECT} AND json_exists(payload, '$.{field}')
), c AS (
  SELECT DISTINCT md5(t) AS {hk}, {val} AS {value} FROM p WHERE {ok}
)
SELECT {hk}, {value}, {_STAMP} FROM c WHERE {hk} NOT IN (SELECT {hk} FROM {table})
"""


LOAD_HUB_USER_SQL = _hub("user_id", "user_hk", "user_id", "hub_user", "id")
LOAD_HUB_CONTENT_SQL = _hub("content_id", "content_hk", "content_id", "hub_content", "id")
LOAD_HUB_PLATFORM_SQL = _hub("platform", "platform_hk", "platform_name", "hub_platform", "name")


def _link(etype: str, hk: str, table: str, hubs: list[tuple[str, str]], attrs: list[str]) -> str:
    def f(k: str) -> str:
        return f"json_extract_string(payload, '$.{k}')"

    user_bad = f"(json_exists(payload, '$.user_id') AND {f('user_id')} IS NOT NULL AND ({_int32(f('user_id'))}) IS NULL)"
    cols = ", ".join([f"md5({f(src)}) AS {name}" for name, src in hubs] + [f"{f(a)} AS {a}" for a in attrs])
    out = ", ".join([name for name, _ in hubs] + attrs)
    return f"""
WITH c AS (
  SELECT id, md5({f('event_id')}) AS {hk}, {cols}, {wall_clock(f('timestamp'))} AS event_dts
  FROM stg_events
  WHERE NOT is_processed AND event_type = '{etype}' AND {CLEAN_OBJECT}
    AND {f('event_id')} IS NOT NULL AND NOT {user_bad}
), r AS (SELECT *, row_number() OVER (PARTITION BY {hk} ORDER BY id) AS rn FROM c)
SELECT {hk}, {out}, event_dts, {_STAMP}
FROM r WHERE rn = 1 AND {hk} NOT IN (SELECT {hk} FROM {table})
"""


LOAD_LINK_USER_LOGIN_SQL = _link(
    "LOGIN", "login_hk", "t_link_user_login", [("user_hk", "user_id"), ("platform_hk", "platform")], []
)
LOAD_LINK_USER_ACTION_SQL = _link(
    "ACTION", "action_hk", "t_link_user_action", [("user_hk", "user_id"), ("content_hk", "content_id")],
    ["action_type", "action_value"],
)

LOAD_SAT_USER_PROFILE_SQL = f"""
WITH p AS (
  SELECT id, json_extract_string(payload, '$.user_id') AS u,
         json_extract_string(payload, '$.subscription_level') AS subscription_level,
         json_extract_string(payload, '$.city') AS city,
         {wall_clock("json_extract_string(payload, '$.timestamp')")} AS valid_from
  FROM stg_events
  WHERE NOT is_processed AND event_type = 'PROFILE_UPDATE' AND {CLEAN_OBJECT}
), c AS (
  SELECT id, md5(u) AS user_hk, md5(concat_ws('', subscription_level, city)) AS hash_diff,
         subscription_level, city, valid_from
  FROM p
  WHERE ({_int32('u')}) IS NOT NULL
    AND coalesce(length(subscription_level) <= 20, true) AND coalesce(length(city) <= 50, true)
), r AS (SELECT *, row_number() OVER (PARTITION BY user_hk, hash_diff ORDER BY id) AS rn FROM c)
SELECT user_hk, hash_diff, subscription_level, city, valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_active
FROM r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM sat_user_profile s WHERE s.user_hk = r.user_hk AND s.hash_diff = r.hash_diff)
"""


def _text(k: str) -> str:
    return f"json_extract_string(payload, '$.{k}')"


def _bad_id(k: str) -> str:
    return f"(json_exists(payload, '$.{k}') AND ({_int32(_text(k))}) IS NULL)"


LOAD_REJECTS_SQL = f"""
WITH p AS (
  SELECT id, event_type, payload,
         coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT'
                  AND len(json_keys(payload)) = len(list_distinct(json_keys(payload))), false) AS ok
  FROM stg_events WHERE NOT is_processed
), c AS (SELECT * FROM p WHERE ok),
known AS (
  SELECT platform_hk FROM hub_platform
  UNION
  SELECT md5({_text('platform')}) FROM c
  WHERE json_exists(payload, '$.platform') AND {_text('platform')} IS NOT NULL AND length({_text('platform')}) <= 50
)
SELECT id, 'bad_payload' AS reason FROM p WHERE NOT ok
UNION ALL SELECT id, 'bad_user_id' FROM c WHERE {_bad_id('user_id')}
UNION ALL SELECT id, 'bad_content_id' FROM c WHERE {_bad_id('content_id')}
UNION ALL SELECT id, 'bad_platform' FROM c
  WHERE json_exists(payload, '$.platform') AND ({_text('platform')} IS NULL OR length({_text('platform')}) > 50)
UNION ALL SELECT id, 'no_event_id' FROM c WHERE event_type IN ('LOGIN', 'ACTION') AND {_text('event_id')} IS NULL
UNION ALL SELECT id, 'no_user' FROM c WHERE event_type = 'PROFILE_UPDATE' AND {_text('user_id')} IS NULL
UNION ALL SELECT id, 'long_level' FROM c
  WHERE event_type = 'PROFILE_UPDATE' AND length({_text('subscription_level')}) > 20
UNION ALL SELECT id, 'long_city' FROM c WHERE event_type = 'PROFILE_UPDATE' AND length({_text('city')}) > 50
UNION ALL SELECT id, 'long_version' FROM c WHERE event_type = 'PLATFORM_UPDATE' AND length({_text('version')}) > 20
UNION ALL SELECT id, 'no_time' FROM c WHERE event_type = 'PLATFORM_UPDATE' AND {_text('timestamp')} IS NULL
UNION ALL SELECT id, 'orphan_platform' FROM c
  WHERE event_type = 'PLATFORM_UPDATE'
    AND (md5({_text('platform')}) IS NULL OR md5({_text('platform')}) NOT IN (SELECT platform_hk FROM known))
"""

RETURNING_PROFILE_STATES_SQL = f"""
WITH p AS (
  SELECT {_text('user_id')} AS u, {_text('subscription_level')} AS lvl, {_text('city')} AS city,
         {wall_clock(_text('timestamp'))} AS t
  FROM stg_events
  WHERE NOT is_processed AND event_type = 'PROFILE_UPDATE' AND {CLEAN_OBJECT}
), c AS (
  SELECT md5(u) AS user_hk, md5(concat_ws('', lvl, city)) AS hash_diff, t FROM p
  WHERE ({_int32('u')}) IS NOT NULL AND coalesce(length(lvl) <= 20, true) AND coalesce(length(city) <= 50, true)
), s AS (SELECT user_hk, hash_diff, min(valid_from) AS stored_valid_from FROM sat_user_profile GROUP BY 1, 2)
SELECT c.user_hk, c.hash_diff, count(*) AS events, min(c.t) AS first_event_time, s.stored_valid_from
FROM c JOIN s USING (user_hk, hash_diff)
GROUP BY c.user_hk, c.hash_diff, s.stored_valid_from
"""

HASH_DIFF_COLLISIONS_SQL = f"""
WITH p AS (
  SELECT {_text('subscription_level')} AS lvl, {_text('city')} AS city, {_text('user_id')} AS u
  FROM stg_events WHERE event_type = 'PROFILE_UPDATE' AND {CLEAN_OBJECT}
), h AS (SELECT md5(concat_ws('', lvl, city)) AS hash_diff, lvl, city, u FROM p),
pairs AS (
  SELECT hash_diff, count(*) AS pairs FROM (SELECT DISTINCT hash_diff, lvl, city FROM h) GROUP BY 1 HAVING count(*) >= 2
)
SELECT pairs.hash_diff, pairs.pairs, count(DISTINCT h.u) AS users
FROM pairs JOIN h USING (hash_diff) GROUP BY pairs.hash_diff, pairs.pairs
"""
