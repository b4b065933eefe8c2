"""Reference SQL for the type-2 histories, in DuckDB's dialect over the tables as views."""

from vaultweave.plans.loader_sql import CLEAN_OBJECT, wall_clock
from vaultweave.plans.stage_jobs import PROFILE_SNAPSHOT_AT


def _history(etype: str, parent: str, parent_field: str, attrs: list[tuple[str, str]]) -> str:
    """Kept observations with their intervals: one row per uninterrupted state of a parent."""

    def f(k: str) -> str:
        return f"json_extract_string(payload, '$.{k}')"

    def conv(name: str, src: str) -> str:
        if name == "is_stable":
            return f"CASE {f(src)} WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
        return f"{f(src)} AS {name}"

    names = [n for n, _ in attrs]
    changed = " OR ".join(f"_p_{n} IS DISTINCT FROM {n}" for n in names)
    lags = ", ".join(f"lag({n}) OVER w AS _p_{n}" for n in names)
    return f"""
WITH p AS (
  SELECT id, {f('event_id')} AS eid, md5({f(parent_field)}) AS {parent},
         {", ".join(conv(n, s) for n, s in attrs)}, {wall_clock(f('timestamp'))} AS t
  FROM stg_events WHERE event_type = '{etype}' AND {CLEAN_OBJECT}
), d AS (
  SELECT * FROM p WHERE eid IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY eid ORDER BY id) AS rn FROM p WHERE eid IS NOT NULL
  ) WHERE rn = 1
), o AS (SELECT * FROM d WHERE {parent} IS NOT NULL AND t IS NOT NULL),
l AS (
  SELECT *, {lags}, row_number() OVER w AS k FROM o WINDOW w AS (PARTITION BY {parent} ORDER BY t, id)
), kept AS (SELECT * FROM l WHERE k = 1 OR {changed}),
h AS (
  SELECT {parent}, {", ".join(names)}, t AS valid_from,
         lead(t) OVER (PARTITION BY {parent} ORDER BY t, id) AS _next
  FROM kept
)
SELECT {parent}, {", ".join(names)}, valid_from,
       coalesce(_next, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, _next IS NULL AS is_active
FROM h
"""


SAT_USER_PROFILE_SCD2_SQL = _history(
    "PROFILE_UPDATE", "user_hk", "user_id", [("subscription_level", "subscription_level"), ("city", "city")]
)
SAT_PLATFORM_SCD2_SQL = _history(
    "PLATFORM_UPDATE", "platform_hk", "platform", [("current_version", "version"), ("is_stable", "is_stable")]
)

PROFILE_AS_OF_SQL = f"""
WITH h AS ({SAT_USER_PROFILE_SCD2_SQL})
SELECT user_hk, subscription_level, city, valid_from, valid_to FROM h
WHERE valid_from <= TIMESTAMP '{PROFILE_SNAPSHOT_AT}' AND TIMESTAMP '{PROFILE_SNAPSHOT_AT}' < valid_to
"""

SUBSCRIPTION_TRANSITIONS_SQL = f"""
WITH h AS ({SAT_USER_PROFILE_SCD2_SQL}),
x AS (
  SELECT *, lag(subscription_level) OVER (PARTITION BY user_hk ORDER BY valid_from) AS from_level,
         row_number() OVER (PARTITION BY user_hk ORDER BY valid_from) AS k
  FROM h
)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, from_level, subscription_level AS to_level,
       count(*) AS transitions
FROM x WHERE k > 1 AND from_level IS DISTINCT FROM subscription_level
GROUP BY 1, 2, 3
"""
