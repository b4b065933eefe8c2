"""Reference SQL for the reports, in DuckDB's dialect over the tables as views of their names.

Each constant states independently what a job returns; the tests run it next to the Spark
job and compare rows.
"""

SAT_PLATFORM_ORPHANS_SQL = """
SELECT platform_hk, hash_diff, current_version, is_stable, valid_from
FROM sat_platform s
WHERE platform_hk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_platform h WHERE h.platform_hk = s.platform_hk)
"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT user_hk, user_id, load_dts, rec_src
FROM hub_user h
WHERE NOT EXISTS (SELECT 1 FROM sat_user_profile s WHERE s.user_hk = h.user_hk)
"""

USER_ID_SPELLINGS_SQL = """
SELECT user_id, count(*) AS spellings, list_sort(list(user_hk)) AS user_hks, min(load_dts) AS first_load
FROM hub_user GROUP BY user_id HAVING count(*) >= 2
"""

DAILY_LOGINS_BY_PLATFORM_SQL = """
SELECT CAST(l.event_dts AS DATE) AS login_date, l.platform_hk, h.platform_name,
       count(*) AS logins, count(DISTINCT l.user_hk) AS users
FROM t_link_user_login l LEFT JOIN hub_platform h ON h.platform_hk = l.platform_hk
WHERE l.event_dts IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_CONTENT_SQL = """
WITH c AS (
  SELECT action_type, content_hk, count(*) AS actions
  FROM t_link_user_action
  WHERE action_type IS NOT NULL AND content_hk IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY action_type ORDER BY actions DESC, content_hk) AS rank FROM c
)
SELECT r.action_type, CAST(r.rank AS INTEGER) AS rank, r.content_hk, h.content_id, r.actions
FROM r LEFT JOIN hub_content h ON h.content_hk = r.content_hk
WHERE r.rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH l AS (
  SELECT user_hk, count(*) AS logins, min(event_dts) AS lo, max(event_dts) AS hi
  FROM t_link_user_login WHERE user_hk IS NOT NULL GROUP BY 1
), a AS (
  SELECT user_hk, count(*) AS actions, count(DISTINCT content_hk) AS distinct_content,
         min(event_dts) AS lo, max(event_dts) AS hi
  FROM t_link_user_action WHERE user_hk IS NOT NULL GROUP BY 1
), u AS (SELECT user_hk FROM l UNION SELECT user_hk FROM a)
SELECT u.user_hk, h.user_id, coalesce(l.logins, 0) AS logins, coalesce(a.actions, 0) AS actions,
       coalesce(a.distinct_content, 0) AS distinct_content,
       CASE WHEN l.lo IS NULL THEN a.lo WHEN a.lo IS NULL THEN l.lo ELSE least(l.lo, a.lo) END AS first_event,
       CASE WHEN l.hi IS NULL THEN a.hi WHEN a.hi IS NULL THEN l.hi ELSE greatest(l.hi, a.hi) END AS last_event
FROM u LEFT JOIN l USING (user_hk) LEFT JOIN a USING (user_hk) LEFT JOIN hub_user h ON h.user_hk = u.user_hk
"""

CURRENT_USER_PROFILE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_hk ORDER BY valid_from DESC NULLS LAST, hash_diff) AS rn
  FROM sat_user_profile
)
SELECT r.user_hk, h.user_id, r.subscription_level, r.city, r.valid_from
FROM r LEFT JOIN hub_user h ON h.user_hk = r.user_hk
WHERE rn = 1
"""

PLATFORM_CURRENT_VERSION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY platform_hk ORDER BY valid_from DESC NULLS LAST, hash_diff) AS rn
  FROM sat_platform
)
SELECT h.platform_hk, h.platform_name, r.current_version, r.is_stable, r.valid_from
FROM hub_platform h LEFT JOIN r ON r.platform_hk = h.platform_hk AND r.rn = 1
"""

LINK_ORPHANS_SQL = """
SELECT 't_link_user_login' AS link_table, login_hk AS link_hk, 'user_hk' AS hub_column, user_hk AS missing_hk
FROM t_link_user_login l WHERE user_hk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_user h WHERE h.user_hk = l.user_hk)
UNION ALL
SELECT 't_link_user_login', login_hk, 'platform_hk', platform_hk
FROM t_link_user_login l WHERE platform_hk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_platform h WHERE h.platform_hk = l.platform_hk)
UNION ALL
SELECT 't_link_user_action', action_hk, 'user_hk', user_hk
FROM t_link_user_action l WHERE user_hk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_user h WHERE h.user_hk = l.user_hk)
UNION ALL
SELECT 't_link_user_action', action_hk, 'content_hk', content_hk
FROM t_link_user_action l WHERE content_hk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_content h WHERE h.content_hk = l.content_hk)
"""

LOGIN_PROFILE_PIT_SQL = """
WITH m AS (
  SELECT l.login_hk, s.subscription_level, s.city, s.valid_from,
         row_number() OVER (PARTITION BY l.login_hk ORDER BY s.valid_from DESC, s.hash_diff) AS rn
  FROM t_link_user_login l JOIN sat_user_profile s
    ON s.user_hk = l.user_hk AND s.valid_from <= l.event_dts
)
SELECT l.login_hk, l.user_hk, l.platform_hk, l.event_dts,
       m.subscription_level, m.city, m.valid_from AS profile_from
FROM t_link_user_login l LEFT JOIN m ON m.login_hk = l.login_hk AND m.rn = 1
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_hk, CAST(date_trunc('week', CAST(event_dts AS DATE)) AS DATE) AS week
  FROM (SELECT user_hk, event_dts FROM t_link_user_login UNION ALL SELECT user_hk, event_dts FROM t_link_user_action)
  WHERE user_hk IS NOT NULL AND event_dts IS NOT NULL
), c AS (
  SELECT *, min(week) OVER (PARTITION BY user_hk) AS cohort_week FROM a
), n AS (
  SELECT cohort_week, count(DISTINCT user_hk) AS cohort_users FROM c GROUP BY 1
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS share
FROM c JOIN n USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""

REPORTING_STAR_SQL = """
WITH f AS (
  SELECT 'login' AS fact, login_hk AS event_hk, user_hk, platform_hk, CAST(NULL AS VARCHAR) AS content_hk, event_dts,
         CAST(NULL AS VARCHAR) AS action_type, CAST(NULL AS VARCHAR) AS action_value
  FROM t_link_user_login
  UNION ALL
  SELECT 'action', action_hk, user_hk, NULL, content_hk, event_dts, action_type, action_value FROM t_link_user_action
), u AS (
  SELECT f.fact, f.event_hk, s.subscription_level, s.city,
         row_number() OVER (PARTITION BY f.fact, f.event_hk ORDER BY s.valid_from DESC, s.hash_diff) AS rn
  FROM f JOIN sat_user_profile s ON s.user_hk = f.user_hk AND s.valid_from <= f.event_dts
), p AS (
  SELECT f.fact, f.event_hk, s.current_version,
         row_number() OVER (PARTITION BY f.fact, f.event_hk ORDER BY s.valid_from DESC, s.hash_diff) AS rn
  FROM f JOIN sat_platform s ON s.platform_hk = f.platform_hk AND s.valid_from <= f.event_dts
)
SELECT f.fact, f.event_hk, f.event_dts, hu.user_id, u.subscription_level, u.city, hp.platform_name, p.current_version,
       hc.content_id, f.action_type, f.action_value
FROM f
LEFT JOIN u ON u.fact = f.fact AND u.event_hk = f.event_hk AND u.rn = 1
LEFT JOIN p ON p.fact = f.fact AND p.event_hk = f.event_hk AND p.rn = 1
LEFT JOIN hub_user hu ON hu.user_hk = f.user_hk
LEFT JOIN hub_platform hp ON hp.platform_hk = f.platform_hk
LEFT JOIN hub_content hc ON hc.content_hk = f.content_hk
"""
