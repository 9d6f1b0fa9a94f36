"""DuckDB statements restating the data-quality reports."""

from pledgelens.plans.sqlparts import MAX_EPOCH, PREPARED, half_up, pct, ts

NULL_AUDIT_SQL = f"""
SELECT count(*) AS total_projects,
       CAST(sum(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_name,
       CAST(sum(CASE WHEN goal IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_goal,
       CAST(sum(CASE WHEN pledged IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_pledged,
       CAST(sum(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_state,
       CAST(sum(CASE WHEN backers_count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_backers,
       {pct("sum(CASE WHEN goal IS NULL THEN 1 ELSE 0 END)", "count(*)", 2)} AS pct_null_goal
FROM projects
"""

OVERFUNDING_OUTLIERS_SQL = f"""
SELECT id, name, goal, pledged,
       {half_up("pledged * 100", "goal * 100", 2)} AS funding_ratio
FROM projects
WHERE pledged > 10 * goal
ORDER BY funding_ratio DESC NULLS LAST, id ASC, pledged DESC
LIMIT 20
"""

DURATION_OUTLIERS_SQL = f"""
WITH {PREPARED}
SELECT id, name, days AS campaign_days FROM p WHERE days < 1 OR days > 365
"""


def _bad(c):
    return f"({c} < 0 OR {c} > {MAX_EPOCH})"


DATA_QUALITY_PROFILE_SQL = f"""
WITH {PREPARED},
c AS (
  SELECT count(*) AS n,
         sum(CASE WHEN state IS NOT NULL AND lower(trim(state, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32))) <> state THEN 1 ELSE 0 END) AS noncanonical_state,
         CAST(sum(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_state,
         sum(CASE WHEN goal = 0 THEN 1 ELSE 0 END) AS zero_goal,
         sum(CASE WHEN {_bad('created_at')} OR {_bad('launched_at')} OR {_bad('deadline')}
                       OR {_bad('state_changed_at')} THEN 1 ELSE 0 END) AS invalid_epoch,
         sum(CASE WHEN days < 0 THEN 1 ELSE 0 END) AS negative_days,
         sum(CASE WHEN days > 365 THEN 1 ELSE 0 END) AS long_days,
         sum(CASE WHEN pledged > 10 * goal THEN 1 ELSE 0 END) AS overfunded_10x
  FROM p
),
d AS (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM projects)),
i AS (SELECT count(DISTINCT id) AS di FROM projects)
SELECT t."check", CAST(t.rows AS BIGINT) AS rows FROM c, d, i,
LATERAL (VALUES ('rows', n), ('repeated_rows', n - dr), ('repeated_ids', n - di),
                ('noncanonical_state', noncanonical_state), ('null_state', null_state),
                ('zero_goal', zero_goal), ('invalid_epoch', invalid_epoch),
                ('negative_days', negative_days), ('long_days', long_days),
                ('overfunded_10x', overfunded_10x)) AS t("check", rows)
"""

DUPLICATE_CAMPAIGN_IDS_SQL = """
WITH v AS (
  SELECT id, count(*) AS c FROM projects
  GROUP BY id, name, state, goal, pledged, currency, country, static_usd_rate, backers_count,
           category_id, location_id, created_at, launched_at, deadline, state_changed_at
)
SELECT id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY id HAVING sum(c) >= 2
"""

ORPHAN_KEY_REPORT_SQL = """
SELECT 'categories' AS dimension,
       CAST(sum(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_keys,
       CAST(sum(CASE WHEN category_id IS NOT NULL AND c.id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_keys,
       count(DISTINCT CASE WHEN c.id IS NULL THEN category_id END) AS distinct_unknown_ids
FROM projects LEFT JOIN categories c ON category_id = c.id
UNION ALL
SELECT 'locations',
       CAST(sum(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN location_id IS NOT NULL AND l.id IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       count(DISTINCT CASE WHEN l.id IS NULL THEN location_id END)
FROM projects LEFT JOIN locations l ON location_id = l.id
"""


def _audit(c):
    return f"""SELECT '{c}' AS "column", count({c}) AS present, count({ts(c)}) AS converted,
       count({c}) - count({ts(c)}) AS failed, min({ts(c)}) AS first_date, max({ts(c)}) AS last_date
FROM projects"""


CONVERSION_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit(c) for c in ("created_at", "deadline", "state_changed_at", "launched_at")
)

ROW_COUNTS_SQL = """
SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL
SELECT 'locations', count(*) FROM locations
"""
