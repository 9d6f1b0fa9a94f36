"""DuckDB statements restating the country and currency reports."""

from pledgelens.plans.sqlparts import PREPARED, money, money_mean, pct

COUNTRY_PERFORMANCE_SQL = f"""
WITH {PREPARED}
SELECT country, count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {money("sum(pledged_u)")} AS total_raised_usd, {money_mean("sum(goal_u)", "count(goal_u)")} AS avg_goal_usd
FROM p GROUP BY country ORDER BY total_projects DESC
"""

CURRENCY_BREAKDOWN_SQL = f"""
WITH {PREPARED}
SELECT currency, count(*) AS total_projects, CAST(sum(pledged) AS DECIMAL(38,2)) AS total_pledged_local,
       {money("sum(pledged_u)")} AS total_pledged_usd, min(static_usd_rate) AS min_rate, max(static_usd_rate) AS max_rate
FROM p GROUP BY currency ORDER BY total_projects DESC
"""

COUNTRY_CURRENCY_MISMATCH_SQL = f"""
WITH pairs AS (SELECT country, currency, count(*) AS n FROM projects GROUP BY country, currency),
usual AS (
  SELECT country, currency AS usual_currency FROM (
    SELECT country, currency,
           row_number() OVER (PARTITION BY country ORDER BY n DESC, currency ASC) AS pos
    FROM pairs WHERE currency IS NOT NULL
  ) WHERE pos = 1
)
SELECT pairs.country, usual.usual_currency,
       CAST(sum(n) AS BIGINT) AS total_projects,
       CAST(sum(CASE WHEN currency IS NOT NULL AND currency <> usual.usual_currency THEN n ELSE 0 END) AS BIGINT)
         AS other_currency,
       CAST(sum(CASE WHEN currency IS NULL THEN n ELSE 0 END) AS BIGINT) AS missing_currency,
       {pct("sum(CASE WHEN currency IS NOT NULL AND currency <> usual.usual_currency THEN n ELSE 0 END)", "sum(n)", 2)}
         AS pct_other_currency
FROM pairs LEFT JOIN usual ON pairs.country IS NOT DISTINCT FROM usual.country
GROUP BY pairs.country, usual.usual_currency
"""
