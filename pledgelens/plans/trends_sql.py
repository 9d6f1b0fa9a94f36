"""DuckDB statements restating the time-series reports."""

from pledgelens.plans.sqlparts import PREPARED, half_up, money, pct

MONTHLY_LAUNCH_TREND_SQL = f"""
WITH {PREPARED},
m AS (SELECT strftime(created_date, '%Y-%m') AS yr_month, count(*) AS n, sum(win) AS w FROM p GROUP BY 1)
SELECT yr_month, n AS total_launched, CAST(w AS BIGINT) AS successful, {pct("w", "n", 1)} AS success_rate_pct,
       lag(n) OVER (ORDER BY yr_month NULLS FIRST) AS prev_month,
       {half_up("100 * (n - lag(n) OVER (ORDER BY yr_month NULLS FIRST))", "lag(n) OVER (ORDER BY yr_month NULLS FIRST)", 1)} AS mom_growth_pct,
       CAST(sum(n) OVER (ORDER BY yr_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_launches
FROM m ORDER BY yr_month NULLS FIRST
"""

QUARTER_RANKING_SQL = f"""
WITH {PREPARED},
q AS (SELECT year(created_date) AS yr, 'Q' || quarter(created_date) AS qtr, count(*) AS n, sum(win) AS w
      FROM p GROUP BY 1, 2)
SELECT yr, qtr, n AS total, CAST(w AS BIGINT) AS successful, {pct("w", "n", 2)} AS success_rate_pct,
       rank() OVER (PARTITION BY yr ORDER BY CAST(w AS DOUBLE) / n DESC) AS rank_in_year
FROM q ORDER BY yr NULLS FIRST, rank_in_year
"""

WEEKEND_COMPARISON_SQL = f"""
WITH {PREPARED}
SELECT CASE WHEN dayofweek(created_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS launch_type,
       count(*) AS total_projects,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers,
       {pct("sum(win)", "count(*)", 2)} AS success_rate_pct
FROM p GROUP BY 1
"""

WEEKDAY_SUCCESS_PROFILE_SQL = f"""
WITH {PREPARED}
SELECT dayofweek(created_date) + 1 AS day_of_week, count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful,
       {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CUMULATIVE_FUNDS_SQL = f"""
WITH {PREPARED},
m AS (SELECT strftime(created_date, '%Y-%m') AS yr_month, sum(pledged_u) AS u
      FROM p WHERE state = 'successful' GROUP BY 1)
SELECT yr_month, {money("u")} AS monthly_raised_usd,
       {money("sum(u) OVER (ORDER BY yr_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_raised_usd
FROM m ORDER BY yr_month NULLS FIRST
"""

YEARLY_SUMMARY_SQL = f"""
WITH {PREPARED}
SELECT year(created_date) AS yr, count(*) AS total_projects,
       {pct("count(*)", "sum(count(*)) OVER ()", 2)} AS pct_of_total,
       CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {money("sum(pledged_u)")} AS total_raised_usd,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

OUTCOME_MIX_BY_YEAR_SQL = f"""
WITH {PREPARED}
SELECT year(created_date) AS yr, state, count(*) AS projects,
       {pct("count(*)", "sum(count(*)) OVER (PARTITION BY year(created_date))", 2)} AS pct_of_year
FROM p GROUP BY 1, 2
"""
