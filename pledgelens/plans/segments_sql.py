"""DuckDB statements restating the goal, duration and backer-tier reports."""

from pledgelens.functions.buckets import BACKERS5, DAYS3, DAYS5, GOAL3, GOAL3_BRIEF, GOAL5, GOAL6
from pledgelens.plans.sqlparts import FUNDED_UNITS, PREPARED, USD_UNIT, half_up, ladder, money_mean, pct


def _usd_ladder(lad):
    return ladder("goal_u", "<", [e * USD_UNIT for e in lad.edges], lad.labels)


def _goal_sql(lad, brief):
    extra = (
        ""
        if brief
        else f""", CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers"""
    )
    rate = f", {pct('sum(win)', 'count(*)', 2)} AS success_rate_pct" if brief else ""
    return f"""
WITH {PREPARED}
SELECT {_usd_ladder(lad)} AS goal_bucket, count(*) AS total_projects{extra}{rate}
FROM p GROUP BY 1 ORDER BY min(goal_u) NULLS FIRST
"""


SUCCESS_BY_GOAL_SQL = _goal_sql(GOAL6, brief=False)
SUCCESS_BY_GOAL_BRIEF_SQL = _goal_sql(GOAL5, brief=True)

SUCCESS_BY_DURATION_SQL = f"""
WITH {PREPARED}
SELECT {ladder("days", "<=", DAYS5.edges, DAYS5.labels)} AS duration_bucket, count(*) AS total_projects,
       {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers
FROM p WHERE days BETWEEN 1 AND 180 GROUP BY 1 ORDER BY min(days)
"""


def _sweet(goals):
    return f"""
WITH {PREPARED}
SELECT {_usd_ladder(goals)} AS goal_bucket, {ladder("days", "<=", DAYS3.edges, DAYS3.labels)} AS duration_bucket,
       count(*) AS total, {pct("sum(win)", "count(*)", 1)} AS success_rate_pct
FROM p WHERE days BETWEEN 1 AND 90 GROUP BY 1, 2 HAVING count(*) >= 50 ORDER BY success_rate_pct DESC
"""


SWEET_SPOTS_SQL = _sweet(GOAL3)
SWEET_SPOTS_BRIEF_SQL = _sweet(GOAL3_BRIEF)

BACKER_TIERS_SQL = f"""
WITH {PREPARED},
s AS (SELECT *, date_diff('day', CAST(created_date AS DATE), CAST(state_changed_date AS DATE)) AS to_success
      FROM p WHERE state = 'successful' AND state_changed_at IS NOT NULL)
SELECT {ladder("backers_count", "<", BACKERS5.edges, BACKERS5.labels)} AS backer_tier, count(*) AS projects,
       {half_up("sum(to_success)", "count(to_success)", 1)} AS avg_days_to_success,
       {money_mean("sum(pledged_u)", "count(pledged_u)")} AS avg_raised_usd,
       {half_up(f"sum({FUNDED_UNITS})", f"count({FUNDED_UNITS}) * 10000000", 1)} AS avg_funded_pct
FROM s GROUP BY 1 ORDER BY min(backers_count) NULLS FIRST
"""
