"""DuckDB statements restating the KPI and outcome reports."""

from pledgelens.plans.sqlparts import FUNDED_UNITS, PREPARED, half_up, money, money_mean, pct

KPI_SUMMARY_SQL = f"""
WITH {PREPARED}
SELECT count(*) AS total_projects,
       count(DISTINCT category_id) AS total_categories,
       count(DISTINCT location_id) AS total_locations,
       {money("sum(goal_u)")} AS total_goal_usd,
       {money("sum(pledged_u)")} AS total_pledged_usd,
       {half_up("100 * sum(pledged_u)", "sum(goal_u)", 2)} AS overall_funding_pct,
       CAST(sum(backers_count) AS BIGINT) AS total_backers,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers_per_project,
       {half_up("sum(days)", "count(days)", 1)} AS avg_campaign_days
FROM p
"""

KPI_SUMMARY_BRIEF_SQL = f"""
WITH {PREPARED}
SELECT count(*) AS total_projects,
       {money("sum(pledged_u)")} AS total_pledged_usd,
       {money("sum(goal_u)")} AS total_goal_usd,
       CAST(sum(backers_count) AS BIGINT) AS total_backers,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers_per_project,
       {half_up("sum(days)", "count(days)", 1)} AS avg_campaign_days
FROM p
"""

OUTCOME_BREAKDOWN_SQL = f"""
WITH {PREPARED}
SELECT state, count(*) AS total_projects,
       {pct("count(*)", "sum(count(*)) OVER ()", 2)} AS pct_of_total,
       {money("sum(pledged_u)")} AS total_pledged_usd,
       {money_mean("sum(pledged_u)", "count(pledged_u)")} AS avg_pledged_usd,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers
FROM p GROUP BY state ORDER BY total_projects DESC
"""


def _profile(label, state, days_name, with_funded):
    funded = (
        f""",
       {half_up(f"sum(CASE WHEN state = '{state}' THEN {FUNDED_UNITS} END)",
                f"count(CASE WHEN state = '{state}' THEN {FUNDED_UNITS} END) * 10000000", 1)} AS avg_funded_pct"""
        if with_funded
        else ""
    )
    only = f"CASE WHEN state = '{state}' THEN"
    return f"""SELECT '{label}' AS profile,
       {money_mean(f"sum({only} goal_u END)", f"count({only} goal_u END)")} AS avg_goal_usd,
       {money_mean(f"sum({only} pledged_u END)", f"count({only} pledged_u END)")} AS avg_raised_usd,
       {half_up(f"sum({only} backers_count END)", f"count({only} backers_count END)", 0)} AS avg_backers,
       {half_up(f"sum({only} days END)", f"count({only} days END)", 0)} AS {days_name}{funded}
FROM p"""


OUTCOME_PROFILES_SQL = f"""
WITH {PREPARED}
{_profile('Successful Project Profile', 'successful', 'avg_campaign_days', True)}
UNION ALL
{_profile('Failed Project Profile', 'failed', 'avg_campaign_days', True)}
"""

OUTCOME_PROFILES_BRIEF_SQL = f"""
WITH {PREPARED}
{_profile('Successful', 'successful', 'avg_days', False)}
UNION ALL
{_profile('Failed', 'failed', 'avg_days', False)}
"""
