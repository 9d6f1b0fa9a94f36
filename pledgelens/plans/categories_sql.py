"""DuckDB statements restating the category reports, leaderboards and peer rankings."""

from pledgelens.functions.buckets import DAYS5, GOAL6
from pledgelens.plans.sqlparts import PREPARED, USD_UNIT, half_up, ladder, money, money_mean, pct

_JOINED = f"""{PREPARED},
j AS (SELECT p.*, c.name AS category FROM p JOIN categories c ON p.category_id = c.id)"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_JOINED}
SELECT category, count(*) AS total_projects, {money("sum(pledged_u)")} AS total_raised_usd,
       {half_up("sum(backers_count)", "count(backers_count)", 1)} AS avg_backers,
       {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       rank() OVER (ORDER BY CAST(sum(win) AS DOUBLE) / count(*) DESC) AS success_rank
FROM j GROUP BY category ORDER BY success_rate_pct DESC
"""


def _rate2(w, n):
    # the rounded rate as an exact DECIMAL(18,2)
    return f"CAST(CAST((2 * 100 * CAST({w} AS HUGEINT) * 100 + {n}) // (2 * {n}) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2))"


CATEGORY_YOY_TREND_SQL = f"""
WITH {_JOINED},
g AS (SELECT category, year(created_date) AS yr, {_rate2("sum(win)", "count(*)")} AS r FROM j GROUP BY 1, 2),
l AS (SELECT *, lag(r) OVER (PARTITION BY category ORDER BY yr NULLS FIRST) AS pr FROM g)
SELECT category, yr, CAST(r AS DOUBLE) AS success_rate_pct, CAST(pr AS DOUBLE) AS prev_year_rate,
       CAST(r - pr AS DOUBLE) AS yoy_change_pts
FROM l ORDER BY category, yr NULLS FIRST
"""

_SUCCESS = f"""{_JOINED},
s AS (SELECT * FROM j WHERE state = 'successful')"""


def _funded():
    return half_up("pledged * 100 * 100", "goal * 100", 1)


TOP_BY_BACKERS_SQL = f"""
WITH {_SUCCESS},
r AS (SELECT *, rank() OVER (ORDER BY backers_count DESC NULLS LAST) AS backer_rank,
             row_number() OVER (ORDER BY backers_count DESC NULLS LAST, id) AS rn FROM s)
SELECT name, category, backers_count, {money("pledged_u")} AS pledged_usd, {money("goal_u")} AS goal_usd,
       {_funded()} AS funded_pct, days AS campaign_days, backer_rank
FROM r WHERE rn <= 10 ORDER BY backer_rank, id
"""

TOP_BY_BACKERS_BRIEF_SQL = f"""
WITH {_SUCCESS},
r AS (SELECT *, rank() OVER (ORDER BY backers_count DESC NULLS LAST) AS backer_rank,
             row_number() OVER (ORDER BY backers_count DESC NULLS LAST, id) AS rn FROM s)
SELECT name, category, backers_count, {money("pledged_u")} AS pledged_usd, {_funded()} AS funded_pct, backer_rank
FROM r WHERE rn <= 10 ORDER BY backer_rank, id
"""

TOP_BY_AMOUNT_SQL = f"""
WITH {_SUCCESS},
r AS (SELECT *, rank() OVER (ORDER BY pledged_u DESC NULLS LAST) AS revenue_rank,
             row_number() OVER (ORDER BY pledged_u DESC NULLS LAST, id) AS rn FROM s)
SELECT name, category, {money("pledged_u")} AS pledged_usd, {money("goal_u")} AS goal_usd,
       {money("CAST((pledged - goal) * 100 AS HUGEINT) * CAST(static_usd_rate * 100000000 AS HUGEINT)")} AS overfunded_by_usd,
       {_funded()} AS funded_pct, revenue_rank
FROM r WHERE rn <= 10 ORDER BY revenue_rank, id
"""


def _peer_sql(group_sql, group_name, id_col, with_vs):
    vs = (
        f""",
       {money_mean(f"pledged_u * count(pledged_u) OVER w - sum(pledged_u) OVER w", "count(pledged_u) OVER w")} AS vs_{group_name}_avg"""
        if with_vs
        else ""
    )
    return f"""
SELECT {id_col}, {group_name}, {money("pledged_u")} AS pledged_usd,
       {money_mean("sum(pledged_u) OVER w", "count(pledged_u) OVER w")} AS {group_name}_avg_usd{vs},
       rank() OVER (PARTITION BY {group_name} ORDER BY pledged_u DESC NULLS LAST) AS rank_in_{group_name},
       CASE WHEN count(*) OVER w = 1 THEN 0.0
            ELSE {pct(f"rank() OVER (PARTITION BY {group_name} ORDER BY pledged_u ASC NULLS FIRST) - 1", "count(*) OVER w - 1", 1)}
       END AS percentile_in_{group_name}
FROM {group_sql}
WINDOW w AS (PARTITION BY {group_name})
ORDER BY {group_name}, rank_in_{group_name}
"""


CATEGORY_PEER_RANKING_SQL = f"WITH {_SUCCESS}" + _peer_sql("s", "category", "name", True).replace(
    "vs_category_avg_avg", "vs_category_avg"
)

CATEGORY_GOAL_MATRIX_SQL = f"""
WITH {_JOINED}
SELECT category, {ladder("goal_u", "<", [e * USD_UNIT for e in GOAL6.edges], GOAL6.labels)} AS goal_bucket,
       count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct
FROM j GROUP BY 1, 2
"""

PARENT_CATEGORY_PERFORMANCE_SQL = f"""
WITH {PREPARED},
pc AS (SELECT c.id, CASE WHEN c.parent_id IS NULL THEN c.name ELSE pp.name END AS parent
       FROM categories c LEFT JOIN categories pp ON c.parent_id = pp.id)
SELECT parent, count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {money("sum(pledged_u)")} AS total_raised_usd
FROM p JOIN pc ON p.category_id = pc.id GROUP BY parent ORDER BY total_projects DESC
"""

CATEGORY_MONTHLY_FUNDS_SQL = f"""
WITH {_SUCCESS},
m AS (SELECT category, strftime(created_date, '%Y-%m') AS yr_month, sum(pledged_u) AS u FROM s GROUP BY 1, 2)
SELECT category, yr_month, {money("u")} AS monthly_raised_usd,
       {money("sum(u) OVER (PARTITION BY category ORDER BY yr_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_raised_usd
FROM m
"""

TOP_BY_BACKERS_PER_CATEGORY_SQL = f"""
WITH {_SUCCESS},
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY backers_count DESC NULLS LAST) AS backer_rank,
             row_number() OVER (PARTITION BY category ORDER BY backers_count DESC NULLS LAST, id) AS rn FROM s)
SELECT category, id, name, backers_count, {money("pledged_u")} AS pledged_usd, backer_rank FROM r WHERE rn <= 3
"""

CATEGORY_SHARE_OF_FUNDS_SQL = f"""
WITH {_SUCCESS}
SELECT category, {money("sum(pledged_u)")} AS raised_usd,
       {half_up("100 * sum(pledged_u)", "sum(sum(pledged_u)) OVER ()", 2)} AS pct_of_funds
FROM s GROUP BY category ORDER BY raised_usd DESC NULLS LAST
"""

FUNDING_VELOCITY_SQL = f"""
WITH {_JOINED}
SELECT category, {ladder("goal_u", "<", [e * USD_UNIT for e in GOAL6.edges], GOAL6.labels)} AS goal_bucket,
       count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful, {pct("sum(win)", "count(*)", 2)} AS success_rate_pct,
       {money_mean("sum(pledged_u)", "sum(days)")} AS usd_per_day
FROM j WHERE pledged_u IS NOT NULL AND days >= 1
GROUP BY 1, 2
"""

CATEGORY_SUCCESS_VS_EXPECTED_SQL = f"""
WITH {_JOINED},
b AS (SELECT category, win, {ladder("goal * static_usd_rate", "<", GOAL6.edges, GOAL6.labels)} AS g,
             {ladder("days", "<=", DAYS5.edges, DAYS5.labels)} AS d
      FROM j WHERE days BETWEEN 1 AND 180),
r AS (SELECT category, win, avg(win) OVER (PARTITION BY g, d) AS chance FROM b)
SELECT category, count(*) AS total_projects, CAST(sum(win) AS BIGINT) AS successful, sum(chance) AS expected_successful,
       CASE WHEN sum(chance) <> 0 THEN 100.0 * sum(win) / sum(chance) END AS success_index
FROM r GROUP BY category
"""
