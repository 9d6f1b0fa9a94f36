"""DuckDB statements restating the studies and the history of states."""

from pledgelens.functions.buckets import DAYS5, GOAL6
from pledgelens.plans.campaigns_sql import WHITE_SPACE
from pledgelens.plans.prepare_sql import MERGE_PROJECT_SNAPSHOTS_SQL
from pledgelens.plans.sqlparts import MAX_EPOCH, ladder, ts


def _state(column: str = "state") -> str:
    return f"nullif(lower(regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')), '')"


def _days(end: str, start: str) -> str:
    return f"date_diff('day', CAST({ts(start)} AS DATE), CAST({ts(end)} AS DATE))"


def _valid(column: str) -> str:
    return f"CASE WHEN {column} BETWEEN 0 AND {MAX_EPOCH} THEN {column} END"


CAMPAIGN_HISTORY_SQL = f"""
WITH s AS (SELECT id, scraped_at, {_state()} AS state, pledged, backers_count FROM scrapes),
r AS (SELECT * FROM s WHERE state IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id, scraped_at ORDER BY backers_count DESC NULLS LAST, pledged DESC NULLS LAST, state DESC) = 1),
c AS (SELECT *, CASE WHEN state = lag(state) OVER w THEN 0 ELSE 1 END AS begins FROM r WINDOW w AS (PARTITION BY id ORDER BY scraped_at)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY scraped_at) AS period FROM c),
p AS (SELECT id, period, any_value(state) AS state, min(scraped_at) AS valid_from, max(scraped_at) AS last_seen_at FROM n GROUP BY id, period)
SELECT p.id, p.state, valid_from, lead(valid_from) OVER (PARTITION BY p.id ORDER BY valid_from) AS valid_to, last_seen_at, pledged, backers_count
FROM p JOIN r ON r.id = p.id AND r.scraped_at = last_seen_at
"""

TIME_TO_SUCCESS_SQL = f"""
WITH cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
c AS (SELECT id, {_state()} AS state, launched_at, state_changed_at FROM cur),
e AS (SELECT state, launched_at, CASE WHEN state = 'live' THEN (SELECT max({_valid("scraped_at")}) FROM scrapes s WHERE s.id = c.id) ELSE state_changed_at END AS last_at FROM c),
l AS (SELECT state, {_days("last_at", "launched_at")} AS day FROM e WHERE state IS NOT NULL),
d AS (SELECT day, count(*) AS n, count(*) FILTER (state = 'successful') AS succeeded, count(*) FILTER (state NOT IN ('successful', 'live')) AS ended
      FROM l WHERE day BETWEEN 0 AND 365 GROUP BY day),
r AS (SELECT *, CAST(sum(n) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk FROM d),
o AS (SELECT *, list_product(list(1 - (succeeded + ended) / at_risk) OVER (ORDER BY day)) AS open_share FROM r),
b AS (SELECT *, lag(open_share, 1, 1) OVER (ORDER BY day) * succeeded / at_risk AS step FROM o),
t AS (SELECT *, sum(step) OVER (ORDER BY day) AS success_share FROM b)
SELECT day, at_risk, succeeded, ended, open_share, success_share, 1 - success_share AS not_yet_successful FROM t
"""

WEEKEND_LAUNCH_EFFECT_SQL = f"""
WITH cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
d AS (SELECT *, {_days("deadline", "created_at")} AS days, isodow({ts("created_at")}) > 5 AS weekend,
             {ladder("goal * static_usd_rate", "<", GOAL6.edges, GOAL6.labels)} AS goal_bucket, coalesce(state = 'successful', false)::INT AS won FROM cur),
c AS (SELECT *, {ladder("days", "<=", DAYS5.edges, DAYS5.labels)} AS duration_bucket FROM d WHERE days BETWEEN 1 AND 180 AND category_id IS NOT NULL),
w AS (SELECT category_id, goal_bucket, duration_bucket, avg(won) AS rate, avg(days) AS days FROM c WHERE NOT weekend GROUP BY ALL)
SELECT goal_bucket, count(*) AS weekend_campaigns, count(w.rate) AS matched, 100 * avg(c.won) FILTER (w.rate IS NOT NULL) AS weekend_rate_pct,
       100 * avg(w.rate) AS weekday_rate_pct, 100 * avg(c.won) FILTER (w.rate IS NOT NULL) - 100 * avg(w.rate) AS effect_pts,
       avg(c.days) FILTER (w.rate IS NOT NULL) AS weekend_days, avg(w.days) AS weekday_days
FROM c LEFT JOIN w USING (category_id, goal_bucket, duration_bucket) WHERE weekend GROUP BY goal_bucket HAVING count(w.rate) > 0
"""

DIRECT_COMPETITORS_SQL = f"""
WITH cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
c AS (SELECT id, category_id, {ladder("goal * static_usd_rate", "<", GOAL6.edges, GOAL6.labels)} AS goal_bucket,
             {_valid("launched_at")} AS a, {_valid("deadline")} AS b, state FROM cur),
o AS (SELECT * FROM c WHERE b >= a AND category_id IS NOT NULL)
SELECT o.id, o.category_id, o.goal_bucket, count(x.id) AS competitors, count(x.id) FILTER (x.state = 'successful') AS successful_competitors
FROM o LEFT JOIN o x ON o.category_id = x.category_id AND o.goal_bucket = x.goal_bucket AND o.id <> x.id AND x.a <= o.b AND x.b >= o.a
GROUP BY ALL
"""

# Exact counts; the report's own are within a few percent of them.
RUNNING_CAMPAIGNS_BY_SPAN_SQL = f"""
WITH r AS (SELECT DISTINCT id, year({ts("scraped_at")}) * 12 + month({ts("scraped_at")}) - 1 AS m FROM scrapes WHERE state = 'live' AND {_valid("scraped_at")} IS NOT NULL),
k AS (SELECT DISTINCT m FROM r),
s AS (SELECT a.m AS a, b.m AS b FROM k a JOIN k b ON b.m BETWEEN a.m AND a.m + 11)
SELECT printf('%04d-%02d', a // 12, a % 12 + 1) AS from_month, printf('%04d-%02d', b // 12, b % 12 + 1) AS to_month, count(DISTINCT id) AS running_campaigns
FROM s JOIN r ON r.m BETWEEN a AND b GROUP BY a, b
"""

FUNDING_PROGRESS_SQL = f"""
WITH cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
r AS (SELECT id, cur.state AS outcome, goal, s.pledged, scraped_at, CAST(1 + 10 * (scraped_at - launched_at) // (deadline - launched_at) AS INTEGER) AS tenth
      FROM cur JOIN scrapes s USING (id)
      WHERE cur.state IN ('successful', 'failed') AND goal > 0 AND deadline > launched_at AND s.pledged IS NOT NULL AND scraped_at >= launched_at AND scraped_at < deadline),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id, tenth ORDER BY scraped_at DESC, pledged DESC) = 1),
f AS (SELECT outcome, tenth, 100 * CAST(pledged AS DOUBLE) / CAST(goal AS DOUBLE) AS funded FROM l)
SELECT outcome, tenth, count(*) AS campaigns, quantile_cont(funded, 0.25) AS funded_p25, quantile_cont(funded, 0.5) AS funded_p50, quantile_cont(funded, 0.75) AS funded_p75
FROM f GROUP BY outcome, tenth
"""

OVERDUE_CAMPAIGNS_SQL = f"""
WITH cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
k AS (SELECT id, max(scraped_at) AS t FROM scrapes WHERE state IS NOT NULL GROUP BY id),
l AS (SELECT id, t FROM k JOIN scrapes s USING (id) WHERE s.scraped_at = t AND state IS NOT NULL GROUP BY id, t HAVING bool_and(state = 'live')),
c AS (SELECT max(scraped_at) AS clock FROM scrapes)
SELECT id, deadline, t AS last_scraped_at, (clock - deadline) // 86400 AS days_overdue FROM l JOIN cur USING (id), c WHERE deadline < clock
"""
