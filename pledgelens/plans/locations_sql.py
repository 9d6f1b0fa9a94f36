"""DuckDB statements restating the location reports."""

from pledgelens.plans.categories_sql import _peer_sql, _rate2
from pledgelens.plans.sqlparts import PREPARED, half_up, money, pct

_JOINED = f"""{PREPARED},
j AS (SELECT p.*, l.displayable_name AS location FROM p JOIN locations l ON p.location_id = l.id)"""

TOP_LOCATIONS_SQL = f"""
WITH {_JOINED},
g AS (SELECT location, count(*) AS n, sum(win) AS w, sum(backers_count) AS b, count(backers_count) AS bn,
             sum(pledged_u) AS u FROM j GROUP BY location),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS volume_rank,
             row_number() OVER (ORDER BY n DESC, location ASC NULLS LAST) AS rn FROM g)
SELECT location, n AS total_projects, CAST(w AS BIGINT) AS successful, {pct("w", "n", 2)} AS success_rate_pct,
       {half_up("b", "bn", 1)} AS avg_backers, {money("u")} AS total_raised_usd, volume_rank
FROM r WHERE rn <= 15 ORDER BY volume_rank, location NULLS LAST
"""

LOCATION_YOY_TREND_SQL = f"""
WITH {_JOINED},
g AS (SELECT location, year(created_date) AS yr, count(*) AS n, {_rate2("sum(win)", "count(*)")} AS r
      FROM j GROUP BY 1, 2),
l AS (SELECT *, lag(r) OVER (PARTITION BY location ORDER BY yr NULLS FIRST) AS pr FROM g)
SELECT location, yr, n AS total_projects, CAST(r AS DOUBLE) AS success_rate_pct,
       CAST(pr AS DOUBLE) AS prev_year_rate, CAST(r - pr AS DOUBLE) AS yoy_change_pts
FROM l
"""

LOCATION_SUCCESS_LEADERS_SQL = f"""
WITH {_JOINED},
g AS (SELECT location, count(*) AS n, sum(win) AS w FROM j GROUP BY location HAVING count(*) >= 50),
r AS (SELECT *, rank() OVER (ORDER BY CAST(w AS DOUBLE) / n DESC) AS rate_rank,
             row_number() OVER (ORDER BY CAST(w AS DOUBLE) / n DESC, location ASC NULLS LAST) AS rn FROM g)
SELECT location, n AS total_projects, {pct("w", "n", 2)} AS success_rate_pct, rate_rank
FROM r WHERE rn <= 15 ORDER BY rate_rank, location NULLS LAST
"""

LOCATION_PEER_RANKING_SQL = f"""
WITH {_JOINED},
s AS (SELECT * FROM j WHERE state = 'successful')""" + _peer_sql("s", "location", "id", False)
