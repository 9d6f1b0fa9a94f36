"""DuckDB statements restating the reports that count each campaign once, and the filled rates."""

from pledgelens.functions.buckets import GOAL6
from pledgelens.plans.prepare_sql import MERGE_PROJECT_SNAPSHOTS_SQL
from pledgelens.plans.sqlparts import MAX_EPOCH, ladder, ts
from pledgelens.sources.schemas import PROJECT_COLUMNS

_CURRENT = f"""cur AS ({MERGE_PROJECT_SNAPSHOTS_SQL}),
pc AS (SELECT c.id AS category_id, c.name AS category, CASE WHEN c.parent_id IS NULL THEN c.name ELSE pp.name END AS parent_category
       FROM categories c LEFT JOIN categories pp ON c.parent_id = pp.id)"""


def _date(column: str) -> str:
    return f"CAST({ts(column)} AS DATE)"


TITLE_WORD_SUCCESS_SQL = rf"""
WITH {_CURRENT},
w AS (SELECT DISTINCT id, state, unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS word FROM cur),
g AS (SELECT word, count(*) AS campaigns, count(*) FILTER (state = 'successful') AS successful FROM w GROUP BY word)
SELECT word, campaigns, successful, 100.0 * successful / campaigns AS success_rate_pct,
       (100.0 * successful / campaigns) / nullif((SELECT 100.0 * count(*) FILTER (state = 'successful') / count(*) FROM cur), 0) AS lift
FROM g WHERE campaigns >= 50
"""

OPEN_CAMPAIGNS_BY_DAY_SQL = f"""
WITH {_CURRENT},
s AS (SELECT parent_category, {_date("launched_at")} AS a, {_date("deadline")} AS b FROM cur LEFT JOIN pc USING (category_id)),
d AS (SELECT *, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS t FROM s WHERE b >= a)
SELECT CAST(t AS DATE) AS day, parent_category, count(*) AS open_campaigns,
       count(*) FILTER (t = a) AS launching, count(*) FILTER (t = b) AS ending
FROM d GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = f"""
WITH {_CURRENT}
SELECT strftime({ts("created_at")}, '%Y-%m') AS yr_month, parent_category,
       {ladder("goal * static_usd_rate", "<", GOAL6.edges, GOAL6.labels)} AS goal_bucket, state,
       count(*) AS campaigns, CAST(sum(backers_count) AS BIGINT) AS backers,
       CAST(sum(goal * static_usd_rate) AS DECIMAL(38,10)) AS goal_usd,
       CAST(sum(pledged * static_usd_rate) AS DECIMAL(38,10)) AS pledged_usd
FROM cur LEFT JOIN pc USING (category_id)
GROUP BY 1, 2, 3, 4
"""

# RE2 has no class for white space beyond ASCII: the separators (Z), the ASCII controls and U+0085.
WHITE_SPACE = r"[\pZ\t-\r\x{85}]"

CURATED_CAMPAIGNS_SQL = f"""
WITH {_CURRENT},
c AS (SELECT id, nullif(regexp_replace(regexp_replace(name, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '{WHITE_SPACE}+', ' ', 'g'), '') AS name,
             nullif(lower(regexp_replace(state, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')), '') AS state, country, category, parent_category,
             (SELECT displayable_name FROM locations l WHERE l.id = location_id) AS location,
             goal * static_usd_rate AS goal_usd, pledged * static_usd_rate AS pledged_usd, backers_count,
             {_date("created_at")} AS created_on, {_date("deadline")} AS deadline_on,
             date_diff('day', {_date("created_at")}, {_date("deadline")}) AS campaign_days, pledged > 10 * goal AS overfunded
      FROM cur LEFT JOIN pc USING (category_id) WHERE goal IS NOT NULL AND pledged IS NOT NULL)
SELECT * FROM c
WHERE name IS NOT NULL AND state IS NOT NULL AND backers_count IS NOT NULL AND campaign_days BETWEEN 1 AND 365
"""

FILL_MISSING_USD_RATES_SQL = f"""
WITH r AS (SELECT currency, created_at AS t, max(static_usd_rate) AS rate FROM projects
           WHERE static_usd_rate IS NOT NULL AND currency IS NOT NULL AND created_at BETWEEN 0 AND {MAX_EPOCH} GROUP BY ALL),
p AS (SELECT *, CASE WHEN created_at BETWEEN 0 AND {MAX_EPOCH} THEN created_at END AS t FROM projects),
a AS (SELECT p.*, r.rate AS earlier FROM p ASOF LEFT JOIN r ON p.currency = r.currency AND p.t >= r.t),
b AS (SELECT a.*, r.rate AS later FROM a ASOF LEFT JOIN r ON a.currency = r.currency AND a.t < r.t)
SELECT {", ".join("coalesce(static_usd_rate, earlier, later) AS static_usd_rate" if c == "static_usd_rate" else c for c in PROJECT_COLUMNS)},
       CASE WHEN static_usd_rate IS NOT NULL THEN 'given' WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' END AS rate_source
FROM b
"""

RELAUNCHED_CAMPAIGNS_SQL = rf"""
WITH {_CURRENT},
t AS (SELECT id, country, state, CASE WHEN launched_at BETWEEN 0 AND {MAX_EPOCH} THEN launched_at END AS launched,
             CASE WHEN deadline BETWEEN 0 AND {MAX_EPOCH} THEN deadline END AS ended,
             list_distinct(regexp_extract_all(lower(nfc_normalize(name)), '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS words FROM cur),
w AS (SELECT *, len(words) AS n, unnest(words) AS word FROM t),
s AS (SELECT f.id, o.id AS relaunch_id, count(*) AS shared, any_value(f.n + o.n) AS total, any_value(o.launched) AS launched,
             any_value(f.ended) AS ended, first(o.state) AS relaunch_state
      FROM w f JOIN w o ON f.word = o.word AND f.country = o.country AND f.id <> o.id AND o.launched > f.ended
      WHERE f.state = 'failed' GROUP BY f.id, o.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY launched, relaunch_id) AS k FROM s WHERE 5 * shared >= 3 * (total - shared))
SELECT id, relaunch_id, shared / (total - shared) AS similarity,
       date_diff('day', CAST({ts("ended")} AS DATE), CAST({ts("launched")} AS DATE)) AS days_between, relaunch_state
FROM r WHERE k = 1
"""

TITLE_WORD_PAIRS_SQL = rf"""
WITH {_CURRENT},
w AS (SELECT DISTINCT id, coalesce(state = 'successful', false) AS won, unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS word FROM cur),
g AS (SELECT word, count(*) AS n, count(*) FILTER (won) AS s FROM w GROUP BY word HAVING count(*) >= 50),
f AS (SELECT w.* FROM w JOIN g USING (word)),
p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS n, count(*) FILTER (a.won) AS s FROM f a JOIN f b ON a.id = b.id AND a.word < b.word GROUP BY 1, 2 HAVING count(*) >= 50),
q AS (SELECT p.*, a.n - p.n AS na, a.s - p.s AS sa, b.n - p.n AS nb, b.s - p.s AS sb FROM p JOIN g a ON a.word = word_a JOIN g b ON b.word = word_b),
t AS (SELECT *, (s + sa + sb) / (n + na + nb) AS t FROM q)
SELECT word_a, word_b, n AS campaigns, 100 * s / n AS success_rate_pct, 100 * sa / nullif(na, 0) AS only_a_rate_pct, 100 * sb / nullif(nb, 0) AS only_b_rate_pct,
       (s / n - (sa + sb) / nullif(na + nb, 0)) / nullif(sqrt(t * (1 - t) * (1 / n + 1 / nullif(na + nb, 0))), 0) AS z_score
FROM t
"""
