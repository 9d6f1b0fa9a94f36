"""DuckDB statements restating preparation, snapshot merging and the streaming rollups."""

from pledgelens.plans.sqlparts import PREPARED, money, ts
from pledgelens.sources.schemas import PROJECT_COLUMNS

PREPARE_PROJECTS_SQL = f"""
SELECT *,
       {ts('created_at')} AS created_date,
       {ts('deadline')} AS deadline_date,
       {ts('state_changed_at')} AS state_changed_date,
       {ts('launched_at')} AS launched_date
FROM projects
"""

WRITE_PREPARED_PARTITIONED_SQL = f"""
SELECT *, CAST(year(created_date) AS BIGINT) AS created_year
FROM ({PREPARE_PROJECTS_SQL})
"""

# The winning snapshot of each id: greatest state_changed_at, then backers,
# then pledged, then every column in table order; NULL lowest throughout.
_WINNER_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["state_changed_at", "backers_count", "pledged", *PROJECT_COLUMNS]
)

MERGE_PROJECT_SNAPSHOTS_SQL = f"""
SELECT {", ".join(PROJECT_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_WINNER_ORDER}) AS rn
  FROM projects
)
WHERE rn = 1
"""

MONTHLY_OUTCOMES_STREAM_SQL = f"""
WITH {PREPARED}
SELECT strftime(created_date, '%Y-%m') AS yr_month,
       count(*) AS total_launched,
       CAST(sum(win) AS BIGINT) AS successful,
       {money("sum(pledged_u)")} AS total_pledged_usd
FROM p
GROUP BY 1
"""

OUTCOME_TOTALS_STREAM_SQL = f"""
WITH {PREPARED}
SELECT state, count(*) AS total_projects, {money("sum(pledged_u)")} AS total_pledged_usd
FROM p
GROUP BY state
"""
