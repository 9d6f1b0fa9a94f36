"""Fragments for the DuckDB statements that restate each report independently.

Each report module keeps, beside its Spark code, a DuckDB statement over the
views ``projects``, ``categories`` and ``locations`` that states what the
report returns.  The tests run both and compare.  The statements use exact
integer arithmetic: USD amounts become integer units of 10^-10 and every
rounded value is ``half_up(num, den, places)`` on ``HUGEINT``.
"""

from __future__ import annotations

MAX_EPOCH = 32536771199
USD_UNIT = 10**10


def ts(col: str) -> str:
    return f"(CASE WHEN {col} BETWEEN 0 AND {MAX_EPOCH} THEN make_timestamp({col} * 1000000) END)"


def half_up(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero, as a DOUBLE; NULL when ``den`` is 0."""
    s = 10**places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {s} END)"
    )


def money(units: str) -> str:
    """A sum of USD units rounded to cents."""
    return half_up(units, str(USD_UNIT), 2)


def money_mean(units_sum: str, count: str, places: int = 2) -> str:
    return half_up(units_sum, f"({count}) * {USD_UNIT}", places)


def pct(part: str, whole: str, places: int) -> str:
    return half_up(f"100 * ({part})", whole, places)


# Prepared projects with the shared measures: USD amounts in 10^-10 units,
# calendar days, and the success flag.
PREPARED = f"""p0 AS (
  SELECT *,
         {ts('created_at')} AS created_date,
         {ts('deadline')} AS deadline_date,
         {ts('state_changed_at')} AS state_changed_date,
         {ts('launched_at')} AS launched_date,
         CAST(goal * 100 AS HUGEINT) * CAST(static_usd_rate * 100000000 AS HUGEINT) AS goal_u,
         CAST(pledged * 100 AS HUGEINT) * CAST(static_usd_rate * 100000000 AS HUGEINT) AS pledged_u,
         CASE WHEN state = 'successful' THEN 1 ELSE 0 END AS win
  FROM projects
), p AS (
  SELECT *, date_diff('day', CAST(created_date AS DATE), CAST(deadline_date AS DATE)) AS days
  FROM p0
)"""

# 100 × pledged / goal per row at 7 decimal places, in integer units of 10^-7.
FUNDED_UNITS = (
    "(CASE WHEN goal <> 0 THEN CAST(CASE WHEN (pledged < 0) <> (goal < 0) THEN -1 ELSE 1 END * "
    "((2 * abs(CAST(pledged * 100 AS HUGEINT)) * 1000000000 + abs(CAST(goal * 100 AS HUGEINT))) "
    "// (2 * abs(CAST(goal * 100 AS HUGEINT)))) AS HUGEINT) END)"
)


def ladder(value: str, test: str, edges, labels) -> str:
    parts = " ".join(f"WHEN {value} {test} {e} THEN '{lab}'" for e, lab in zip(edges, labels))
    return f"(CASE {parts} ELSE '{labels[-1]}' END)"
