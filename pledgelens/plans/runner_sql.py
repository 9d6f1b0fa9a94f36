"""DuckDB statement restating the output of ``run_all_reports``: rows per report."""

from pledgelens.plans import categories_sql, kpis_sql, locations_sql, quality_sql, segments_sql, trends_sql
from pledgelens.plans.runner import REPORTS

_MODULES = (quality_sql, kpis_sql, trends_sql, segments_sql, categories_sql, locations_sql)


def report_sql(name: str) -> str:
    """The DuckDB statement of report ``name`` (constant ``<NAME>_SQL`` beside its code)."""
    for module in _MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise KeyError(name)


RUN_ALL_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({report_sql(name)})"
    for name in REPORTS
)
