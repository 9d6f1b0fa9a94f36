"""Run every report over one prepared table, resuming after a stop.

Layout under ``out_root``::

    prepared/<version>/        the prepared projects table, made once
    reports/<name>/<version>/  one folder per report

Each write is published atomically (see ``sources.store``).  On restart the
prepared table and every report that already has a committed version are
reused, so a run stopped at any point and started again produces the same
reports without redoing finished ones, and no reader sees a half-written one.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelens.plans import categories as cat
from pledgelens.plans import kpis, locations, quality, segments, trends
from pledgelens.plans.prepare import prepare_projects
from pledgelens.sources.store import latest_path, publish

# name -> (report, needs): "c" adds categories, "l" adds locations.
REPORTS = {
    "null_audit": (quality.null_audit, ""),
    "overfunding_outliers": (quality.overfunding_outliers, ""),
    "duration_outliers": (quality.duration_outliers, ""),
    "kpi_summary": (kpis.kpi_summary, ""),
    "outcome_breakdown": (kpis.outcome_breakdown, ""),
    "outcome_profiles": (kpis.outcome_profiles, ""),
    "monthly_launch_trend": (trends.monthly_launch_trend, ""),
    "quarter_ranking": (trends.quarter_ranking, ""),
    "weekend_comparison": (trends.weekend_comparison, ""),
    "category_performance": (cat.category_performance, "c"),
    "category_yoy_trend": (cat.category_yoy_trend, "c"),
    "success_by_goal": (segments.success_by_goal, ""),
    "success_by_duration": (segments.success_by_duration, ""),
    "sweet_spots": (segments.sweet_spots, ""),
    "top_by_backers": (cat.top_by_backers, "c"),
    "top_by_amount": (cat.top_by_amount, "c"),
    "category_peer_ranking": (cat.category_peer_ranking, "c"),
    "cumulative_funds": (trends.cumulative_funds, ""),
    "backer_tiers": (segments.backer_tiers, ""),
    "top_locations": (locations.top_locations, "l"),
    "kpi_summary_brief": (kpis.kpi_summary_brief, ""),
    "outcome_profiles_brief": (kpis.outcome_profiles_brief, ""),
    "success_by_goal_brief": (segments.success_by_goal_brief, ""),
    "sweet_spots_brief": (segments.sweet_spots_brief, ""),
    "top_by_backers_brief": (cat.top_by_backers_brief, "c"),
}

# Reports with a row for each campaign take longest; begun first, they do not run on alone at the end.
LONG = ("category_peer_ranking",)


def _prepared(spark: SparkSession, projects: DataFrame, out_root: str) -> DataFrame:
    root = os.path.join(out_root, "prepared")
    path = latest_path(spark, root)
    if path is None:
        path = publish(prepare_projects(projects), root)
    return spark.read.parquet(path)


def run_all_reports(
    spark: SparkSession,
    projects: DataFrame,
    categories: DataFrame,
    locations_: DataFrame,
    out_root: str,
    reports: dict = REPORTS,
    parallelism: int = 4,
) -> DataFrame:
    """Write every report under ``out_root`` and return ``(report, rows)`` per report.

    Reports are submitted from ``parallelism`` threads: most are small
    aggregates whose jobs leave the cluster idle between stages, so running
    several at once shortens the run.  Each report still commits on its own.
    """
    p = _prepared(spark, projects, out_root)

    def write(name: str) -> str:
        report, needs = reports[name]
        root = os.path.join(out_root, "reports", name)
        path = latest_path(spark, root)
        if path is None:
            args = [p] + ([categories] if "c" in needs else []) + ([locations_] if "l" in needs else [])
            path = publish(report(*args), root)
        return path

    names = list(reports)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        begun = {name: pool.submit(write, name) for name in sorted(names, key=lambda name: name not in LONG)}
        paths = [begun[name].result() for name in names]
    counts = [
        spark.read.parquet(path).select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name, path in zip(names, paths)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
