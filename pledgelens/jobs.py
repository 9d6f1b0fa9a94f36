"""Runnable jobs: each takes a SparkSession and a folder holding the tables.

The folder holds ``projects.parquet``, ``categories.parquet`` and
``locations.parquet``.  Report jobs read them, prepare ``projects`` on the
fly (a single fused projection) and return the report as a lazy DataFrame.
Jobs that persist results write under the shared folder named by
``spark.checkpoint.dir``.

From the command line::

    python -m pledgelens.jobs REPORT SOURCE_DIR [OUTPUT_DIR]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from pledgelens.plans import approx, campaigns, histories, kpis, locations, markets, models, persist, progress, quality, ranges, rates, relaunches, segments, spans, studies, trends
from pledgelens.plans import categories as cat
from pledgelens.plans.prepare import prepare_projects
from pledgelens.plans.runner import run_all_reports as _run_all_reports
from pledgelens.session import job_folder
from pledgelens.sources.schemas import PREPARED
from pledgelens.sources.snapshot_table import current_snapshots
from pledgelens.sources.store import files_digest, read_latest
from pledgelens.streaming import overdue
from pledgelens.streaming import queries as streams
from pledgelens.sources.tables import load_campaign_tables as _load_campaign_tables
from pledgelens.sources.tables import read_table, table_path


def projects(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, "projects"), "projects")


def prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare_projects(projects(spark, source_dir))


def categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, "categories"), "categories")


def locations_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, "locations"), "locations")


def scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, "scrapes"), "scrapes")


def load_campaign_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_campaign_tables(spark, source_dir)


# Data quality
def null_audit(spark, source_dir):
    return quality.null_audit(prepared(spark, source_dir))


def overfunding_outliers(spark, source_dir):
    return quality.overfunding_outliers(prepared(spark, source_dir))


def duration_outliers(spark, source_dir):
    return quality.duration_outliers(prepared(spark, source_dir))


def data_quality_profile(spark, source_dir):
    return quality.data_quality_profile(prepared(spark, source_dir))


def duplicate_campaign_ids(spark, source_dir):
    return quality.duplicate_campaign_ids(projects(spark, source_dir))


def orphan_key_report(spark, source_dir):
    return quality.orphan_key_report(
        projects(spark, source_dir), categories(spark, source_dir), locations_table(spark, source_dir)
    )


def conversion_audit(spark, source_dir):
    return quality.conversion_audit(projects(spark, source_dir))


# KPIs and outcomes
def kpi_summary(spark, source_dir):
    return kpis.kpi_summary(prepared(spark, source_dir))


def kpi_summary_brief(spark, source_dir):
    return kpis.kpi_summary_brief(prepared(spark, source_dir))


def outcome_breakdown(spark, source_dir):
    return kpis.outcome_breakdown(prepared(spark, source_dir))


def outcome_profiles(spark, source_dir):
    return kpis.outcome_profiles(prepared(spark, source_dir))


def outcome_profiles_brief(spark, source_dir):
    return kpis.outcome_profiles_brief(prepared(spark, source_dir))


# Time series
def monthly_launch_trend(spark, source_dir):
    return trends.monthly_launch_trend(prepared(spark, source_dir))


def quarter_ranking(spark, source_dir):
    return trends.quarter_ranking(prepared(spark, source_dir))


def weekend_comparison(spark, source_dir):
    return trends.weekend_comparison(prepared(spark, source_dir))


def weekday_success_profile(spark, source_dir):
    return trends.weekday_success_profile(prepared(spark, source_dir))


def cumulative_funds(spark, source_dir):
    return trends.cumulative_funds(prepared(spark, source_dir))


def yearly_summary(spark, source_dir):
    return trends.yearly_summary(prepared(spark, source_dir))


def outcome_mix_by_year(spark, source_dir):
    return trends.outcome_mix_by_year(prepared(spark, source_dir))


# Goal, duration and backer segments
def success_by_goal(spark, source_dir):
    return segments.success_by_goal(prepared(spark, source_dir))


def success_by_goal_brief(spark, source_dir):
    return segments.success_by_goal_brief(prepared(spark, source_dir))


def success_by_duration(spark, source_dir):
    return segments.success_by_duration(prepared(spark, source_dir))


def sweet_spots(spark, source_dir):
    return segments.sweet_spots(prepared(spark, source_dir))


def sweet_spots_brief(spark, source_dir):
    return segments.sweet_spots_brief(prepared(spark, source_dir))


def backer_tiers(spark, source_dir):
    return segments.backer_tiers(prepared(spark, source_dir))


# Categories
def category_performance(spark, source_dir):
    return cat.category_performance(prepared(spark, source_dir), categories(spark, source_dir))


def category_yoy_trend(spark, source_dir):
    return cat.category_yoy_trend(prepared(spark, source_dir), categories(spark, source_dir))


def top_by_backers(spark, source_dir):
    return cat.top_by_backers(prepared(spark, source_dir), categories(spark, source_dir))


def top_by_backers_brief(spark, source_dir):
    return cat.top_by_backers_brief(prepared(spark, source_dir), categories(spark, source_dir))


def top_by_amount(spark, source_dir):
    return cat.top_by_amount(prepared(spark, source_dir), categories(spark, source_dir))


def category_peer_ranking(spark, source_dir):
    return cat.category_peer_ranking(prepared(spark, source_dir), categories(spark, source_dir))


def category_goal_matrix(spark, source_dir):
    return cat.category_goal_matrix(prepared(spark, source_dir), categories(spark, source_dir))


def parent_category_performance(spark, source_dir):
    return cat.parent_category_performance(prepared(spark, source_dir), categories(spark, source_dir))


def category_monthly_funds(spark, source_dir):
    return cat.category_monthly_funds(prepared(spark, source_dir), categories(spark, source_dir))


def top_by_backers_per_category(spark, source_dir):
    return cat.top_by_backers_per_category(prepared(spark, source_dir), categories(spark, source_dir))


def funding_velocity(spark, source_dir):
    return cat.funding_velocity(prepared(spark, source_dir), categories(spark, source_dir))


def category_success_vs_expected(spark, source_dir):
    return cat.category_success_vs_expected(prepared(spark, source_dir), categories(spark, source_dir))


def category_share_of_funds(spark, source_dir):
    return cat.category_share_of_funds(prepared(spark, source_dir), categories(spark, source_dir))


# Each campaign once, by its latest snapshot
def title_word_success(spark, source_dir):
    return campaigns.title_word_success(projects(spark, source_dir))


def open_campaigns_by_day(spark, source_dir):
    return campaigns.open_campaigns_by_day(projects(spark, source_dir), categories(spark, source_dir))


# Locations, countries and currencies
def top_locations(spark, source_dir):
    return locations.top_locations(prepared(spark, source_dir), locations_table(spark, source_dir))


def location_yoy_trend(spark, source_dir):
    return locations.location_yoy_trend(prepared(spark, source_dir), locations_table(spark, source_dir))


def location_success_leaders(spark, source_dir):
    return locations.location_success_leaders(prepared(spark, source_dir), locations_table(spark, source_dir))


def location_peer_ranking(spark, source_dir):
    return locations.location_peer_ranking(prepared(spark, source_dir), locations_table(spark, source_dir))


def country_performance(spark, source_dir):
    return markets.country_performance(prepared(spark, source_dir))


def currency_breakdown(spark, source_dir):
    return markets.currency_breakdown(prepared(spark, source_dir))


def fill_missing_usd_rates(spark, source_dir):
    return rates.fill_missing_usd_rates(projects(spark, source_dir))


def country_currency_mismatch(spark, source_dir):
    return markets.country_currency_mismatch(projects(spark, source_dir))


# Approximate summaries and sampling
def approx_distinct_counts(spark, source_dir):
    return approx.approx_distinct_counts(projects(spark, source_dir))


def approx_pledge_quantiles_by_category(spark, source_dir):
    return approx.approx_pledge_quantiles_by_category(prepared(spark, source_dir), categories(spark, source_dir))


def approx_heavy_locations(spark, source_dir):
    return approx.approx_heavy_locations(projects(spark, source_dir))


def approx_median_days_by_year(spark, source_dir):
    return approx.approx_median_days_by_year(prepared(spark, source_dir))


def sample_projects(spark, source_dir):
    return approx.sample_projects(projects(spark, source_dir))


# Each campaign once
def relaunched_campaigns(spark, source_dir):
    return relaunches.relaunched_campaigns(projects(spark, source_dir))


def title_word_pairs(spark, source_dir):
    return campaigns.title_word_pairs(projects(spark, source_dir))


def time_to_success(spark, source_dir):
    return studies.time_to_success(projects(spark, source_dir), scrapes(spark, source_dir))


def success_rate_shifts(spark, source_dir):
    return studies.success_rate_shifts(projects(spark, source_dir), categories(spark, source_dir))


def category_performance_ranges(spark, source_dir):
    return ranges.category_performance_ranges(projects(spark, source_dir), categories(spark, source_dir))


def funding_progress(spark, source_dir):
    return progress.funding_progress(scrapes(spark, source_dir), projects(spark, source_dir))


def weekend_launch_effect(spark, source_dir):
    return studies.weekend_launch_effect(projects(spark, source_dir))


def direct_competitors(spark, source_dir):
    return studies.direct_competitors(projects(spark, source_dir))


# Learned models (written under spark.checkpoint.dir)
def success_classifier(spark, source_dir):
    """Fit the success classifier, save it with its holdout AUC, score every campaign id."""
    return models.success_classifier(
        spark,
        projects(spark, source_dir),
        categories(spark, source_dir),
        job_folder(spark, "success_classifier", source_dir),
    )


def campaign_clusters(spark, source_dir):
    """K-means segments of campaigns by USD goal, duration and backers."""
    return models.campaign_clusters(projects(spark, source_dir)).drop("state")


def campaign_cluster_profiles(spark, source_dir):
    """Size, average goal, days and backers, and success rate of each k-means segment."""
    return models.cluster_profiles(models.campaign_clusters(projects(spark, source_dir)))


# Persisted tables (written under spark.checkpoint.dir)
def publish_prepared_projects(spark, source_dir):
    """Prepare projects and publish the table every report can read."""
    return persist.write_prepared(
        spark, projects(spark, source_dir), job_folder(spark, "prepared_projects", source_dir)
    )


def write_prepared_partitioned(spark, source_dir):
    return persist.write_prepared_partitioned(
        spark, projects(spark, source_dir), job_folder(spark, "prepared_by_year", source_dir)
    )


def curated_campaigns(spark, source_dir):
    """Publish clean campaigns beside a quarantine of those that fail a check; return the clean ones."""
    root = job_folder(spark, "curated_campaigns", source_dir)
    campaigns.publish_curated(
        spark, projects(spark, source_dir), categories(spark, source_dir), locations_table(spark, source_dir), root
    )
    return campaigns.curated_campaigns(spark, root)


def campaign_history(spark, source_dir):
    """Merge the scrapes into the stored history of states, and return it."""
    root = job_folder(spark, "campaign_history", source_dir)
    histories.merge_scrapes(spark, root, scrapes(spark, source_dir))
    return histories.campaign_history(spark, root)


def running_campaigns_by_span(spark, source_dir):
    """Add the scrapes to the stored monthly summaries, and answer every span from these."""
    root = job_folder(spark, "running_campaigns", source_dir)
    spans.add_running_campaigns(spark, root, scrapes(spark, source_dir))
    return spans.running_campaigns_by_span(spark, root)


def merge_project_snapshots(spark, source_dir):
    """Upsert the snapshots in projects into the campaign table (one row per id)."""
    return persist.upsert_snapshots(
        spark, job_folder(spark, "campaigns", source_dir), projects(spark, source_dir)
    )


def run_all_reports(spark, source_dir):
    """Prepare once, write all 25 reports (resuming finished ones), return rows per report."""
    return _run_all_reports(
        spark,
        projects(spark, source_dir),
        categories(spark, source_dir),
        locations_table(spark, source_dir),
        # New data gives a new folder, so a finished run is reused only for the same files.
        job_folder(spark, "all_reports", source_dir)
        + "/"
        + files_digest(spark, [table_path(source_dir, t) for t in ("projects", "categories", "locations")]),
    )


# Streaming (processes the files present, then stops; rerunning resumes)
def _stream_paths(spark, job, source_dir):
    root = job_folder(spark, job, source_dir)
    return root + "/out", root + "/checkpoint"


def _projects_stream(spark, source_dir):
    # The pattern stands for the table itself, so it matches a single file and a folder of files.
    return streams.read_projects_stream(spark, f"{source_dir}/projects*.parquet")


def prepare_projects_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "prepared_stream", source_dir)
    streams.prepare_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return spark.read.schema(PREPARED).parquet(out)


def monthly_outcomes_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "monthly_outcomes_stream", source_dir)
    streams.monthly_outcomes_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return read_latest(spark, out)


def outcome_totals_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "outcome_totals_stream", source_dir)
    streams.outcome_totals_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return read_latest(spark, out)


def latest_snapshot_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "latest_snapshot_stream", source_dir)
    streams.latest_snapshot_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return current_snapshots(spark, out)


def dashboard_cube_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "dashboard_cube_stream", source_dir)
    streams.dashboard_cube_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return streams.dashboard_cube(spark, out, categories(spark, source_dir))


def overdue_campaigns_stream(spark, source_dir):
    out, ckpt = _stream_paths(spark, "overdue_campaigns_stream", source_dir)
    stream = overdue.read_scrapes_stream(spark, f"{source_dir}/scrapes*.parquet")
    overdue.overdue_campaigns_stream(stream, projects(spark, source_dir), out, ckpt).awaitTermination()
    return overdue.overdue_campaigns(spark, out)


def weekly_funds_with_watermark(spark, source_dir):
    out, ckpt = _stream_paths(spark, "weekly_funds_stream", source_dir)
    streams.weekly_funds_stream(_projects_stream(spark, source_dir), out, ckpt).awaitTermination()
    return read_latest(spark, out)


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    from pledgelens.session import local_session

    job = globals().get(argv[0])
    if job is None or not callable(job):
        print(f"unknown job {argv[0]!r}")
        return 2
    spark = local_session()
    df = job(spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
