"""Every report against its independent DuckDB statement, on clean and on dirty tables."""

import pytest

from pledgelens import jobs
from pledgelens.plans import (
    campaigns_sql,
    categories_sql,
    kpis_sql,
    locations_sql,
    markets_sql,
    quality_sql,
    segments_sql,
    studies_sql,
    trends_sql,
)

from .compare import assert_same_rows
from .conftest import data_dir

CASES = {
    "load_campaign_tables": quality_sql.ROW_COUNTS_SQL,
    "fill_missing_usd_rates": campaigns_sql.FILL_MISSING_USD_RATES_SQL,
    "category_success_vs_expected": categories_sql.CATEGORY_SUCCESS_VS_EXPECTED_SQL,
    "title_word_success": campaigns_sql.TITLE_WORD_SUCCESS_SQL,
    "open_campaigns_by_day": campaigns_sql.OPEN_CAMPAIGNS_BY_DAY_SQL,
    "curated_campaigns": campaigns_sql.CURATED_CAMPAIGNS_SQL,
    "dashboard_cube_stream": campaigns_sql.DASHBOARD_CUBE_SQL,
    "relaunched_campaigns": campaigns_sql.RELAUNCHED_CAMPAIGNS_SQL,
    "title_word_pairs": campaigns_sql.TITLE_WORD_PAIRS_SQL,
    "campaign_history": studies_sql.CAMPAIGN_HISTORY_SQL,
    "time_to_success": studies_sql.TIME_TO_SUCCESS_SQL,
    "weekend_launch_effect": studies_sql.WEEKEND_LAUNCH_EFFECT_SQL,
    "direct_competitors": studies_sql.DIRECT_COMPETITORS_SQL,
    "funding_progress": studies_sql.FUNDING_PROGRESS_SQL,
    "overdue_campaigns_stream": studies_sql.OVERDUE_CAMPAIGNS_SQL,
    "null_audit": quality_sql.NULL_AUDIT_SQL,
    "overfunding_outliers": quality_sql.OVERFUNDING_OUTLIERS_SQL,
    "duration_outliers": quality_sql.DURATION_OUTLIERS_SQL,
    "data_quality_profile": quality_sql.DATA_QUALITY_PROFILE_SQL,
    "duplicate_campaign_ids": quality_sql.DUPLICATE_CAMPAIGN_IDS_SQL,
    "orphan_key_report": quality_sql.ORPHAN_KEY_REPORT_SQL,
    "conversion_audit": quality_sql.CONVERSION_AUDIT_SQL,
    "kpi_summary": kpis_sql.KPI_SUMMARY_SQL,
    "kpi_summary_brief": kpis_sql.KPI_SUMMARY_BRIEF_SQL,
    "outcome_breakdown": kpis_sql.OUTCOME_BREAKDOWN_SQL,
    "outcome_profiles": kpis_sql.OUTCOME_PROFILES_SQL,
    "outcome_profiles_brief": kpis_sql.OUTCOME_PROFILES_BRIEF_SQL,
    "monthly_launch_trend": trends_sql.MONTHLY_LAUNCH_TREND_SQL,
    "quarter_ranking": trends_sql.QUARTER_RANKING_SQL,
    "weekend_comparison": trends_sql.WEEKEND_COMPARISON_SQL,
    "weekday_success_profile": trends_sql.WEEKDAY_SUCCESS_PROFILE_SQL,
    "cumulative_funds": trends_sql.CUMULATIVE_FUNDS_SQL,
    "yearly_summary": trends_sql.YEARLY_SUMMARY_SQL,
    "outcome_mix_by_year": trends_sql.OUTCOME_MIX_BY_YEAR_SQL,
    "success_by_goal": segments_sql.SUCCESS_BY_GOAL_SQL,
    "success_by_goal_brief": segments_sql.SUCCESS_BY_GOAL_BRIEF_SQL,
    "success_by_duration": segments_sql.SUCCESS_BY_DURATION_SQL,
    "sweet_spots": segments_sql.SWEET_SPOTS_SQL,
    "sweet_spots_brief": segments_sql.SWEET_SPOTS_BRIEF_SQL,
    "backer_tiers": segments_sql.BACKER_TIERS_SQL,
    "category_performance": categories_sql.CATEGORY_PERFORMANCE_SQL,
    "category_yoy_trend": categories_sql.CATEGORY_YOY_TREND_SQL,
    "top_by_backers": categories_sql.TOP_BY_BACKERS_SQL,
    "top_by_backers_brief": categories_sql.TOP_BY_BACKERS_BRIEF_SQL,
    "top_by_amount": categories_sql.TOP_BY_AMOUNT_SQL,
    "category_peer_ranking": categories_sql.CATEGORY_PEER_RANKING_SQL,
    "category_goal_matrix": categories_sql.CATEGORY_GOAL_MATRIX_SQL,
    "parent_category_performance": categories_sql.PARENT_CATEGORY_PERFORMANCE_SQL,
    "category_monthly_funds": categories_sql.CATEGORY_MONTHLY_FUNDS_SQL,
    "top_by_backers_per_category": categories_sql.TOP_BY_BACKERS_PER_CATEGORY_SQL,
    "category_share_of_funds": categories_sql.CATEGORY_SHARE_OF_FUNDS_SQL,
    "funding_velocity": categories_sql.FUNDING_VELOCITY_SQL,
    "top_locations": locations_sql.TOP_LOCATIONS_SQL,
    "location_yoy_trend": locations_sql.LOCATION_YOY_TREND_SQL,
    "location_success_leaders": locations_sql.LOCATION_SUCCESS_LEADERS_SQL,
    "location_peer_ranking": locations_sql.LOCATION_PEER_RANKING_SQL,
    "country_performance": markets_sql.COUNTRY_PERFORMANCE_SQL,
    "currency_breakdown": markets_sql.CURRENCY_BREAKDOWN_SQL,
    "country_currency_mismatch": markets_sql.COUNTRY_CURRENCY_MISMATCH_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, CASES[name])
