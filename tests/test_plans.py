"""Physical plans: no Python row evaluation, no Cartesian products, top-k before ranking, pushed filters."""

import pytest

from pledgelens import jobs
from pledgelens.plans.runner import REPORTS

from .conftest import data_dir

EXTRA = [
    "category_goal_matrix",
    "parent_category_performance",
    "category_monthly_funds",
    "top_by_backers_per_category",
    "category_share_of_funds",
    "location_yoy_trend",
    "location_success_leaders",
    "location_peer_ranking",
    "country_performance",
    "currency_breakdown",
    "yearly_summary",
    "outcome_mix_by_year",
    "weekday_success_profile",
    "data_quality_profile",
    "duplicate_campaign_ids",
    "orphan_key_report",
    "conversion_audit",
    "approx_distinct_counts",
    "approx_pledge_quantiles_by_category",
    "approx_median_days_by_year",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(list(REPORTS) + EXTRA))
def test_report_plan_stays_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top_by_backers", "top_by_amount", "top_locations", "overfunding_outliers"])
def test_leaderboards_take_top_k_before_ranking(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan, plan


def test_state_filter_reaches_the_parquet_scan(spark):
    df = jobs.top_by_amount(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,successful)" in plan, plan


def test_scans_read_only_the_columns_they_need(spark):
    plan = _plan(jobs.sweet_spots(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan
    for line in scan:
        assert "name:" not in line.split("ReadSchema:")[1]
        assert "location_id" not in line.split("ReadSchema:")[1]
