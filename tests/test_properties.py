"""Properties that tie the reports together, and independence from input partitioning."""

from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.plans import kpis, segments, trends
from pledgelens.plans import categories as cat

from .conftest import data_dir


def test_counts_add_up_to_the_row_count(spark):
    source = data_dir("odd")
    p = jobs.prepared(spark, source)
    n = p.count()
    assert sum(r["total_projects"] for r in kpis.outcome_breakdown(p).collect()) == n
    monthly = trends.monthly_launch_trend(p).collect()
    assert sum(r["total_launched"] for r in monthly) == n
    assert monthly[-1]["cumulative_launches"] == n
    assert sum(r["total"] for r in trends.quarter_ranking(p).collect()) == n
    assert sum(r["total_projects"] for r in trends.weekend_comparison(p).collect()) == n
    assert sum(r["total_projects"] for r in segments.success_by_goal(p).collect()) == n


def test_running_funds_end_at_the_successful_total(spark):
    p = jobs.prepared(spark, data_dir("odd"))
    last = trends.cumulative_funds(p).collect()[-1]["cumulative_raised_usd"]
    successful = [r for r in kpis.outcome_breakdown(p).collect() if r["state"] == "successful"][0]
    assert last == successful["total_pledged_usd"]


def test_preparing_twice_equals_preparing_once(spark):
    from pledgelens.plans.prepare import prepare_projects

    p = jobs.projects(spark, data_dir("odd"))
    once = prepare_projects(p)
    assert sorted(map(repr, prepare_projects(once).collect())) == sorted(map(repr, once.collect()))


def test_repartitioning_the_input_changes_no_result(spark):
    source = data_dir("odd")
    p = jobs.prepared(spark, source)
    c = jobs.categories(spark, source)
    shuffled = p.repartition(13, F.rand(seed=5))
    for report in (kpis.kpi_summary, trends.monthly_launch_trend, segments.sweet_spots):
        assert report(shuffled).collect() == report(p).collect(), report.__name__
    for report in (cat.category_peer_ranking, cat.top_by_amount, cat.category_yoy_trend):
        assert sorted(map(repr, report(shuffled, c).collect())) == sorted(map(repr, report(p, c).collect())), (
            report.__name__
        )
