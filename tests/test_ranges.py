import numpy as np

from pledgelens import jobs
from pledgelens.operators.snapshots import latest_per_id
from pledgelens.plans.measures import pledged_usd
from pledgelens.plans.ranges import category_performance_ranges, times_drawn

from .conftest import data_dir


def test_campaigns_are_drawn_once_on_average():
    drawn = times_drawn(np.arange(20_000) * 7919, 50).astype(float)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.02
    # Neither campaigns nor redraws depend on each other.
    assert abs(np.corrcoef(drawn[:, :8].T) - np.eye(8)).max() < 0.05


def test_ranges_agree_with_plain_redraws(spark):
    projects, categories = jobs.projects(spark, data_dir("sf0.01")), jobs.categories(spark, data_dir("sf0.01"))
    rows = category_performance_ranges(projects, categories).collect()
    assert len(rows) > 20
    again = category_performance_ranges(projects.repartition(7), categories).collect()
    assert {r.category: round(r.rate_low, 9) for r in rows} == {r.category: round(r.rate_low, 9) for r in again}

    campaigns = latest_per_id(projects).join(categories.selectExpr("id AS category_id", "name AS category"), "category_id").select("category", "state", pledged_usd().cast("double").alias("raised")).toPandas()
    rng = np.random.default_rng(1)
    for r in rows[:12]:
        own = campaigns[campaigns.category == r.category]
        won, raised = (own.state == "successful").to_numpy(float), own.raised.to_numpy()
        assert r.campaigns == len(own) and np.isclose(r.success_rate_pct, 100 * won.mean()) and np.isclose(r.avg_raised_usd, np.nanmean(raised))
        drawn = rng.integers(0, len(own), (4000, len(own)))
        for low, high, values, slack in ((r.rate_low, r.rate_high, 100 * won[drawn].mean(1), 0.5), (r.raised_low, r.raised_high, np.nanmean(raised[drawn], axis=1), 0)):
            a, b = np.quantile(values, [0.025, 0.975])
            assert max(abs(low - a), abs(high - b)) <= 0.25 * (b - a) + slack
