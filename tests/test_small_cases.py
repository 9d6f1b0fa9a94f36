"""Small made-up cases at the boundaries of the report definitions."""

import calendar
import datetime as dt
from decimal import Decimal

from pledgelens.plans import categories as cat
from pledgelens.plans import kpis, segments
from pledgelens.plans.prepare import prepare_projects
from pledgelens.sources.schemas import CATEGORIES, PROJECTS


def _epoch(y, m, d):
    return calendar.timegm(dt.datetime(y, m, d).timetuple())


def _projects(spark, rows):
    """rows: (id, state, goal, pledged, backers, category_id, created (y, m, d), days)."""
    out = []
    for i, state, goal, pledged, backers, category, created, days in rows:
        start = _epoch(*created)
        out.append(
            (i, f"p{i}", state, Decimal(goal), Decimal(pledged), "USD", "US", Decimal(1), backers, category, 1,
             start, None, start + days * 86400, start + days * 86400)
        )
    return prepare_projects(spark.createDataFrame(out, PROJECTS))


def _categories(spark):
    return spark.createDataFrame([(1, "Art", None, 1), (2, "Film", None, 2)], CATEGORIES)


def test_support_threshold_keeps_fifty_and_drops_forty_nine(spark):
    rows = [(i, "successful", 100, 200, 1, 1, (2016, 1, 4), 10) for i in range(50)]
    rows += [(100 + i, "failed", 30000, 0, 1, 1, (2016, 1, 4), 50) for i in range(49)]
    got = segments.sweet_spots(_projects(spark, rows)).collect()
    assert [(r["goal_bucket"], r["duration_bucket"], r["total"]) for r in got] == [("< $5K", "≤ 20 days", 50)]


def test_change_of_rounded_rates_is_taken_after_rounding(spark):
    # 1 of 3 in 2016 and 2 of 3 in 2017: 66.67 - 33.33 = 33.34.
    rows = [(1, "successful", 10, 10, 1, 1, (2016, 2, 1), 30), (2, "failed", 10, 0, 1, 1, (2016, 2, 1), 30)]
    rows += [(3, "failed", 10, 0, 1, 1, (2016, 2, 1), 30)]
    rows += [(4, "successful", 10, 10, 1, 1, (2017, 2, 1), 30), (5, "successful", 10, 10, 1, 1, (2017, 2, 1), 30)]
    rows += [(6, "failed", 10, 0, 1, 1, (2017, 2, 1), 30)]
    got = cat.category_yoy_trend(_projects(spark, rows), _categories(spark)).collect()
    assert [(r["yr"], r["success_rate_pct"], r["yoy_change_pts"]) for r in got] == [(2016, 33.33, None), (2017, 66.67, 33.34)]


def test_leaderboards_skip_an_orphan_best_campaign(spark):
    rows = [(1, "successful", 10, 10_000, 10_000, 99, (2016, 1, 4), 30)]
    rows += [(10 + i, "successful", 10, 100 * (i + 1), i + 1, 1 + i % 2, (2016, 1, 4), 30) for i in range(12)]
    p = _projects(spark, rows)
    c = _categories(spark)
    top = cat.top_by_backers(p, c).collect()
    assert len(top) == 10 and top[0]["backer_rank"] == 1 and "p1" not in {r["name"] for r in top}
    top = cat.top_by_amount(p, c).collect()
    assert len(top) == 10 and top[0]["revenue_rank"] == 1 and "p1" not in {r["name"] for r in top}


def test_a_missing_failed_cohort_still_has_its_row(spark):
    rows = [(1, "successful", 10, 20, 3, 1, (2016, 1, 4), 30)]
    got = kpis.outcome_profiles(_projects(spark, rows)).collect()
    assert [r["profile"] for r in got] == ["Successful Project Profile", "Failed Project Profile"]
    assert all(v is None for v in list(got[1])[1:])


def test_quality_profile_trims_all_white_space_and_fails_on_an_empty_table(spark):
    import pytest

    from pledgelens.plans.prepare import prepare_projects
    from pledgelens.plans.quality import data_quality_profile
    from pledgelens.sources.schemas import PROJECTS

    row = {f.name: None for f in PROJECTS.fields}
    p = spark.createDataFrame([tuple((row | {"id": 1, "state": s}).values()) for s in ("failed\t", "failed")], PROJECTS)
    got = {r.check: r.rows for r in data_quality_profile(prepare_projects(p)).collect()}
    assert got["noncanonical_state"] == 1
    with pytest.raises(Exception, match="no rows"):
        data_quality_profile(prepare_projects(p.limit(0))).collect()
