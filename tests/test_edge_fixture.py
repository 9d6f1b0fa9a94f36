"""A ten-row fixture with hand-computed expectations for the reports.

The rows are made up for the test; each one exercises an edge: day counting
across midnight, a zero goal, half a cent, NULL goal, state, rate, keys and
dates, orphan keys, labels shared by two ids, gaps between periods, and ties.
"""

import calendar
import datetime as dt
from decimal import Decimal

import pytest

from pledgelens.plans import categories as cat
from pledgelens.plans import kpis, quality, segments, trends
from pledgelens.plans.prepare import prepare_projects
from pledgelens.sources.schemas import CATEGORIES, LOCATIONS, PROJECTS


def _epoch(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return calendar.timegm(dt.datetime.strptime(text, fmt).timetuple())


# id, name, state, goal, pledged, rate, backers, category, location, created, deadline, state changed
ROWS = [
    (1, "a", "successful", "1000", "10000", "1", 100, 1, 1, "2016-01-02 23:59:59", "2016-01-03 00:00:01", "2016-01-03 00:00:01"),
    (2, "b", "successful", "400", "8000", "1.25", 100, 3, 3, "2016-01-03", "2016-01-10", "2016-01-10"),
    (3, "c", "successful", "0", "50", "1", 99, 1, 2, "2016-01-04", "2016-01-24", "2016-01-24"),
    (4, "d", "failed", "200000", "2.01", "0.5", 1, 2, 2, "2016-03-01", "2016-04-30", "2016-04-30"),
    (5, None, "failed", None, "10", "1", 2, 2, 1, "2016-03-02", "2016-05-02", "2016-05-02"),
    (6, "f", "canceled", "5000", None, "1", 0, 99, 99, "2016-04-01", "2016-04-01", "2016-04-01"),
    (7, "g", "successful", "20000", "30000", "1", None, 2, 2, "2018-01-01", "2018-02-10", "2018-02-10"),
    (8, "h", None, "500", "0", None, 0, None, None, "2018-01-02", "2019-01-03", None),
    (9, "i", "live", "10000", "100", "1", 3, 1, 1, None, "2018-06-01", None),
    (10, "j", "successful", "50000", "60000", "1", 10000, 1, 1, "2018-04-02", "2019-04-02", None),
]


def _dec(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def tables(spark):
    p = spark.createDataFrame(
        [
            (i, n, s, _dec(g), _dec(pl), "USD", "US", _dec(r), b, c, l, _epoch(cr), None, _epoch(dl), _epoch(sc))
            for i, n, s, g, pl, r, b, c, l, cr, dl, sc in ROWS
        ],
        PROJECTS,
    )
    c = spark.createDataFrame(
        [(1, "Games", None, 1), (2, "Music", None, 2), (3, "Games", None, 3), (4, "Unused", None, 4)], CATEGORIES
    )
    l = spark.createDataFrame(
        [(1, "Avon", "Avon", "GB", None, "Town"), (2, "Brill", "Brill", "GB", None, "Town"), (3, "Avon", "Avon", "GB", None, "Town")],
        LOCATIONS,
    )
    return prepare_projects(p).cache(), c, l


def _cols(df, *names):
    return [tuple(r[n] for n in names) for r in df.collect()]


def test_null_audit(tables):
    p, _, _ = tables
    assert [tuple(r) for r in quality.null_audit(p).collect()] == [(10, 1, 1, 1, 1, 1, 10.0)]


def test_overfunding_and_duration_outliers(tables):
    p, _, _ = tables
    assert _cols(quality.overfunding_outliers(p), "id", "funding_ratio") == [(2, 20.0), (3, None)]
    assert sorted(_cols(quality.duration_outliers(p), "id", "campaign_days")) == [(6, 0), (8, 366)]


def test_kpi_summary(tables):
    p, _, _ = tables
    assert [tuple(r) for r in kpis.kpi_summary(p).collect()] == [
        (10, 4, 4, 186500.0, 110161.01, 59.07, 10305, 1145.0, 102.2)
    ]


def test_outcome_breakdown_and_profiles(tables):
    p, _, _ = tables
    got = _cols(kpis.outcome_breakdown(p), "state", "total_projects", "pct_of_total", "total_pledged_usd")
    assert got[:2] == [("successful", 5, 50.0, 110050.0), ("failed", 2, 20.0, 11.01)]
    assert sorted(got[2:], key=repr) == sorted(
        [("canceled", 1, 10.0, None), ("live", 1, 10.0, 100.0), (None, 1, 10.0, None)], key=repr
    )
    prof = [tuple(r) for r in kpis.outcome_profiles(p).collect()]
    assert prof == [
        ("Successful Project Profile", 14300.0, 22010.0, 2575.0, 87.0, 817.5),
        ("Failed Project Profile", 100000.0, 5.5, 2.0, 61.0, 0.0),
    ]


def test_monthly_trend_and_quarters(tables):
    p, _, _ = tables
    got = _cols(
        trends.monthly_launch_trend(p), "yr_month", "total_launched", "prev_month", "mom_growth_pct", "cumulative_launches"
    )
    assert got == [
        (None, 1, None, None, 1),
        ("2016-01", 3, 1, 200.0, 4),
        ("2016-03", 2, 3, -33.3, 6),
        ("2016-04", 1, 2, -50.0, 7),
        ("2018-01", 2, 1, 100.0, 9),
        ("2018-04", 1, 2, -50.0, 10),
    ]
    q = _cols(trends.quarter_ranking(p), "yr", "qtr", "success_rate_pct", "rank_in_year")
    assert q == [(None, None, 0.0, 1), (2016, "Q1", 60.0, 1), (2016, "Q2", 0.0, 2), (2018, "Q2", 100.0, 1), (2018, "Q1", 50.0, 2)]


def test_weekend_comparison(tables):
    p, _, _ = tables
    got = sorted(_cols(trends.weekend_comparison(p), "launch_type", "total_projects", "success_rate_pct"))
    assert got == [("Weekday", 8, 37.5), ("Weekend", 2, 100.0)]


def test_category_reports(tables):
    p, c, _ = tables
    assert _cols(cat.category_performance(p, c), "category", "total_projects", "success_rate_pct", "success_rank") == [
        ("Games", 5, 80.0, 1),
        ("Music", 3, 33.33, 2),
    ]
    assert [tuple(r) for r in cat.category_yoy_trend(p, c).collect()] == [
        ("Games", None, 0.0, None, None),
        ("Games", 2016, 100.0, 0.0, 100.0),
        ("Games", 2018, 100.0, 100.0, 0.0),
        ("Music", 2016, 0.0, None, None),
        ("Music", 2018, 100.0, 0.0, 100.0),
    ]


def test_goal_duration_and_sweet_spots(tables):
    p, _, _ = tables
    assert [r["total_projects"] for r in segments.success_by_goal(p).collect()] == [2, 1, 1, 2, 1, 3]
    assert _cols(segments.success_by_duration(p), "duration_bucket", "total_projects") == [
        ("1–7 days", 2),
        ("15–30 days", 1),
        ("31–60 days", 2),
        ("60+ days", 1),
    ]
    assert segments.sweet_spots(p).count() == 0
    assert [tuple(r) for r in segments.sweet_spots(p, min_count=2).collect()] == [
        ("< $5K", "≤ 20 days", 3, 100.0),
        ("> $20K", "> 40 days", 2, 0.0),
    ]


def test_leaderboards(tables):
    p, c, _ = tables
    assert _cols(cat.top_by_backers(p, c), "name", "backer_rank") == [("j", 1), ("a", 2), ("b", 2), ("c", 4), ("g", 5)]
    assert _cols(cat.top_by_backers(p, c, k=2), "name") == [("j",), ("a",)]
    assert _cols(cat.top_by_amount(p, c), "name", "revenue_rank") == [("j", 1), ("g", 2), ("a", 3), ("b", 3), ("c", 5)]


def test_category_peer_ranking(tables):
    p, c, _ = tables
    got = sorted(
        _cols(cat.category_peer_ranking(p, c), "name", "category_avg_usd", "rank_in_category", "percentile_in_category")
    )
    assert got == [
        ("a", 20012.5, 2, 33.3),
        ("b", 20012.5, 2, 33.3),
        ("c", 20012.5, 4, 0.0),
        ("g", 30000.0, 1, 0.0),
        ("j", 20012.5, 1, 100.0),
    ]


def test_cumulative_funds_and_backer_tiers(tables):
    p, _, _ = tables
    assert [tuple(r) for r in trends.cumulative_funds(p).collect()] == [
        ("2016-01", 20050.0, 20050.0),
        ("2018-01", 30000.0, 50050.0),
        ("2018-04", 60000.0, 110050.0),
    ]
    tiers = _cols(segments.backer_tiers(p), "backer_tier", "projects", "avg_days_to_success")
    assert [(t.split()[0], n, d) for t, n, d in tiers] == [("Mega", 1, 40.0), ("Micro", 1, 20.0), ("Small", 2, 4.0)]


def test_empty_input(spark, tables):
    p, c, _ = tables
    empty = p.limit(0)
    assert [tuple(r) for r in quality.null_audit(empty).collect()] == [(0, None, None, None, None, None, None)]
    k = kpis.kpi_summary(empty).collect()
    assert len(k) == 1 and k[0]["total_projects"] == 0 and k[0]["total_categories"] == 0
    assert [r["profile"] for r in kpis.outcome_profiles(empty).collect()] == [
        "Successful Project Profile",
        "Failed Project Profile",
    ]
    assert cat.category_performance(empty, c).count() == 0
