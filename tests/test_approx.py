"""Approximate summaries checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.functions.time import days_between, year_of
from pledgelens.operators.joins import category_labels

from .conftest import data_dir


def test_distinct_counts_within_five_percent(spark):
    for scale in ("odd", "sf0.01"):
        source = data_dir(scale)
        p = jobs.projects(spark, source)
        got = jobs.approx_distinct_counts(spark, source).first()
        for est, col in zip(got, ("id", "category_id", "location_id")):
            exact = p.select(F.count_distinct(col)).first()[0]
            if exact <= 100:
                assert est == exact, (col, est, exact)
            else:
                assert abs(est - exact) <= 0.05 * exact, (col, est, exact)


def _within_rank(values, picked, q, n):
    """``picked`` sits at a rank within 1% of n (at least 1) of ceil(q * n)."""
    values = sorted(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    lo = 1 + sum(v < picked for v in values)
    hi = sum(v <= picked for v in values)
    return hi >= lo and lo - tol <= target <= hi + tol


def test_pledge_quantiles_by_category_are_within_rank_tolerance(spark):
    source = data_dir("odd")
    p = jobs.prepared(spark, source)
    got = {r["category"]: r for r in jobs.approx_pledge_quantiles_by_category(spark, source).collect()}
    usd = (
        p.filter(F.col("state") == "successful")
        .select("category_id", (F.col("pledged") * F.col("static_usd_rate")).cast("double").alias("usd"))
        .filter(F.col("usd").isNotNull())
        .join(category_labels(jobs.categories(spark, source)), "category_id")
        .groupBy("category")
        .agg(F.collect_list("usd").alias("v"))
        .collect()
    )
    assert len(usd) == len(got)
    for r in usd:
        g = got[r["category"]]
        assert g["n"] == len(r["v"])
        assert _within_rank(r["v"], g["p50_usd"], 0.5, g["n"])
        assert _within_rank(r["v"], g["p90_usd"], 0.9, g["n"])


def test_median_days_by_year_is_within_rank_tolerance(spark):
    source = data_dir("odd")
    p = jobs.prepared(spark, source)
    got = {r["yr"]: r for r in jobs.approx_median_days_by_year(spark, source).collect()}
    exact = (
        p.select(year_of("created_date").alias("yr"), days_between("deadline_date", "created_date").alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("yr")
        .agg(F.collect_list("d").alias("v"))
        .collect()
    )
    assert set(got) == {r["yr"] for r in exact}
    for r in exact:
        g = got[r["yr"]]
        assert g["n"] == len(r["v"])
        assert _within_rank(r["v"], g["median_days"], 0.5, g["n"])


def test_heavy_locations_find_every_heavy_id(spark):
    for scale in ("odd", "sf0.01"):
        source = data_dir(scale)
        p = jobs.projects(spark, source)
        n = p.count()
        exact = {
            r["location_id"]: r["c"]
            for r in p.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count("*").alias("c")).collect()
        }
        got = {r["location_id"]: r["est_projects"] for r in jobs.approx_heavy_locations(spark, source).collect()}
        for loc, c in exact.items():
            if c >= 0.01 * n:
                assert loc in got, loc
            if c < 0.009 * n:
                assert loc not in got, loc
        for loc, est in got.items():
            assert abs(est - exact[loc]) <= 0.001 * n


def test_sample_is_a_seeded_sub_multiset_of_the_right_size(spark):
    source = data_dir("sf0.01")
    p = jobs.projects(spark, source)
    n = p.count()
    s1 = jobs.sample_projects(spark, source)
    rows = s1.collect()
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 1
    assert sorted(map(repr, rows)) == sorted(map(repr, jobs.sample_projects(spark, source).collect()))
    counts = {}
    for r in p.collect():
        counts[repr(r)] = counts.get(repr(r), 0) + 1
    for r in rows:
        counts[repr(r)] -= 1
        assert counts[repr(r)] >= 0


def test_sample_does_not_depend_on_file_splits(spark):
    source = data_dir("sf0.01")
    before = sorted(map(repr, jobs.sample_projects(spark, source).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(map(repr, jobs.sample_projects(spark, source).collect())) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
