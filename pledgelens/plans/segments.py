"""Success rates by goal size, duration and backer tier.

Buckets are ``CASE`` ladders evaluated inside whole-stage code; each report is
a single partial-then-final aggregation over a handful of bucket keys.
Buckets are ordered by the smallest value they hold, so a bucket holding only
NULLs (which fall to the last label) sorts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.functions.buckets import (
    BACKERS5,
    DAYS3,
    DAYS5,
    GOAL3,
    GOAL3_BRIEF,
    GOAL5,
    GOAL6,
    BucketLadder,
    bucketize,
)
from pledgelens.functions.numeric import funded_ratio, int_mean, mean_rounded, money_mean, pct
from pledgelens.functions.time import days_between
from pledgelens.plans.measures import campaign_days, goal_usd, pledged_usd, rows, wins


def success_by_goal(p: DataFrame, ladder: BucketLadder = GOAL6) -> DataFrame:
    """Volume, successes, success rate and average backers per USD goal bucket."""
    g = p.select(goal_usd().alias("_goal"), "state", "backers_count")
    agg = g.groupBy(bucketize(F.col("_goal"), ladder).alias("goal_bucket")).agg(
        rows().alias("total_projects"),
        wins().alias("successful"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
        F.min("_goal").alias("_order"),
    )
    return agg.orderBy(F.col("_order").asc_nulls_first()).select(
        "goal_bucket",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
    )


def success_by_goal_brief(p: DataFrame) -> DataFrame:
    """Five goal buckets; bucket, volume and success rate only."""
    return success_by_goal(p, GOAL5).select("goal_bucket", "total_projects", "success_rate_pct")


def success_by_duration(p: DataFrame, ladder: BucketLadder = DAYS5, lo: int = 1, hi: int = 180) -> DataFrame:
    """Volume, success rate and average backers per duration bucket, for lo ≤ days ≤ hi."""
    d = p.select(campaign_days().alias("_days"), "state", "backers_count").filter(
        F.col("_days").between(lo, hi)
    )
    agg = d.groupBy(bucketize(F.col("_days"), ladder).alias("duration_bucket")).agg(
        rows().alias("total_projects"),
        wins().alias("_wins"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
        F.min("_days").alias("_order"),
    )
    return agg.orderBy(F.col("_order").asc_nulls_first()).select(
        "duration_bucket",
        F.col("total_projects").cast("bigint"),
        pct(F.col("_wins"), F.col("total_projects"), 2).alias("success_rate_pct"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
    )


def sweet_spots(
    p: DataFrame,
    goals: BucketLadder = GOAL3,
    durations: BucketLadder = DAYS3,
    lo: int = 1,
    hi: int = 90,
    min_count: int = 50,
) -> DataFrame:
    """Success rate per (goal bucket, duration bucket) cell with at least ``min_count`` rows."""
    d = p.select(goal_usd().alias("_goal"), campaign_days().alias("_days"), "state").filter(
        F.col("_days").between(lo, hi)
    )
    cells = d.groupBy(
        bucketize(F.col("_goal"), goals).alias("goal_bucket"),
        bucketize(F.col("_days"), durations).alias("duration_bucket"),
    ).agg(rows().alias("total"), wins().alias("_wins"))
    return (
        cells.filter(F.col("total") >= min_count)
        .select(
            "goal_bucket",
            "duration_bucket",
            F.col("total").cast("bigint"),
            pct(F.col("_wins"), F.col("total"), 1).alias("success_rate_pct"),
        )
        .orderBy(F.col("success_rate_pct").desc(), "goal_bucket", "duration_bucket")
    )


def sweet_spots_brief(p: DataFrame) -> DataFrame:
    """Sweet spots with the compact goal labels."""
    return sweet_spots(p, GOAL3_BRIEF, DAYS3)


def backer_tiers(p: DataFrame, ladder: BucketLadder = BACKERS5) -> DataFrame:
    """Time to success, USD raised and funding percentage of successful campaigns per backer tier.

    Only rows with a recorded state change.  Days to success run from the
    created date to the state-change date.
    """
    s = p.filter((F.col("state") == F.lit("successful")) & F.col("state_changed_at").isNotNull())
    to_success = days_between("state_changed_date", "created_date")
    usd = pledged_usd()
    agg = s.groupBy(bucketize(F.col("backers_count"), ladder).alias("backer_tier")).agg(
        rows().alias("projects"),
        F.sum(to_success).alias("_d"),
        F.count(to_success).alias("_dn"),
        F.sum(usd).alias("_usd"),
        F.count(usd).alias("_usd_n"),
        mean_rounded(funded_ratio(), 1).alias("avg_funded_pct"),
        F.min("backers_count").alias("_order"),
    )
    return agg.orderBy(F.col("_order").asc_nulls_first()).select(
        "backer_tier",
        F.col("projects").cast("bigint"),
        int_mean(F.col("_d"), F.col("_dn"), 1).alias("avg_days_to_success"),
        money_mean(F.col("_usd"), F.col("_usd_n"), 2).alias("avg_raised_usd"),
        "avg_funded_pct",
    )
