"""Headline figures and outcome profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.functions.numeric import (
    funded_ratio,
    int_mean,
    mean_rounded,
    money_mean,
    money_ratio_pct,
    pct,
    round_money,
)
from pledgelens.plans.measures import campaign_days, goal_usd, pledged_usd, rows


def kpi_summary(p: DataFrame) -> DataFrame:
    """One row of headline figures over every campaign row.

    Distinct counts are of the keys present in projects, orphans included.
    The funding percentage is a ratio of the two unrounded USD sums.
    """
    days = campaign_days()
    a = p.agg(
        rows().alias("total_projects"),
        F.count_distinct("category_id").alias("total_categories"),
        F.count_distinct("location_id").alias("total_locations"),
        F.sum(goal_usd()).alias("_goal"),
        F.sum(pledged_usd()).alias("_pledged"),
        F.sum("backers_count").alias("_backers"),
        F.count("backers_count").alias("_backers_n"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_days_n"),
    )
    return a.select(
        F.col("total_projects").cast("bigint"),
        F.col("total_categories").cast("bigint"),
        F.col("total_locations").cast("bigint"),
        round_money(F.col("_goal")).alias("total_goal_usd"),
        round_money(F.col("_pledged")).alias("total_pledged_usd"),
        money_ratio_pct(F.col("_pledged"), F.col("_goal"), 2).alias("overall_funding_pct"),
        F.col("_backers").cast("bigint").alias("total_backers"),
        int_mean(F.col("_backers"), F.col("_backers_n"), 1).alias("avg_backers_per_project"),
        int_mean(F.col("_days"), F.col("_days_n"), 1).alias("avg_campaign_days"),
    )


def kpi_summary_brief(p: DataFrame) -> DataFrame:
    """The six-column KPI row, pledged before goal."""
    return kpi_summary(p).select(
        "total_projects",
        "total_pledged_usd",
        "total_goal_usd",
        "total_backers",
        "avg_backers_per_project",
        "avg_campaign_days",
    )


def outcome_breakdown(p: DataFrame) -> DataFrame:
    """Count, share, USD raised and average backers per state value as stored.

    The share's denominator is a window over the handful of aggregated state
    rows, never over campaign rows.
    """
    usd = pledged_usd()
    g = p.groupBy("state").agg(
        rows().alias("total_projects"),
        F.sum(usd).alias("_usd"),
        F.count(usd).alias("_usd_n"),
        F.sum("backers_count").alias("_backers"),
        F.count("backers_count").alias("_backers_n"),
    )
    everything = F.sum("total_projects").over(Window.partitionBy())
    return g.select(
        "state",
        F.col("total_projects").cast("bigint"),
        pct(F.col("total_projects"), everything, 2).alias("pct_of_total"),
        round_money(F.col("_usd")).alias("total_pledged_usd"),
        money_mean(F.col("_usd"), F.col("_usd_n"), 2).alias("avg_pledged_usd"),
        int_mean(F.col("_backers"), F.col("_backers_n"), 1).alias("avg_backers"),
    ).orderBy(F.col("total_projects").desc(), F.col("state").asc_nulls_first())


def _profile_aggs(state: str, tag: str) -> list:
    mine = F.col("state") == F.lit(state)

    def only(c):
        return F.when(mine, c)

    days = campaign_days()
    return [
        F.sum(only(goal_usd())).alias(f"{tag}_goal"),
        F.count(only(goal_usd())).alias(f"{tag}_goal_n"),
        F.sum(only(pledged_usd())).alias(f"{tag}_usd"),
        F.count(only(pledged_usd())).alias(f"{tag}_usd_n"),
        F.sum(only(F.col("backers_count"))).alias(f"{tag}_backers"),
        F.count(only(F.col("backers_count"))).alias(f"{tag}_backers_n"),
        F.sum(only(days)).alias(f"{tag}_days"),
        F.count(only(days)).alias(f"{tag}_days_n"),
        mean_rounded(only(funded_ratio()), 1).alias(f"{tag}_funded"),
    ]


def _profile_row(label: str, tag: str, days_name: str, with_funded: bool):
    def c(n):
        return F.col(f"{tag}_{n}")

    fields = [
        F.lit(label).alias("profile"),
        money_mean(c("goal"), c("goal_n"), 2).alias("avg_goal_usd"),
        money_mean(c("usd"), c("usd_n"), 2).alias("avg_raised_usd"),
        int_mean(c("backers"), c("backers_n"), 0).alias("avg_backers"),
        int_mean(c("days"), c("days_n"), 0).alias(days_name),
    ]
    if with_funded:
        fields.append(c("funded").alias("avg_funded_pct"))
    return F.struct(*fields)


def outcome_profiles(
    p: DataFrame,
    labels: tuple[str, str] = ("Successful Project Profile", "Failed Project Profile"),
    days_name: str = "avg_campaign_days",
    with_funded: bool = True,
) -> DataFrame:
    """Exactly two rows: the average successful and the average failed campaign.

    Both cohorts come from one scan with conditional aggregates, and a cohort
    without rows still yields its row of NULL measures.
    """
    a = p.agg(*_profile_aggs("successful", "s"), *_profile_aggs("failed", "f"))
    rows_ = F.array(
        _profile_row(labels[0], "s", days_name, with_funded),
        _profile_row(labels[1], "f", days_name, with_funded),
    )
    return a.select(F.inline(rows_))


def outcome_profiles_brief(p: DataFrame) -> DataFrame:
    """Short profiles labelled 'Successful' and 'Failed', without the funding percentage."""
    return outcome_profiles(p, ("Successful", "Failed"), days_name="avg_days", with_funded=False)
