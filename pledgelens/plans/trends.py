"""Time series over the creation date.

Every window here runs over aggregated periods (months, quarters, years), a
few hundred rows at most, never over campaign rows.  Missing periods are not
filled, and a NULL period (unknown creation date) is a period of its own that
sorts first.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.functions.numeric import half_up_ratio, int_mean, pct, round_money
from pledgelens.functions.time import day_of_week, quarter_label, year_month, year_of
from pledgelens.plans.measures import pledged_usd, rows, wins


def exact_rate_key(successes, total):
    """Unrounded success share as a decimal with 18 places, for ranking groups.

    Two different fractions with denominators below 10^9 never collapse.
    """
    return successes.cast("decimal(20,0)") / total.cast("decimal(20,0)")


def monthly_launch_trend(p: DataFrame) -> DataFrame:
    """Campaigns per creation month, success rate, growth on the previous row, running total."""
    m = p.groupBy(year_month("created_date").alias("yr_month")).agg(
        rows().alias("total_launched"), wins().alias("successful")
    )
    w = Window.orderBy(F.col("yr_month").asc_nulls_first())
    prev = F.lag("total_launched").over(w)
    running = F.sum("total_launched").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        m.withColumn("prev_month", prev.cast("bigint"))
        .select(
            "yr_month",
            F.col("total_launched").cast("bigint"),
            "successful",
            pct(F.col("successful"), F.col("total_launched"), 1).alias("success_rate_pct"),
            "prev_month",
            half_up_ratio(
                (F.col("total_launched") - F.col("prev_month")) * F.lit(100), F.col("prev_month"), 1
            ).alias("mom_growth_pct"),
            running.cast("bigint").alias("cumulative_launches"),
        )
        .orderBy(F.col("yr_month").asc_nulls_first())
    )


def quarter_ranking(p: DataFrame) -> DataFrame:
    """Every creation quarter, ranked within its year by unrounded success rate."""
    q = p.groupBy(
        year_of("created_date").alias("yr"), quarter_label("created_date").alias("qtr")
    ).agg(rows().alias("total"), wins().alias("successful"))
    w = Window.partitionBy("yr").orderBy(exact_rate_key(F.col("successful"), F.col("total")).desc())
    return q.select(
        "yr",
        "qtr",
        F.col("total").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total"), 2).alias("success_rate_pct"),
        F.rank().over(w).cast("bigint").alias("rank_in_year"),
    ).orderBy(F.col("yr").asc_nulls_first(), "rank_in_year", "qtr")


def weekend_comparison(p: DataFrame) -> DataFrame:
    """Weekend (Saturday, Sunday) against weekday creation; unknown dates count as weekday."""
    kind = F.when(F.dayofweek("created_date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    g = p.groupBy(kind.alias("launch_type")).agg(
        rows().alias("total_projects"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
        wins().alias("_wins"),
    )
    return g.select(
        "launch_type",
        F.col("total_projects").cast("bigint"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
        pct(F.col("_wins"), F.col("total_projects"), 2).alias("success_rate_pct"),
    )


def weekday_success_profile(p: DataFrame) -> DataFrame:
    """Volume and success rate per weekday of creation, 1 = Sunday through 7 = Saturday."""
    g = p.groupBy(day_of_week("created_date").alias("day_of_week")).agg(
        rows().alias("total_projects"),
        wins().alias("successful"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
    )
    return g.select(
        "day_of_week",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
    ).orderBy(F.col("day_of_week").asc_nulls_first())


def cumulative_funds(p: DataFrame) -> DataFrame:
    """USD raised by successful campaigns per creation month, with a running total of exact sums."""
    m = (
        p.filter(F.col("state") == F.lit("successful"))
        .groupBy(year_month("created_date").alias("yr_month"))
        .agg(F.sum(pledged_usd()).alias("_usd"))
    )
    w = Window.orderBy(F.col("yr_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "yr_month",
        round_money(F.col("_usd")).alias("monthly_raised_usd"),
        round_money(F.sum("_usd").over(w)).alias("cumulative_raised_usd"),
    ).orderBy(F.col("yr_month").asc_nulls_first())


def yearly_summary(p: DataFrame) -> DataFrame:
    """Volume, share, successes, rate, USD raised and backers per creation year."""
    usd = pledged_usd()
    y = p.groupBy(year_of("created_date").alias("yr")).agg(
        rows().alias("total_projects"),
        wins().alias("successful"),
        F.sum(usd).alias("_usd"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
    )
    everything = F.sum("total_projects").over(Window.partitionBy())
    return y.select(
        "yr",
        F.col("total_projects").cast("bigint"),
        pct(F.col("total_projects"), everything, 2).alias("pct_of_total"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        round_money(F.col("_usd")).alias("total_raised_usd"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
    ).orderBy(F.col("yr").asc_nulls_first())


def outcome_mix_by_year(p: DataFrame) -> DataFrame:
    """Share of each state value within each creation year."""
    g = p.groupBy(year_of("created_date").alias("yr"), "state").agg(rows().alias("projects"))
    per_year = F.sum("projects").over(Window.partitionBy("yr"))
    return g.select(
        "yr",
        "state",
        F.col("projects").cast("bigint"),
        pct(F.col("projects"), per_year, 2).alias("pct_of_year"),
    ).orderBy(F.col("yr").asc_nulls_first(), F.col("projects").desc())


