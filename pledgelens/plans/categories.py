"""Category reports, leaderboards and peer rankings.

Categories form a small fixed taxonomy, so the dimension is broadcast behind
a row-count check (``sized_broadcast``) and joined map-side before any
aggregation.  Groups are by category label exactly as stored: ids that share
a label merge, and case, space or Unicode-form variants stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.functions.buckets import DAYS5, GOAL6, BucketLadder, bucketize
from pledgelens.functions.numeric import (
    MONEY_SCALE,
    funded_pct,
    half_up_ratio,
    half_up_ratio_decimal,
    int_mean,
    money_mean,
    money_ratio_pct,
    pct,
    round_money,
    units,
)
from pledgelens.functions.time import year_month, year_of
from pledgelens.operators.joins import join_category, sized_broadcast
from pledgelens.operators.ranking import group_rank_stats, ranked_top_k, top_k_per_group
from pledgelens.plans.measures import campaign_days, goal_usd, pledged_usd, rows, wins
from pledgelens.plans.trends import exact_rate_key


def _successful(p: DataFrame) -> DataFrame:
    return p.filter(F.col("state") == F.lit("successful"))


def category_performance(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Volume, USD raised (all states), backers and success rate per category label, ranked by rate."""
    g = join_category(p, categories).groupBy("category").agg(
        rows().alias("total_projects"),
        wins().alias("_wins"),
        F.sum(pledged_usd()).alias("_usd"),
        F.sum("backers_count").alias("_b"),
        F.count("backers_count").alias("_bn"),
    )
    rank = F.rank().over(Window.orderBy(exact_rate_key(F.col("_wins"), F.col("total_projects")).desc()))
    return g.select(
        "category",
        F.col("total_projects").cast("bigint"),
        round_money(F.col("_usd")).alias("total_raised_usd"),
        int_mean(F.col("_b"), F.col("_bn"), 1).alias("avg_backers"),
        pct(F.col("_wins"), F.col("total_projects"), 2).alias("success_rate_pct"),
        rank.cast("bigint").alias("success_rank"),
    ).orderBy(F.col("success_rate_pct").desc(), "success_rank", F.col("category").asc_nulls_first())


def _rate_decimal(successes, total):
    return half_up_ratio_decimal(successes.cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"), total, 2)


def category_yoy_trend(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Success rate per category label and creation year, with the change from the previous year present.

    The change subtracts the two rounded rates exactly, in decimal.
    """
    g = join_category(p, categories).groupBy("category", year_of("created_date").alias("yr")).agg(
        rows().alias("_n"), wins().alias("_wins")
    )
    rate = _rate_decimal(F.col("_wins"), F.col("_n"))
    w = Window.partitionBy("category").orderBy(F.col("yr").asc_nulls_first())
    with_prev = g.withColumn("_rate", rate).withColumn("_prev", F.lag("_rate").over(w))
    return with_prev.select(
        "category",
        "yr",
        F.col("_rate").cast("double").alias("success_rate_pct"),
        F.col("_prev").cast("double").alias("prev_year_rate"),
        (F.col("_rate") - F.col("_prev")).cast("double").alias("yoy_change_pts"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("yr").asc_nulls_first())


def _leaderboard_population(p: DataFrame, categories: DataFrame) -> DataFrame:
    return join_category(_successful(p), categories).select(
        "id",
        "name",
        "category",
        "backers_count",
        "pledged",
        "goal",
        "static_usd_rate",
        pledged_usd().alias("_usd"),
        goal_usd().alias("_goal_usd"),
        campaign_days().alias("campaign_days"),
    )


def top_by_backers(p: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The k successful, categorised campaigns with the most backers, ranked by backers."""
    top = ranked_top_k(
        _leaderboard_population(p, categories),
        order=[F.col("backers_count").desc_nulls_last()],
        tiebreak=[F.col("id").asc()],
        k=k,
        rank_name="backer_rank",
    )
    return top.orderBy("backer_rank", "id").select(
        "name",
        "category",
        "backers_count",
        round_money(F.col("_usd")).alias("pledged_usd"),
        round_money(F.col("_goal_usd")).alias("goal_usd"),
        funded_pct().alias("funded_pct"),
        "campaign_days",
        "backer_rank",
    )


def top_by_backers_brief(p: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The backers leaderboard without the goal and duration columns."""
    return top_by_backers(p, categories, k).select(
        "name", "category", "backers_count", "pledged_usd", "funded_pct", "backer_rank"
    )


def top_by_amount(p: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The k successful, categorised campaigns that raised the most USD (unrounded)."""
    top = ranked_top_k(
        _leaderboard_population(p, categories),
        order=[F.col("_usd").desc_nulls_last()],
        tiebreak=[F.col("id").asc()],
        k=k,
        rank_name="revenue_rank",
    )
    over = (F.col("pledged") - F.col("goal")) * F.col("static_usd_rate")
    return top.orderBy("revenue_rank", "id").select(
        "name",
        "category",
        round_money(F.col("_usd")).alias("pledged_usd"),
        round_money(F.col("_goal_usd")).alias("goal_usd"),
        round_money(over).alias("overfunded_by_usd"),
        funded_pct().alias("funded_pct"),
        "revenue_rank",
    )


def peer_measures(value: str, peers_label: str) -> dict:
    """Output columns shared by the peer rankings, from ``group_rank_stats`` columns."""
    v = F.col(value)
    n = F.col("_value_count")
    diff_units = units(v) * n.cast("decimal(38,0)") - units(F.col("_value_sum"))
    return {
        f"{peers_label}_avg_usd": money_mean(F.col("_value_sum"), n, 2),
        "_vs_avg": half_up_ratio(diff_units, n.cast("decimal(38,0)") * F.lit(10**MONEY_SCALE).cast("decimal(38,0)"), 2),
        f"rank_in_{peers_label}": (F.col("_greater") + F.lit(1)).cast("bigint"),
        f"percentile_in_{peers_label}": F.when(F.col("_peers") == 1, F.lit(0.0)).otherwise(
            pct(F.col("_smaller"), F.col("_peers") - F.lit(1), 1)
        ),
    }


def category_peer_ranking(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Every successful campaign against the successful campaigns of its category label.

    Uses ``group_rank_stats``, so a category holding a large share of all rows
    is cut into value ranges instead of landing in one window task.
    """
    pop = join_category(_successful(p), categories).select("name", "category", pledged_usd().alias("_usd"))
    # Sorting reads its input twice, so the measures are worked out after it.
    ranked = group_rank_stats(pop, "category", "_usd").orderBy(F.col("category").asc_nulls_first(), "_greater")
    m = peer_measures("_usd", "category")
    return ranked.select(
        "name",
        "category",
        round_money(F.col("_usd")).alias("pledged_usd"),
        m["category_avg_usd"].alias("category_avg_usd"),
        m["_vs_avg"].alias("vs_category_avg"),
        m["rank_in_category"].alias("rank_in_category"),
        m["percentile_in_category"].alias("percentile_in_category"),
    )


def category_goal_matrix(p: DataFrame, categories: DataFrame, ladder: BucketLadder = GOAL6) -> DataFrame:
    """Success rate per (category label, USD goal bucket) present."""
    g = join_category(p, categories).groupBy(
        "category", bucketize(goal_usd(), ladder).alias("goal_bucket")
    ).agg(rows().alias("total_projects"), wins().alias("successful"))
    return g.select(
        "category",
        "goal_bucket",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
    )


def parent_labels(categories: DataFrame) -> DataFrame:
    """``(category_id, parent)``: the top-level label of each category.

    A top-level category is its own parent; a parent id with no category
    gives a NULL parent.
    """
    child = categories.select(F.col("id").alias("category_id"), "name", "parent_id")
    parents = categories.select(F.col("id").alias("parent_id"), F.col("name").alias("_parent_name"))
    joined = child.join(parents, "parent_id", "left")
    return joined.select(
        "category_id",
        F.when(F.col("parent_id").isNull(), F.col("name")).otherwise(F.col("_parent_name")).alias("parent"),
    )


def parent_category_performance(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Volume, successes, success rate and USD raised rolled up to top-level categories."""
    g = (
        p.join(sized_broadcast(parent_labels(categories)), "category_id", "inner")
        .groupBy("parent")
        .agg(rows().alias("total_projects"), wins().alias("successful"), F.sum(pledged_usd()).alias("_usd"))
    )
    return g.select(
        "parent",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        round_money(F.col("_usd")).alias("total_raised_usd"),
    ).orderBy(F.col("total_projects").desc(), F.col("parent").asc_nulls_first())


def category_monthly_funds(p: DataFrame, categories: DataFrame) -> DataFrame:
    """USD raised by successful campaigns per category label and month, with a per-category running total."""
    g = (
        join_category(_successful(p), categories)
        .groupBy("category", year_month("created_date").alias("yr_month"))
        .agg(F.sum(pledged_usd()).alias("_usd"))
    )
    w = (
        Window.partitionBy("category")
        .orderBy(F.col("yr_month").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return g.select(
        "category",
        "yr_month",
        round_money(F.col("_usd")).alias("monthly_raised_usd"),
        round_money(F.sum("_usd").over(w)).alias("cumulative_raised_usd"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("yr_month").asc_nulls_first())


def top_by_backers_per_category(p: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    """The k successful campaigns with the most backers in each category label."""
    pop = join_category(_successful(p), categories).select(
        "category", "id", "name", "backers_count", pledged_usd().alias("_usd")
    )
    top = top_k_per_group(
        pop,
        "category",
        order=[F.col("backers_count").desc_nulls_last()],
        tiebreak=[F.col("id").asc()],
        k=k,
        rank_name="backer_rank",
    )
    return top.select(
        "category", "id", "name", "backers_count", round_money(F.col("_usd")).alias("pledged_usd"), "backer_rank"
    ).orderBy(F.col("category").asc_nulls_first(), "backer_rank", "id")


def category_share_of_funds(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category label's share of all USD raised by successful campaigns."""
    g = join_category(_successful(p), categories).groupBy("category").agg(F.sum(pledged_usd()).alias("_usd"))
    everything = F.sum("_usd").over(Window.partitionBy())
    return g.select(
        "category",
        round_money(F.col("_usd")).alias("raised_usd"),
        money_ratio_pct(F.col("_usd"), everything, 2).alias("pct_of_funds"),
    ).orderBy(F.col("raised_usd").desc_nulls_last(), F.col("category").asc_nulls_first())


def funding_velocity(p: DataFrame, categories: DataFrame, ladder: BucketLadder = GOAL6) -> DataFrame:
    """How fast campaigns raise money, per category label and USD goal bucket.

    Population: campaigns with a known USD amount raised and a planned
    duration of at least one day.  ``usd_per_day`` is the USD raised by the
    cell divided by the planned days of its campaigns (a ratio of sums, so a
    long campaign weighs by its length), rounded to cents; the success rate
    is over the same campaigns.
    """
    days = campaign_days()
    pop = p.select(
        "category_id", "state", goal_usd().alias("_goal"), pledged_usd().alias("_usd"), days.alias("_days")
    ).filter(F.col("_usd").isNotNull() & (F.col("_days") >= 1))
    g = join_category(pop, categories).groupBy(
        "category", bucketize(F.col("_goal"), ladder).alias("goal_bucket")
    ).agg(
        rows().alias("total_projects"),
        wins().alias("successful"),
        F.sum("_usd").alias("_usd"),
        F.sum("_days").alias("_days"),
    )
    return g.select(
        "category",
        "goal_bucket",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        money_mean(F.col("_usd"), F.col("_days"), 2).alias("usd_per_day"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("usd_per_day").desc())


def category_success_vs_expected(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Successes per category label beside those its mix of goals and durations predicts.

    A campaign's chance is the success rate of all campaigns in its goal and duration bucket.
    Only campaigns of known categories that last 1 to 180 days count.
    """
    cell = ("goal_bucket", "duration_bucket")
    counts = (
        p.filter(campaign_days().between(1, 180))
        .groupBy("category_id", bucketize(goal_usd(), GOAL6).alias(cell[0]), bucketize(campaign_days(), DAYS5).alias(cell[1]))
        .agg(rows().alias("_n"), wins().alias("_wins"))
    )
    # From here on there are at most 30 rows per category id.
    known = join_category(counts, categories)
    peers = Window.partitionBy(*cell)
    chance = F.sum("_wins").over(peers) / F.sum("_n").over(peers)
    g = known.withColumn("_expected", F.col("_n") * chance).groupBy("category").agg(
        F.sum("_n").alias("total_projects"),
        F.sum("_wins").alias("successful"),
        F.sum("_expected").alias("expected_successful"),
    )
    return g.withColumn("success_index", F.try_divide(F.lit(100.0) * F.col("successful"), F.col("expected_successful")))
