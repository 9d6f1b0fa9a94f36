"""Reports by creator country and by currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.functions.numeric import money_mean, pct, round_money
from pledgelens.operators.joins import join_null_safe
from pledgelens.plans.measures import goal_usd, pledged_usd, rows, wins


def country_performance(p: DataFrame) -> DataFrame:
    """Volume, successes, rate, USD raised and mean USD goal per country code as stored."""
    g = p.groupBy("country").agg(
        rows().alias("total_projects"),
        wins().alias("successful"),
        F.sum(pledged_usd()).alias("_usd"),
        F.sum(goal_usd()).alias("_goal"),
        F.count(goal_usd()).alias("_goal_n"),
    )
    return g.select(
        "country",
        F.col("total_projects").cast("bigint"),
        "successful",
        pct(F.col("successful"), F.col("total_projects"), 2).alias("success_rate_pct"),
        round_money(F.col("_usd")).alias("total_raised_usd"),
        money_mean(F.col("_goal"), F.col("_goal_n"), 2).alias("avg_goal_usd"),
    ).orderBy(F.col("total_projects").desc(), F.col("country").asc_nulls_first())


def currency_breakdown(p: DataFrame) -> DataFrame:
    """Per currency: campaigns, exact local pledged total, USD total and the range of USD rates."""
    g = p.groupBy("currency").agg(
        rows().alias("total_projects"),
        F.sum("pledged").alias("_local"),
        F.sum(pledged_usd()).alias("_usd"),
        F.min("static_usd_rate").alias("min_rate"),
        F.max("static_usd_rate").alias("max_rate"),
    )
    return g.select(
        "currency",
        F.col("total_projects").cast("bigint"),
        F.col("_local").cast("decimal(38,2)").alias("total_pledged_local"),
        round_money(F.col("_usd")).alias("total_pledged_usd"),
        "min_rate",
        "max_rate",
    ).orderBy(F.col("total_projects").desc(), F.col("currency").asc_nulls_first())


def country_currency_mismatch(p: DataFrame) -> DataFrame:
    """Per creator country: its usual currency and how many campaigns use another one.

    The usual currency of a country is the one most of its campaigns use
    (ties go to the smaller code); campaigns in any other currency are
    counted in ``other_currency`` and those without a currency in
    ``missing_currency``.  A NULL country is a group of its own.  Counting
    happens on ``(country, currency)`` pairs, a few thousand rows, so the
    ranking window never sees campaign rows.
    """
    pairs = p.groupBy("country", "currency").agg(rows().alias("_n"))
    w = Window.partitionBy("country").orderBy(F.col("_n").desc(), F.col("currency").asc())
    usual = (
        pairs.filter(F.col("currency").isNotNull())
        .withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") == 1)
        .select("country", F.col("currency").alias("usual_currency"))
    )
    joined = join_null_safe(pairs, usual, ["country"], "left")
    other = F.col("currency").isNotNull() & (F.col("currency") != F.col("usual_currency"))
    g = joined.groupBy("country", "usual_currency").agg(
        F.sum("_n").alias("total_projects"),
        F.sum(F.when(other, F.col("_n")).otherwise(0)).alias("other_currency"),
        F.sum(F.when(F.col("currency").isNull(), F.col("_n")).otherwise(0)).alias("missing_currency"),
    )
    return g.select(
        "country",
        "usual_currency",
        F.col("total_projects").cast("bigint"),
        F.col("other_currency").cast("bigint"),
        F.col("missing_currency").cast("bigint"),
        pct(F.col("other_currency"), F.col("total_projects"), 2).alias("pct_other_currency"),
    ).orderBy(F.col("other_currency").desc(), F.col("country").asc_nulls_first())
