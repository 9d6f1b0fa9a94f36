"""Approximate summaries and sampling for exploration at scale.

All of these are single-pass aggregates with bounded state: HyperLogLog
sketches for distinct counts, Greenwald-Khanna quantile summaries for
medians and percentiles, and frequent-item sketches for heavy hitters.  Each
merges partial states, so a hot key never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.functions.time import year_of
from pledgelens.operators.joins import join_category
from pledgelens.plans.measures import campaign_days, pledged_usd, rows

# HyperLogLog with 2^14 registers: about 0.8% standard error.  Small sets are
# held as exact coupon lists, so counts up to a few hundred come out exact.
HLL_LG_K = 14
# Quantile summaries with accuracy 10000: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _approx_distinct(c: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("bigint")


def approx_distinct_counts(p: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL campaign, category and location ids in projects."""
    return p.agg(
        _approx_distinct("id").alias("approx_projects"),
        _approx_distinct("category_id").alias("approx_categories"),
        _approx_distinct("location_id").alias("approx_locations"),
    )


def approx_pledge_quantiles_by_category(p: DataFrame, categories: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of USD raised by successful campaigns per category label."""
    s = p.filter(F.col("state") == F.lit("successful")).withColumn("_usd", pledged_usd())
    s = join_category(s.filter(F.col("_usd").isNotNull()), categories)
    q = F.percentile_approx("_usd", [0.5, 0.9], QUANTILE_ACCURACY)
    g = s.groupBy("category").agg(rows().alias("n"), q.alias("_q"))
    return g.select(
        "category",
        F.col("n").cast("bigint"),
        F.col("_q")[0].cast("double").alias("p50_usd"),
        F.col("_q")[1].cast("double").alias("p90_usd"),
    ).orderBy(F.col("category").asc_nulls_first())


def approx_median_days_by_year(p: DataFrame) -> DataFrame:
    """Approximate median campaign duration per creation year (NULL durations excluded)."""
    d = p.select(year_of("created_date").alias("yr"), campaign_days().alias("_days")).filter(
        F.col("_days").isNotNull()
    )
    g = d.groupBy("yr").agg(
        rows().alias("n"), F.percentile_approx("_days", 0.5, QUANTILE_ACCURACY).alias("median_days")
    )
    return g.select("yr", F.col("n").cast("bigint"), F.col("median_days").cast("bigint")).orderBy(
        F.col("yr").asc_nulls_first()
    )


def approx_heavy_locations(p: DataFrame, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Location ids holding at least ``share`` of all rows, with approximate counts, in one pass.

    A sketch of ``tracked`` ids is wrong by a few rows in 100,000 at most.  Ids whose estimate is
    up to a twentieth under the share are listed too, so that none at the limit is missed.
    """
    top = F.expr(f"approx_top_k(location_id, {int(1.1 / share)}, {tracked})")
    found = p.agg(rows().alias("_n"), top.alias("_top")).select("_n", F.explode("_top").alias("_t"))
    return found.filter(F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.col("_n") * F.lit(0.95 * share))).select(
        F.col("_t.item").alias("location_id"), F.col("_t.count").cast("bigint").alias("est_projects")
    )


def sample_projects(p: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample: each row is kept independently with probability ``fraction``.

    ``p`` is read from files.  A row's place in its file and the seed decide, so the sample
    does not depend on how Spark splits the files.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
    return p.filter(F.pmod(place, F.lit(10**9)) < F.lit(round(fraction * 10**9)))
