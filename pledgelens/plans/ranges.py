"""The margin of chance in success rates and average amounts, by a Poisson bootstrap.

Redrawing all campaigns with replacement takes each of them about Poisson(1) times.  So one pass
is enough: every campaign gets a number of times for each of the redraws, and sums per category
and redraw are all that is kept.  The numbers follow from the campaign's id and the seed, so
the result does not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.operators.joins import category_labels, join_null_safe, sized_broadcast
from pledgelens.operators.snapshots import latest_per_id
from pledgelens.plans.measures import pledged_usd, rows, wins

REDRAWS = 600
MIN_CAMPAIGNS = 50
CHUNK = 4096
# How often each of 2**16 equally likely values takes a campaign.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
TIMES = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def times_drawn(hashes: np.ndarray, redraws: int) -> np.ndarray:
    """A row for each hash: how often each redraw takes that campaign."""
    step = np.arange(1, -(-redraws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = hashes.astype(np.uint64)[:, None] + step
    # The mixing steps of the SplitMix64 generator.
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return TIMES[x.view(np.uint16)[:, :redraws]]


def _redraw(redraws: int) -> Callable:
    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                own = batch.slice(start, CHUNK)
                category, hashes, won, raised = (own.column(c).to_numpy(zero_copy_only=False) for c in ("category_id", "hash", "won", "raised"))
                drawn = times_drawn(hashes, redraws).astype(np.float64)
                values = np.vstack([np.ones(len(won)), won, np.nan_to_num(raised), ~np.isnan(raised)])
                for c in np.unique(category).tolist():
                    mine = category == c
                    totals[c] = totals.get(c, 0) + values[:, mine] @ drawn[mine]
        for c, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([c] * redraws), pa.array(range(redraws)), *map(pa.array, sums)], ["category_id", "redraw", "n", "won", "raised", "with_raised"])

    return redraw


def category_performance_ranges(projects: DataFrame, categories: DataFrame, seed: int = 42, redraws: int = REDRAWS, min_campaigns: int = MIN_CAMPAIGNS) -> DataFrame:
    """Success rate and average USD raised per category, with the middle 95% of their redrawn values."""
    labels = sized_broadcast(category_labels(categories))
    p = latest_per_id(projects).join(labels, "category_id").select("id", "category_id", "category", "state", pledged_usd().alias("raised"))
    exact = p.groupBy("category").agg(
        rows().alias("campaigns"), (100.0 * wins() / rows()).alias("success_rate_pct"), (F.sum("raised").cast("double") / F.count("raised")).alias("avg_raised_usd")
    ).filter(F.col("campaigns") >= min_campaigns)
    won = F.coalesce(F.col("state") == "successful", F.lit(False)).cast("double").alias("won")
    taken = p.select("category_id", F.xxhash64(F.lit(seed), "id").alias("hash"), won, F.col("raised").cast("double").alias("raised"))
    sums = taken.mapInArrow(_redraw(redraws), "category_id long, redraw long, n double, won double, raised double, with_raised double")
    names = ("n", "won", "raised", "with_raised")
    # Sums per id come first, so that only a row per category and redraw meets the labels.
    by_id = sums.groupBy("category_id", "redraw").agg(*[F.sum(c).alias(c) for c in names])
    drawn = by_id.join(labels, "category_id").groupBy("category", "redraw").agg(*[F.sum(c).alias(c) for c in names])
    middle = lambda value: F.percentile(value, F.array(F.lit(0.025), F.lit(0.975)))
    bounds = drawn.groupBy("category").agg(
        middle(100.0 * F.try_divide(F.col("won"), F.col("n"))).alias("rate"), middle(F.try_divide(F.col("raised"), F.col("with_raised"))).alias("usd")
    )
    return join_null_safe(exact, bounds, ["category"]).select(
        "category", "campaigns", "success_rate_pct", F.get("rate", F.lit(0)).alias("rate_low"), F.get("rate", F.lit(1)).alias("rate_high"),
        "avg_raised_usd", F.get("usd", F.lit(0)).alias("raised_low"), F.get("usd", F.lit(1)).alias("raised_high"),
    )
