"""How far campaigns had funded at each tenth of their running time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.operators.ranking import group_rank_stats
from pledgelens.operators.snapshots import latest_per_id

QUARTILES = {"funded_p25": 0.25, "funded_p50": 0.5, "funded_p75": 0.75}


def funding_progress(scrapes: DataFrame, projects: DataFrame) -> DataFrame:
    """Exact quartiles of the funded percentage per outcome and tenth of the running time.

    Each campaign counts once per tenth, by its last scrape in it.  Ranks come from one sort of
    all values into ranges, so the few groups may be of any size.
    """
    p = latest_per_id(projects).filter(F.col("state").isin("successful", "failed") & (F.col("goal") > 0) & (F.col("deadline") > F.col("launched_at")))
    p = p.select("id", F.col("state").alias("outcome"), "goal", "launched_at", "deadline")
    read = scrapes.filter(F.col("pledged").isNotNull()).select("id", "scraped_at", "pledged").join(p, "id")
    read = read.filter((F.col("scraped_at") >= F.col("launched_at")) & (F.col("scraped_at") < F.col("deadline")))
    tenth = F.expr("1 + 10 * (scraped_at - launched_at) div (deadline - launched_at)").cast("int")
    last = read.groupBy("id", "outcome", "goal", tenth.alias("tenth")).agg(F.max(F.struct("scraped_at", "pledged")).alias("r"))
    funded = 100.0 * F.col("r.pledged").cast("double") / F.col("goal").cast("double")
    values = last.select(F.struct("outcome", "tenth").alias("group"), funded.alias("funded"))
    ranked = group_rank_stats(values, "group", "funded")

    def quartile(share: float) -> F.Column:
        """Between the values at the places on either side of the quartile."""
        place = (F.col("_peers") - 1) * share
        at = lambda i: F.max(F.when((F.col("_smaller") <= i) & (i < F.col("_peers") - F.col("_greater")), F.col("funded")))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    found = ranked.groupBy("group").agg(F.count(F.lit(1)).alias("campaigns"), *[quartile(q).alias(name) for name, q in QUARTILES.items()])
    return found.select("group.*", "campaigns", *QUARTILES)
