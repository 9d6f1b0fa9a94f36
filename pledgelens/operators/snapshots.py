"""Reduce campaign snapshots to one current row per campaign id.

The winner of an id has the greatest ``state_changed_at`` (NULL lowest), then
the greater ``backers_count``, then the greater ``pledged``; remaining ties
compare every column in table order, greater first, NULL lowest, so identical
rows collapse to one.  ``max`` over a struct implements exactly that order,
and it is an ordinary grouped aggregate: partial maxima are taken map-side,
so repeated rows never pile up in one task, and merging is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.operators.joins import join_null_safe, sized_broadcast

WINNER_ORDER = ("state_changed_at", "backers_count", "pledged")


def latest_per_id(df: DataFrame, key: str = "id", order: tuple[str, ...] = WINNER_ORDER) -> DataFrame:
    # Each column is shuffled once: those that are equal by now cannot decide again in table order.
    ranked = [*order, *(c for c in df.columns if c != key and c not in order)]
    best = df.groupBy(key).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(c) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def merge_snapshots(current: DataFrame | None, batch: DataFrame, key: str = "id") -> DataFrame:
    """The table of current rows after merging ``batch`` into ``current``.

    Only the ids present in the batch are re-decided: their current rows meet
    the batch's own winners, and every other row of ``current`` passes through
    an anti-join untouched.  When the batch's ids fit a broadcast (checked by
    counting them), the untouched part is a scan and a filter with no shuffle
    of the table.
    """
    if current is None:
        return latest_per_id(batch, key)
    winners = latest_per_id(batch.select(*current.columns), key)
    keys = sized_broadcast(winners.select(key))
    touched = join_null_safe(current, keys, [key], "left_semi")
    untouched = join_null_safe(current, keys, [key], "left_anti")
    return untouched.unionByName(latest_per_id(touched.unionByName(winners), key))
