"""Joins of the fact table to its dimensions.

Dimensions are broadcast only behind a size check: ``sized_broadcast`` reads at
most ``max_rows + 1`` rows of the (column-pruned) dimension and hints a
broadcast only when the whole dimension fits under the bound.  Larger
dimensions go through a shuffle join; where one key can hold much of the facts,
``join_labels`` salts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast dimension of this many narrow rows stays well under ~100 MB.
MAX_BROADCAST_ROWS = 200_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL label is a group of its own).

    Spark plans ``<=>`` keys as ordinary hash keys, so this is still a
    shuffle or broadcast hash join.  Right-hand keys are renamed first so the
    two sides never share ambiguous column references.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk_{k}" for k in keys])


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return dim.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


# A key may hold a third of all rows; a salted join deals its rows over this many tasks.
SALTS = 16


def salted_join(facts: DataFrame, labels: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Shuffle join of ``facts`` to ``labels`` (one row per key) that splits every key ``SALTS`` ways.

    The salt is a hash of the row, so a repeated task deals its rows as before.
    """
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(SALTS).cast("bigint")))
    copies = labels.withColumn("_salt", F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(SALTS)])))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def join_labels(facts: DataFrame, labels: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Broadcast join for a dimension of checked size, salted join for a larger one."""
    if fits_broadcast(labels):
        return facts.join(F.broadcast(labels), key, how)
    return salted_join(facts, labels, [key], how)


def category_labels(categories: DataFrame) -> DataFrame:
    """``(category_id, category)`` pairs; labels are kept exactly as stored."""
    return categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))


def location_labels(locations: DataFrame) -> DataFrame:
    """``(location_id, location)`` pairs using the display name as stored."""
    return locations.select(F.col("id").alias("location_id"), F.col("displayable_name").alias("location"))


def join_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the category label; rows with a NULL or unknown ``category_id`` drop out."""
    return facts.join(sized_broadcast(category_labels(categories)), "category_id", "inner")


def join_location(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the location display name; NULL and unknown ``location_id`` rows drop out.

    Prefer aggregating by ``location_id`` first and joining the aggregate (see
    the location reports): the location dimension grows with the data and one
    location can hold a large share of all rows.
    """
    return join_labels(facts, location_labels(locations), "location_id")
