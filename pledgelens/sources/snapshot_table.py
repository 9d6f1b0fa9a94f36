"""The campaign table: one current row per id, stored as a base and the changes since.

Merging a batch appends the batch's own winners under ``changes`` and leaves the rest alone;
readers take the winner per id over both.  After ``COMPACT_AFTER`` changes they are merged
into a new version under ``base``, named after the last change that it holds.  The winner
does not depend on the order or number of merges, so a repeated batch alters nothing.  One
writer at a time may merge into a table; readers need not wait for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pledgelens.operators.snapshots import latest_per_id, merge_snapshots
from pledgelens.sources.store import committed_versions, publish, remove_own_versions

COMPACT_AFTER = 20


def _stored(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Names of the base versions, and of the changes that the newest of them lacks."""
    bases = committed_versions(spark, f"{root}/base")
    changes = committed_versions(spark, f"{root}/changes")
    return bases, [c for c in changes if not bases or c > bases[-1]]


def _read(spark: SparkSession, root: str, bases: list[str], changes: list[str]) -> tuple[DataFrame | None, DataFrame | None]:
    base = spark.read.parquet(f"{root}/base/{bases[-1]}") if bases else None
    return base, spark.read.parquet(*[f"{root}/changes/{c}" for c in changes]) if changes else None


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """All stored rows, the current row of each id among them; None for a new table."""
    parts = [part for part in _read(spark, root, *_stored(spark, root)) if part is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def current_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """The current row of each id; None for a new table."""
    bases, changes = _stored(spark, root)
    base, changed = _read(spark, root, bases, changes)
    if changed is None:
        return base
    # A single change has one row per id already.
    return changed if base is None and len(changes) == 1 else merge_snapshots(base, changed)


def merge_into(spark: SparkSession, root: str, batch: DataFrame, compact_after: int = COMPACT_AFTER) -> None:
    """Merge a batch of snapshots into the table at ``root``, writing only the batch's winners."""
    publish(latest_per_id(batch), f"{root}/changes", keep=None)
    bases, changes = _stored(spark, root)
    if len(changes) >= compact_after:
        publish(current_snapshots(spark, root), f"{root}/base", name=changes[-1], keep=2)
        # Readers may still be at the base before; what that one holds is needed no more.
        if bases:
            remove_own_versions(spark, f"{root}/changes", upto=bases[-1])
