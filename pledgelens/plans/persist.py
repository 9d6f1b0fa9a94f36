"""Jobs that persist tables: the prepared fact table, back-fills and snapshot merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelens.plans.prepare import backfill_epoch_dates, prepare_projects, with_created_year
from pledgelens.sources.schemas import PREPARED
from pledgelens.sources.snapshot_table import current_snapshots, merge_into
from pledgelens.sources.store import publish, read_latest
from pledgelens.sources.tables import conform


def write_prepared(spark: SparkSession, projects: DataFrame, root: str) -> DataFrame:
    """Prepare ``projects`` and publish it as the new version of the table at ``root``."""
    publish(prepare_projects(projects), root)
    return read_latest(spark, root)


def write_prepared_partitioned(spark: SparkSession, projects: DataFrame, root: str) -> DataFrame:
    """Publish the prepared table partitioned by ``created_year`` (NULL dates in their own partition).

    Reports bounded by date then read only the years they need through
    partition pruning.  The new version replaces the old one atomically.
    """
    # Rebalanced by year, a task writes few years, and a large year is split among tasks.
    by_year = with_created_year(prepare_projects(projects)).hint("rebalance", "created_year")
    publish(by_year, root, partition_by=["created_year"])
    return read_latest(spark, root).withColumn("created_year", F.col("created_year").cast("bigint"))


def backfill_table(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the date columns of the prepared table at ``root`` and publish the result."""
    current = read_latest(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed prepared table under {root}")
    publish(backfill_epoch_dates(conform(current, PREPARED, "prepared projects")), root)
    return read_latest(spark, root)


def upsert_snapshots(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of snapshots into the campaign table at ``root`` (one row per id).

    Only the batch's own winners are written.  Merging the same batch twice, or a batch
    already contained in the table, gives a table with the same rows.
    """
    merge_into(spark, root, batch)
    return current_snapshots(spark, root)
