"""Streaming queries over arriving projects snapshot files.

* ``prepare_stream`` appends converted rows to a Parquet table (the file
  sink's commit log makes the output exactly-once).
* ``monthly_outcomes_stream`` and ``outcome_totals_stream`` keep streaming
  aggregates whose state holds one row per month or state; every micro-batch
  publishes the complete, small result as a new table version.
* ``latest_snapshot_stream`` upserts each micro-batch into the campaign table
  keyed by id; the merge is idempotent, so a replayed batch changes nothing.
* ``dashboard_cube_stream`` does the same and moves the batch's campaigns between
  the cells of a summary table, without going through the other campaigns again.
* ``weekly_funds_stream`` keeps running totals per deadline week, a few hundred
  rows.  A week is closed once campaigns are created that much later than its
  end; a row that still arrives for a closed week corrects its figures.

Each function starts the query and returns the ``StreamingQuery``.  With
``available_now=True`` (the default) it processes what is present and stops;
otherwise it starts a micro-batch every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgelens.functions.numeric import round_money, success_flag
from pledgelens.functions.time import MAX_EPOCH_SECONDS, epoch_to_datetime, year_month
from pledgelens.operators.joins import join_null_safe, sized_broadcast
from pledgelens.operators.snapshots import latest_per_id
from pledgelens.plans.categories import parent_labels
from pledgelens.plans.measures import goal_usd, pledged_usd
from pledgelens.plans.prepare import prepare_projects
from pledgelens.sources.schemas import PROJECTS
from pledgelens.sources.snapshot_table import merge_into, stored_snapshots
from pledgelens.sources.store import publish, read_latest


def read_projects_stream(
    spark: SparkSession, path: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Snapshot files at ``path``, which may hold wildcards; ``pattern`` filters file names."""
    reader = spark.readStream.schema(PROJECTS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# How often a continuously running query starts a micro-batch.
DEFAULT_INTERVAL = "10 seconds"


def start(writer, checkpoint: str, available_now: bool, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def prepare_stream(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append prepared rows to the Parquet table at ``out_path``."""
    writer = prepare_projects(stream).writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(writer, checkpoint, available_now, interval)


def _publish_each(result_root: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch), result_root)

    return write


def _monthly_finish(batch: DataFrame) -> DataFrame:
    return batch.select(
        "yr_month",
        F.col("_n").cast("bigint").alias("total_launched"),
        F.col("_wins").cast("bigint").alias("successful"),
        round_money(F.col("_usd")).alias("total_pledged_usd"),
    )


def monthly_outcomes_stream(
    stream: DataFrame,
    result_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Per creation month: campaigns, successes and USD pledged, kept current as files arrive."""
    agg = (
        prepare_projects(stream)
        .groupBy(year_month("created_date").alias("yr_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(success_flag()).alias("_wins"), F.sum(pledged_usd()).alias("_usd"))
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publish_each(result_root, _monthly_finish))
    return start(writer, checkpoint, available_now, interval)


def _totals_finish(batch: DataFrame) -> DataFrame:
    return batch.select(
        "state", F.col("_n").cast("bigint").alias("total_projects"), round_money(F.col("_usd")).alias("total_pledged_usd")
    )


def outcome_totals_stream(
    stream: DataFrame,
    result_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Running campaign counts and USD pledged per state value as stored."""
    agg = stream.groupBy("state").agg(F.count(F.lit(1)).alias("_n"), F.sum(pledged_usd()).alias("_usd"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publish_each(result_root, _totals_finish))
    return start(writer, checkpoint, available_now, interval)


def latest_snapshot_stream(
    stream: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert every micro-batch into the campaign table at ``table_root`` (one row per id)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table_root, batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, available_now, interval)


CUBE_KEYS = ["yr_month", "category_id", "goal_bucket", "state"]
CUBE_SUMS = ["backers", "goal_usd", "pledged_usd"]


def _cube_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    summed = ["campaigns", *CUBE_SUMS, *[f"{c}_present" for c in CUBE_SUMS]]
    return entries.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in summed])


def dashboard_cube(spark: SparkSession, root: str, categories: DataFrame) -> DataFrame:
    """The summary table with top-level category labels; sums without any value are NULL."""
    parents = parent_labels(categories).withColumnRenamed("parent", "parent_category")
    labelled = read_latest(spark, f"{root}/cells").join(sized_broadcast(parents), "category_id", "left")
    keys = ["yr_month", "parent_category", "goal_bucket", "state"]
    sums = [F.when(F.col(f"{c}_present") > 0, F.col(c)).alias(c) for c in CUBE_SUMS]
    return _cube_totals(labelled, keys).select(*keys, "campaigns", *sums)


def _weekly_finish(lateness_days: int):
    def finish(batch: DataFrame) -> DataFrame:
        latest = batch.agg(F.max("_created")).first()[0] or 0
        end = F.unix_seconds(F.col("week.end"))
        return batch.filter(end + F.lit(lateness_days * 86400) <= F.lit(latest)).select(
            epoch_to_datetime(F.unix_seconds(F.col("week.start"))).alias("week_start"),
            epoch_to_datetime(end).alias("week_end"),
            F.col("_n").cast("bigint").alias("campaigns"),
            F.col("_wins").cast("bigint").alias("successful"),
            round_money(F.col("_usd")).alias("raised_usd"),
        )

    return finish


def weekly_funds_stream(
    stream: DataFrame,
    result_root: str,
    checkpoint: str,
    lateness_days: int = 14,
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """USD raised per closed deadline week (weeks start on Monday).

    A deadline lies ahead of its campaign's creation, so it says nothing about how far the
    data has come; the latest creation time does.  A week is closed when that time is
    ``lateness_days`` past the week's end.  No row is left out: the figures depend on the
    rows that have arrived, not on their order or their files.
    """
    valid = lambda c: F.when(F.col(c).between(0, MAX_EPOCH_SECONDS), F.col(c))
    # Windows are aligned on the epoch, so week boundaries do not depend on the session time zone.
    week = F.window(F.timestamp_seconds(valid("deadline")), "7 days", startTime="4 days")
    weeks = (
        stream.filter(valid("deadline").isNotNull())
        .groupBy(week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(success_flag()).alias("_wins"),
            F.sum(pledged_usd()).alias("_usd"),
            F.max(valid("created_at")).alias("_created"),
        )
    )
    writer = weeks.writeStream.outputMode("complete").foreachBatch(_publish_each(result_root, _weekly_finish(lateness_days)))
    return start(writer, checkpoint, available_now, interval)
