"""Campaigns that still show as live after their deadline, kept up to date as scrapes stream in.

The stream's state has the latest status of each campaign.  A micro-batch hands on those that
it changed; live ones are put on a watch list with their deadlines, and others taken off.  The
clock is the latest time of any scrape, so a campaign on the list becomes overdue without a
scrape of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgelens.operators.joins import join_null_safe, sized_broadcast
from pledgelens.operators.snapshots import latest_per_id
from pledgelens.session import work_root
from pledgelens.sources.schemas import SCRAPES
from pledgelens.sources.store import publish, read_latest
from pledgelens.streaming.queries import DEFAULT_INTERVAL, start

WATCH = "id bigint, deadline bigint, last_scraped_at bigint, clock bigint"


def read_scrapes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCRAPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def overdue_campaigns_stream(
    stream: DataFrame, projects: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Keep the watch list at ``root`` current; ``overdue_campaigns`` reads the report from it.

    ``projects`` supplies the deadlines.  A micro-batch repeated after a stop changes nothing,
    since it hands on whole statuses.  Of different states at one time, one other than live counts.
    """
    known = F.when(F.col("state").isNotNull(), F.struct("scraped_at", (F.col("state") != "live").alias("ended")))
    statuses = stream.groupBy("id").agg(F.max(known).alias("status"), F.max("scraped_at").alias("seen_at"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work_root(spark)
        # Written once, so that the state is not worked out anew for each use.
        changed = batch.checkpoint()
        watched = read_latest(spark, root)
        former = watched.agg(F.max("clock")).first()[0] if watched is not None else None
        clock = max((t for t in (former, changed.agg(F.max("seen_at")).first()[0]) if t is not None), default=None)
        live = changed.filter(~F.col("status.ended")).select("id", F.col("status.scraped_at").alias("last_scraped_at"))
        own = latest_per_id(join_null_safe(projects, sized_broadcast(live.select("id")), ["id"], "left_semi"))
        listed = live.join(own.select("id", "deadline"), "id").filter(F.col("deadline").isNotNull()).select("id", "deadline", "last_scraped_at")
        if watched is not None:
            others = join_null_safe(watched.filter(F.col("id").isNotNull()), sized_broadcast(changed.select("id")), ["id"], "left_anti")
            listed = listed.unionByName(others.drop("clock"))
        # A row without id keeps the clock when nothing is watched.
        clock_row = spark.createDataFrame([(None, None, None)], "id bigint, deadline bigint, last_scraped_at bigint")
        publish(listed.unionByName(clock_row).withColumn("clock", F.lit(clock).cast("bigint")), root)

    return start(statuses.writeStream.outputMode("update").foreachBatch(update), checkpoint, available_now, interval)


def overdue_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """The live campaigns whose deadline lies before the clock, and by how many days."""
    watched = read_latest(spark, root)
    watched = spark.createDataFrame([], WATCH) if watched is None else watched
    days = F.expr("(clock - deadline) div 86400").alias("days_overdue")
    return watched.filter(F.col("id").isNotNull() & (F.col("deadline") < F.col("clock"))).select("id", "deadline", "last_scraped_at", days)
