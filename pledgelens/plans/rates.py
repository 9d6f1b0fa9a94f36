"""USD rates for campaigns that were scraped without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.functions.time import MAX_EPOCH_SECONDS
from pledgelens.operators.joins import salted_join

SECONDS_A_DAY = 86400


def _nearest_rates(projects: DataFrame) -> DataFrame:
    """``(currency, created_at, rate, rate_source)`` for each moment at which a rate is missing.

    Rows are first reduced to one per currency and second.  A window then spans the seconds of
    one day, and another the days of one currency, so no window grows with the table.
    """
    dated = projects.filter(F.col("currency").isNotNull() & F.col("created_at").between(0, MAX_EPOCH_SECONDS))
    seconds = (
        dated.groupBy("currency", "created_at")
        .agg(F.max("static_usd_rate").alias("rate"), F.bool_or(F.col("static_usd_rate").isNull()).alias("wanted"))
        .withColumn("day", F.floor(F.col("created_at") / SECONDS_A_DAY))
    )
    moment = F.when(F.col("rate").isNotNull(), F.col("created_at"))
    days = seconds.groupBy("currency", "day").agg(
        F.min_by("rate", moment).alias("first_rate"), F.max_by("rate", moment).alias("last_rate")
    )
    # Both directions look back along their own order: such frames take one pass.
    earlier_days = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("currency").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "currency",
        "day",
        F.last("last_rate", ignorenulls=True).over(earlier_days).alias("day_before"),
        F.last("first_rate", ignorenulls=True).over(later_days).alias("day_after"),
    )
    upto = Window.partitionBy("currency", "day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = seconds.withColumns(
        {
            "before": F.last("rate", ignorenulls=True).over(upto.orderBy("created_at")),
            "after": F.last("rate", ignorenulls=True).over(upto.orderBy(F.desc("created_at"))),
        }
    ).filter("wanted")
    earlier = F.coalesce("before", "day_before")
    later = F.coalesce("after", "day_after")
    return placed.join(days, ["currency", "day"]).select(
        "currency",
        "created_at",
        F.coalesce(earlier, later).alias("rate"),
        F.when(earlier.isNotNull(), F.lit("earlier")).when(later.isNotNull(), F.lit("later")).alias("rate_source"),
    )


def fill_missing_usd_rates(projects: DataFrame) -> DataFrame:
    """Every row, with a missing USD rate taken from the nearest campaign in the same currency.

    The latest campaign created at or before the row's own time comes first (``rate_source``
    'earlier'), then the earliest one after it ('later'); of several at that time, the greatest
    rate counts.  Rates that are present stay ('given').  Without a currency, a valid creation
    time or any rate in the currency, both columns are NULL.
    """
    columns = [*projects.columns, "rate_source"]
    given = projects.filter(F.col("static_usd_rate").isNotNull()).withColumn("rate_source", F.lit("given"))
    missing = projects.filter(F.col("static_usd_rate").isNull()).drop("static_usd_rate")
    filled = salted_join(missing, _nearest_rates(projects), ["currency", "created_at"], "left")
    return given.select(columns).unionByName(filled.withColumnRenamed("rate", "static_usd_rate").select(columns))
