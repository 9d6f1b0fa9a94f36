"""Data-quality reports: NULL audit, implausible values, duplicates, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.functions.numeric import half_up_ratio, pct, units
from pledgelens.functions.time import MAX_EPOCH_SECONDS, epoch_to_datetime
from pledgelens.operators.joins import sized_broadcast
from pledgelens.plans.measures import campaign_days, rows
from pledgelens.sources.schemas import EPOCH_COLUMNS, PROJECT_COLUMNS


def _nulls(name: str) -> F.Column:
    return F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).cast("bigint")


def null_audit(p: DataFrame) -> DataFrame:
    """One row: the row count and NULL counts of name, goal, pledged, state, backers_count."""
    agg = p.agg(
        rows().alias("total_projects"),
        _nulls("name").alias("null_name"),
        _nulls("goal").alias("null_goal"),
        _nulls("pledged").alias("null_pledged"),
        _nulls("state").alias("null_state"),
        _nulls("backers_count").alias("null_backers"),
    )
    return agg.withColumn("pct_null_goal", pct(F.col("null_goal"), F.col("total_projects"), 2))


def overfunding_outliers(p: DataFrame, factor: int = 10, k: int = 20) -> DataFrame:
    """Campaigns with pledged > factor × goal, highest rounded funding ratio first.

    A zero goal with a positive pledge qualifies with a NULL ratio and sorts
    last.  Sort-then-limit plans as a per-partition top-k.
    """
    ratio = half_up_ratio(units(F.col("pledged"), 2), units(F.col("goal"), 2), 2)
    return (
        p.filter(F.col("pledged") > F.col("goal") * F.lit(factor))
        .select("id", "name", "goal", "pledged", ratio.alias("funding_ratio"))
        .orderBy(F.col("funding_ratio").desc_nulls_last(), F.col("id").asc(), F.col("pledged").desc())
        .limit(k)
    )


def duration_outliers(p: DataFrame, lo: int = 1, hi: int = 365) -> DataFrame:
    """Campaigns planned for fewer than ``lo`` or more than ``hi`` days (NULL days excluded)."""
    days = campaign_days()
    return p.select("id", "name", days.alias("campaign_days")).filter(
        (F.col("campaign_days") < lo) | (F.col("campaign_days") > hi)
    )


WHITE_SPACE = " \t\n\x0b\x0c\r"


def _invalid_epoch(c: str) -> F.Column:
    return (F.col(c) < 0) | (F.col(c) > MAX_EPOCH_SECONDS)


def data_quality_profile(p: DataFrame) -> DataFrame:
    """Ten named checks with the number of rows each one matches; fails if there are no rows.

    ``repeated_rows`` and ``repeated_ids`` need exact distinct counts; both are
    computed with map-side partial aggregation, so a heavily repeated row or id
    never concentrates in one task.
    """
    days = campaign_days()

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = p.agg(
        rows().alias("rows"),
        flag(F.col("state").isNotNull() & (F.lower(F.btrim(F.col("state"), F.lit(WHITE_SPACE))) != F.col("state"))).alias(
            "noncanonical_state"
        ),
        flag(F.col("state").isNull()).alias("null_state"),
        flag(F.col("goal") == 0).alias("zero_goal"),
        flag(
            _invalid_epoch("created_at")
            | _invalid_epoch("launched_at")
            | _invalid_epoch("deadline")
            | _invalid_epoch("state_changed_at")
        ).alias("invalid_epoch"),
        flag(days < 0).alias("negative_days"),
        flag(days > 365).alias("long_days"),
        flag(F.col("pledged") > F.col("goal") * F.lit(10)).alias("overfunded_10x"),
    )
    checks = [
        ("rows", F.when(F.col("rows") == 0, F.raise_error(F.lit("projects has no rows")).cast("bigint")).otherwise(F.col("rows"))),
        ("repeated_rows", F.col("rows")),
        ("repeated_ids", F.col("rows")),
        ("noncanonical_state", F.col("noncanonical_state")),
        ("null_state", F.col("null_state")),
        ("zero_goal", F.col("zero_goal")),
        ("invalid_epoch", F.col("invalid_epoch")),
        ("negative_days", F.col("negative_days")),
        ("long_days", F.col("long_days")),
        ("overfunded_10x", F.col("overfunded_10x")),
    ]
    position = {name: i for i, (name, _) in enumerate(checks)}

    def stack(df: DataFrame, items) -> DataFrame:
        parts = [
            F.struct(
                F.lit(position[n]).alias("_pos"),
                F.lit(n).alias("check"),
                F.coalesce(c, F.lit(0)).cast("bigint").alias("rows"),
            )
            for n, c in items
        ]
        return df.select(F.inline(F.array(*parts)))

    # The repeated counts subtract the distinct ids and the distinct rows, which one more scan gives.
    distinct = _versions_per_id(p).agg(rows().alias("_ids"), F.sum("versions").alias("_versions"))
    stacked = stack(counts, checks).unionByName(
        stack(distinct, [("repeated_ids", -F.col("_ids")), ("repeated_rows", -F.col("_versions"))])
    )
    return (
        stacked.groupBy("_pos", "check")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .orderBy("_pos")
        .select("check", "rows")
    )


def _versions_per_id(p: DataFrame) -> DataFrame:
    """Per id, its rows (``copies``) and how many of them differ (``versions``).

    A row is represented by the SHA-256 of its JSON text, which keeps NULL apart from an
    empty string, so only ids and digests are shuffled.  Counting per (id, digest) first spreads
    an id with very many rows over tasks.
    """
    row = F.to_json(F.struct(*PROJECT_COLUMNS), {"ignoreNullFields": "false"})
    per_version = p.groupBy("id", F.unhex(F.sha2(row, 256)).alias("_digest")).agg(rows().alias("_copies"))
    return per_version.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copies"), rows().cast("bigint").alias("versions")
    )


def duplicate_campaign_ids(p: DataFrame) -> DataFrame:
    """Ids present in two or more rows, with their copies and distinct versions."""
    return _versions_per_id(p).filter(F.col("copies") >= 2)


def orphan_key_report(p: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """NULL and unknown category and location references.

    Keys are counted per distinct value before meeting the dimension, so the
    anti-join works on one row per key, not per campaign.
    """

    def one(dimension: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = p.groupBy(key).agg(rows().alias("_n"))
        ids = dim.select(F.col("id").alias(key), F.lit(True).alias("_known")).distinct()
        marked = per_key.join(sized_broadcast(ids), key, "left")
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()
        return marked.agg(
            F.lit(dimension).alias("dimension"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("bigint").alias("unknown_keys"),
            F.count(F.when(unknown, F.col(key))).cast("bigint").alias("distinct_unknown_ids"),
        )

    return one("categories", "category_id", categories).unionByName(one("locations", "location_id", locations))


def conversion_audit(p: DataFrame) -> DataFrame:
    """Per epoch column: values present, converted and failed, and the converted date range."""
    missing = [c for c in EPOCH_COLUMNS if c not in p.columns]
    if missing:
        raise ValueError(f"projects: epoch column(s) missing: {', '.join(missing)}")
    order = ["created_at", "deadline", "state_changed_at", "launched_at"]
    aggs = []
    for c in order:
        ts = epoch_to_datetime(c)
        aggs += [
            F.count(F.col(c)).alias(f"{c}__present"),
            F.count(ts).alias(f"{c}__converted"),
            F.min(ts).alias(f"{c}__first"),
            F.max(ts).alias(f"{c}__last"),
        ]
    one = p.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__present").cast("bigint").alias("present"),
                F.col(f"{c}__converted").cast("bigint").alias("converted"),
                (F.col(f"{c}__present") - F.col(f"{c}__converted")).cast("bigint").alias("failed"),
                F.col(f"{c}__first").alias("first_date"),
                F.col(f"{c}__last").alias("last_date"),
            )
            for c in order
        ]
    )
    return one.select(F.inline(stacked))
