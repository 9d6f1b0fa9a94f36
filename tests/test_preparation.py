"""Preparation, back-fill, publishing and snapshot merges."""

import os

from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.operators.snapshots import merge_snapshots
from pledgelens.plans import persist, prepare_sql
from pledgelens.plans.prepare import backfill_epoch_dates, prepare_projects
from pledgelens.sources.schemas import EPOCH_COLUMNS, PREPARED
from pledgelens.sources.store import committed_versions, publish

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_prepare_matches_sql_on_dirty_tables(spark):
    source = data_dir("odd")
    assert_same_rows(jobs.prepared(spark, source), source, prepare_sql.PREPARE_PROJECTS_SQL)


def test_prepare_keeps_schema_and_is_idempotent(spark):
    p = jobs.projects(spark, data_dir("odd"))
    once = prepare_projects(p)
    assert [(f.name, f.dataType) for f in once.schema.fields] == [(f.name, f.dataType) for f in PREPARED.fields]
    assert _rows(prepare_projects(once)) == _rows(once)


def test_prepare_ignores_session_time_zone(spark):
    # Epochs at the edges: 0, a value in milliseconds, a negative one and NULL.
    raw = spark.createDataFrame(
        [(1, 0), (2, 1_400_000_000), (3, 1_400_000_000_000), (4, -5), (5, None)], "id bigint, created_at bigint"
    )
    def conv():
        return raw.select("id", prepare_projects_col("created_at")).orderBy("id").collect()

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = conv()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = conv()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == la
    assert str(utc[0][1]) == "1970-01-01 00:00:00"
    assert str(utc[1][1]) == "2014-05-13 16:53:20"
    assert [r[1] for r in utc[2:]] == [None, None, None]


def prepare_projects_col(c):
    from pledgelens.functions.time import epoch_to_datetime

    return epoch_to_datetime(c).alias("d")


def test_published_prepared_table_reruns_identically(spark):
    source = data_dir("odd")
    first = _rows(jobs.publish_prepared_projects(spark, source))
    second = jobs.publish_prepared_projects(spark, source)
    assert first == _rows(second)
    assert_same_rows(second, source, prepare_sql.PREPARE_PROJECTS_SQL)


def test_partitioned_table_round_trips_and_is_partitioned(spark):
    source = data_dir("odd")
    df = jobs.write_prepared_partitioned(spark, source)
    assert_same_rows(df, source, prepare_sql.WRITE_PREPARED_PARTITIONED_SQL)
    path = df.inputFiles()[0]
    assert "created_year=" in path
    names = {os.path.basename(os.path.dirname(f)) for f in df.inputFiles()}
    assert "created_year=__HIVE_DEFAULT_PARTITION__" in names


def test_backfill_on_empty_dates_equals_prepare_and_is_idempotent(spark, scratch):
    p = jobs.projects(spark, data_dir("odd"))
    empty = p.withColumns({d: F.lit(None).cast("timestamp_ntz") for d in EPOCH_COLUMNS.values()})
    once = backfill_epoch_dates(empty)
    assert _rows(once) == _rows(prepare_projects(p))
    assert _rows(backfill_epoch_dates(once)) == _rows(once)


def test_backfill_keeps_dates_where_epoch_is_missing(spark, scratch):
    # A made-up prepared table: a stale date with an epoch, and a kept date without one.
    rows = [
        (1, 1_400_000_000, "2001-01-01 00:00:00"),
        (2, None, "2002-02-02 00:00:00"),
        (3, -1, "2003-03-03 00:00:00"),
    ]
    given = spark.createDataFrame(rows, "id bigint, created_at bigint, stale string")
    df = given.select(
        *[
            F.col("id")
            if f.name == "id"
            else F.col("created_at")
            if f.name == "created_at"
            else F.col("stale").cast(f.dataType).alias(f.name)
            if f.name == "created_date"
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in PREPARED.fields
        ]
    )
    root = os.path.join(scratch, "prepared")
    publish(df, root)
    out = {r["id"]: r["created_date"] for r in persist.backfill_table(spark, root).collect()}
    assert str(out[1]) == "2014-05-13 16:53:20"
    assert str(out[2]) == "2002-02-02 00:00:00"
    assert out[3] is None
    assert len(committed_versions(spark, root)) == 2


def test_merge_matches_sql(spark):
    source = data_dir("odd")
    assert_same_rows(jobs.merge_project_snapshots(spark, source), source, prepare_sql.MERGE_PROJECT_SNAPSHOTS_SQL)


def test_merge_in_batches_equals_merge_at_once(spark, scratch):
    p = jobs.projects(spark, data_dir("odd"))
    a, b = p.randomSplit([0.5, 0.5], seed=7)
    a, b = a.cache(), b.cache()
    root = os.path.join(scratch, "campaigns")
    persist.upsert_snapshots(spark, root, a)
    stepwise = persist.upsert_snapshots(spark, root, b)
    again = persist.upsert_snapshots(spark, root, b)
    at_once = merge_snapshots(None, p)
    assert _rows(stepwise) == _rows(at_once)
    assert _rows(again) == _rows(at_once)
    assert stepwise.count() == p.select("id").distinct().count()
