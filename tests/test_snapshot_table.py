"""The stored campaign table, its compaction, and joins that split frequent keys."""

import os

from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.operators.joins import salted_join
from pledgelens.operators.snapshots import latest_per_id
from pledgelens.sources.snapshot_table import current_snapshots, merge_into, stored_snapshots
from pledgelens.sources.store import committed_versions, publish, read_latest

from .conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merges_write_only_the_batch_and_survive_compaction(spark, scratch):
    p = jobs.projects(spark, data_dir("odd")).cache()
    root = os.path.join(scratch, "campaigns")
    assert current_snapshots(spark, root) is None and stored_snapshots(spark, root) is None
    parts = p.randomSplit([1.0] * 5, seed=5)
    for part in [*parts, parts[0]]:
        merge_into(spark, root, part, compact_after=2)
    assert _rows(current_snapshots(spark, root)) == _rows(latest_per_id(p))
    assert committed_versions(spark, f"{root}/base")
    small = p.limit(3)
    merge_into(spark, root, small, compact_after=50)
    newest = committed_versions(spark, f"{root}/changes")[-1]
    assert spark.read.parquet(f"{root}/changes/{newest}").count() <= 3
    assert _rows(current_snapshots(spark, root)) == _rows(latest_per_id(p))


def test_publishing_removes_only_this_runs_old_versions(spark, scratch):
    root = os.path.join(scratch, "table")
    df = spark.range(3)
    earlier = f"{root}/v20000101T000000000000-earlier"
    df.write.parquet(earlier)
    for n in range(4):
        publish(spark.range(n + 1), root, keep=2)
    versions = committed_versions(spark, root)
    assert len(versions) == 3 and versions[0] == os.path.basename(earlier)
    assert read_latest(spark, root).count() == 4


def test_salted_join_equals_a_plain_one(spark):
    facts = spark.range(2000).select("id", F.when(F.col("id") % 3 > 0, F.lit(1)).when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    labels = spark.createDataFrame([(1, "a"), (6, "b"), (7, None)], "k bigint, label string")
    for how in ("inner", "left"):
        assert _rows(salted_join(facts, labels, ["k"], how).select("id", "k", "label")) == _rows(
            facts.join(labels, "k", how).select("id", "k", "label")
        )
