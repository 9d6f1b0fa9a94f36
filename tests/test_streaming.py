"""Streaming queries: files arrive in two steps; the query is stopped and restarted between them."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.functions.numeric import round_money, success_flag
from pledgelens.functions.time import MAX_EPOCH_SECONDS, epoch_to_datetime
from pledgelens.operators.snapshots import merge_snapshots
from pledgelens.plans import prepare_sql
from pledgelens.plans.measures import pledged_usd
from pledgelens.plans.prepare import prepare_projects
from pledgelens.sources.schemas import PROJECTS
from pledgelens.sources.snapshot_table import current_snapshots
from pledgelens.sources.store import read_latest
from pledgelens.streaming import queries as streams

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def _arrive_in_two_steps(spark, scratch, run):
    """Write half of projects, run the query to completion, add the rest, run it again."""
    p = jobs.projects(spark, data_dir("odd"))
    first, second = p.randomSplit([0.5, 0.5], seed=3)
    inbox = os.path.join(scratch, "inbox")
    first.repartition(3).write.mode("append").parquet(inbox)
    def stream():
        return streams.read_projects_stream(spark, inbox, pattern="part-*.parquet", max_files_per_trigger=2)

    run(stream()).awaitTermination()
    second.repartition(2).write.mode("append").parquet(inbox)
    run(stream()).awaitTermination()
    # A restart with nothing new must change nothing.
    run(stream()).awaitTermination()
    return p


def test_prepare_stream_appends_each_row_once(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    p = _arrive_in_two_steps(spark, scratch, lambda s: streams.prepare_stream(s, out, ckpt))
    assert _rows(spark.read.parquet(out)) == _rows(prepare_projects(p))


def test_latest_snapshot_stream_equals_batch_merge(spark, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    p = _arrive_in_two_steps(spark, scratch, lambda s: streams.latest_snapshot_stream(s, table, ckpt))
    assert _rows(current_snapshots(spark, table)) == _rows(merge_snapshots(None, p))


def test_running_totals_match_sql(spark, scratch):
    source = data_dir("odd")
    out, ckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt-m")
    _arrive_in_two_steps(spark, scratch, lambda s: streams.monthly_outcomes_stream(s, out, ckpt))
    assert_same_rows(read_latest(spark, out), source, prepare_sql.MONTHLY_OUTCOMES_STREAM_SQL)


def test_outcome_totals_job_matches_sql(spark):
    source = data_dir("odd")
    assert_same_rows(jobs.outcome_totals_stream(spark, source), source, prepare_sql.OUTCOME_TOTALS_STREAM_SQL)
    # Rerunning resumes from the checkpoint and leaves the result as it was.
    assert_same_rows(jobs.outcome_totals_stream(spark, source), source, prepare_sql.OUTCOME_TOTALS_STREAM_SQL)


def _in_several_files(spark, source, scratch, files):
    """The projects of ``source`` as a table folder of ``files`` files in table order."""
    target = os.path.join(scratch, "tables")
    rows = jobs.projects(spark, source).coalesce(1).toArrow()
    step = -(-rows.num_rows // files)
    for i in range(files):
        part = spark.createDataFrame(rows.slice(i * step, step), PROJECTS)
        part.coalesce(1).write.mode("append").parquet(os.path.join(target, "projects.parquet"))
    jobs.categories(spark, source).write.parquet(os.path.join(target, "categories.parquet"))
    return target


@pytest.mark.parametrize(
    "job", [jobs.prepare_projects_stream, jobs.monthly_outcomes_stream, jobs.outcome_totals_stream, jobs.latest_snapshot_stream, jobs.dashboard_cube_stream, jobs.weekly_funds_with_watermark]
)
def test_jobs_read_a_table_of_several_files_like_one_file(spark, scratch, job):
    source = data_dir("sf0.001")
    one, several = _rows(job(spark, source)), _rows(job(spark, _in_several_files(spark, source, scratch, 6)))
    assert one and one == several


def test_weekly_funds_do_not_depend_on_arrival_and_equal_batch_figures(spark, scratch):
    out, ckpt = os.path.join(scratch, "weekly"), os.path.join(scratch, "ckpt-w")
    p = _arrive_in_two_steps(spark, scratch, lambda s: streams.weekly_funds_stream(s, out, ckpt))
    epoch = lambda c: F.when(F.col(c).between(0, MAX_EPOCH_SECONDS), epoch_to_datetime(c))
    latest = p.filter(epoch("deadline").isNotNull()).agg(F.max(epoch("created_at"))).first()[0]
    batch = (
        p.withColumn("week_start", F.date_trunc("week", epoch("deadline")))
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.sum(success_flag()).alias("successful"),
            round_money(F.sum(pledged_usd())).alias("raised_usd"),
        )
    )
    closed = [r for r in batch.collect() if r.week_start and r.week_start + timedelta(days=21) <= latest]
    got = read_latest(spark, out).collect()
    assert all(r.week_start.weekday() == 0 and r.week_end - r.week_start == timedelta(days=7) for r in got)
    assert sorted((r.week_start, r.campaigns, r.successful, r.raised_usd) for r in got) == sorted(map(tuple, closed))


def test_a_continuously_running_query_can_be_stopped_and_resumed(spark, scratch):
    p = jobs.projects(spark, data_dir("odd"))
    first, second = p.randomSplit([0.5, 0.5], seed=11)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    first.write.parquet(inbox, mode="append")
    q = streams.prepare_stream(
        streams.read_projects_stream(spark, inbox, pattern="part-*.parquet"), out, ckpt, available_now=False, interval="1 second"
    )
    q.processAllAvailable()
    q.stop()
    second.write.parquet(inbox, mode="append")
    q = streams.prepare_stream(
        streams.read_projects_stream(spark, inbox, pattern="part-*.parquet"), out, ckpt, available_now=False, interval="1 second"
    )
    q.processAllAvailable()
    q.stop()
    assert _rows(spark.read.parquet(out)) == _rows(prepare_projects(p))
