"""The resumable report runner."""

import os

from pledgelens import jobs
from pledgelens.plans.categories import category_peer_ranking
from pledgelens.plans.runner import REPORTS, run_all_reports
from pledgelens.sources.store import committed_versions

from .conftest import data_dir


def test_runner_resumes_without_redoing_finished_reports(spark, scratch):
    source = data_dir("odd")
    p, c, l = jobs.projects(spark, source), jobs.categories(spark, source), jobs.locations_table(spark, source)
    out = os.path.join(scratch, "reports")
    # A run stopped after the first five reports.
    first = dict(list(REPORTS.items())[:5])
    run_all_reports(spark, p, c, l, out, reports=first)
    before = {n: committed_versions(spark, os.path.join(out, "reports", n)) for n in first}
    full = {r["report"]: r["rows"] for r in run_all_reports(spark, p, c, l, out).collect()}
    assert set(full) == set(REPORTS)
    for n in first:
        assert committed_versions(spark, os.path.join(out, "reports", n)) == before[n]
    assert len(committed_versions(spark, os.path.join(out, "prepared"))) == 1
    prepared = jobs.prepared(spark, source)
    for name, (report, needs) in REPORTS.items():
        args = [prepared] + ([c] if "c" in needs else []) + ([l] if "l" in needs else [])
        assert full[name] == report(*args).count(), name
    again = {r["report"]: r["rows"] for r in run_all_reports(spark, p, c, l, out).collect()}
    assert again == full


def test_new_data_gives_new_figures_and_the_same_data_resumes(spark, scratch):
    source = data_dir("sf0.001")
    for table in ("projects", "categories", "locations"):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        (rows.limit(500) if table == "projects" else rows).write.parquet(f"{scratch}/{table}.parquet")
    first = {r.report: r.rows for r in jobs.run_all_reports(spark, scratch).collect()}
    folder = jobs.job_folder(spark, "all_reports", scratch)
    assert {r.report: r.rows for r in jobs.run_all_reports(spark, scratch).collect()} == first
    assert len(os.listdir(folder)) == 1
    jobs.projects(spark, source).write.mode("append").parquet(f"{scratch}/projects.parquet")
    second = {r.report: r.rows for r in jobs.run_all_reports(spark, scratch).collect()}
    assert second["duration_outliers"] == jobs.duration_outliers(spark, scratch).count() > first["duration_outliers"]
    assert len(os.listdir(folder)) == 2


def test_a_remote_source_has_one_folder_wherever_a_run_starts(spark, scratch, monkeypatch):
    before = jobs.job_folder(spark, "x", "file:///data/campaigns")
    monkeypatch.chdir(scratch)
    assert jobs.job_folder(spark, "x", "file:///data/campaigns") == before == jobs.job_folder(spark, "x", "/data/campaigns")
