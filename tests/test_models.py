"""The success classifier and the campaign clusters."""

import os

from pledgelens import jobs

from .conftest import data_dir


def test_clusters_place_every_campaign_once(spark):
    source = data_dir("odd")
    p = jobs.projects(spark, source)
    cl = jobs.campaign_clusters(spark, source)
    rows = cl.collect()
    assert len(rows) == p.select("id").distinct().count() == len({r["id"] for r in rows})
    placed = [r for r in rows if r["cluster"] is not None]
    assert {r["cluster"] for r in placed} <= set(range(5))
    for r in rows:
        complete = r["goal_usd"] is not None and r["campaign_days"] is not None and r["backers_count"] is not None
        assert (r["cluster"] is not None) == complete
    profiles = jobs.campaign_cluster_profiles(spark, source).collect()
    assert sum(r["campaigns"] for r in profiles) == len(rows)
