import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgelens import jobs
from pledgelens.sources.schemas import SCRAPES
from pledgelens.streaming import overdue
from .conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def test_overdue_campaigns_follow_the_clock(spark, scratch):
    # Made-up campaigns that both end at second 100.
    source, landing = data_dir("odd"), os.path.join(scratch, "scrapes")
    projects = jobs.projects(spark, source).limit(1).withColumn("id", F.explode(F.array(F.lit(1).cast("bigint"), F.lit(2).cast("bigint")))).withColumn("deadline", F.lit(100).cast("bigint"))
    projects = projects.checkpoint()
    steps = [
        ([(1, 50, "live"), (2, 60, "live")], []),
        ([(3, 200_000, None)], [(1, 100, 50, 2), (2, 100, 60, 2)]),
        ([(1, 150, "failed"), (2, 40, "failed")], [(2, 100, 60, 2)]),
    ]
    for arrived, want in steps:
        batch = spark.createDataFrame([(*r, None, None) for r in arrived], SCRAPES)
        batch.write.mode("append").parquet(landing)
        stream = overdue.read_scrapes_stream(spark, landing)
        overdue.overdue_campaigns_stream(stream, projects, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        assert sorted(map(tuple, overdue.overdue_campaigns(spark, f"{scratch}/out").collect())) == want
