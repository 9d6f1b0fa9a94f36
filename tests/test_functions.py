"""Column functions: bucket ladders at their edges, time zones, exact rounding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pledgelens.functions.numeric import half_up_ratio, pct, round_money
from pledgelens.functions.time import epoch_to_datetime
from pledgelens.sources.store import latest_path, read_latest


def test_conversion_in_another_zone(spark):
    df = spark.createDataFrame([(0,), (1_700_000_000,)], "e bigint")
    got = [str(r[0]) for r in df.select(epoch_to_datetime("e", "America/New_York")).collect()]
    assert got == ["1969-12-31 19:00:00", "2023-11-14 17:13:20"]


def test_half_up_rounding_is_exact_at_halves(spark):
    # 1/8 = 0.125 and -1/8 round away from zero; 2/3 and 1/3 are not halves.
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (1, 3), (5, 0), (None, 4)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.67, 0.33, None, None]
    pcts = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 1)).collect()]
    assert pcts == [12.5, -12.5, 66.7, 33.3, None, None]


def test_money_rounds_decimals_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.675"),)], "m decimal(20,3)")
    assert [r[0] for r in df.select(round_money(F.col("m"))).collect()] == [1.01, -1.01, 2.68]


def test_reading_a_table_with_no_version(spark, scratch):
    assert latest_path(spark, scratch + "/none") is None
    assert read_latest(spark, scratch + "/none") is None


def test_means_of_ratios_round_exact_ties_up(spark):
    from pledgelens.functions.numeric import funded_ratio, mean_rounded

    # 33.33..., 33.33..., 33.33... and 0.2 average exactly 25.05.
    rows = [("1", "3"), ("1", "3"), ("1", "3"), ("1", "500")]
    df = spark.createDataFrame(rows, "pledged string, goal string").selectExpr("cast(pledged as decimal(20,2)) pledged", "cast(goal as decimal(20,2)) goal")
    assert df.agg(mean_rounded(funded_ratio(), 1)).first()[0] == 25.1
