"""Loading, validation and registration of the campaign tables."""

import os

import pytest
from pyspark.sql import functions as F

from pledgelens.sources.schemas import PROJECTS
from pledgelens.sources.tables import SchemaError, conform, load_campaign_tables, load_tables, read_table

from .conftest import data_dir


def test_load_registers_the_tables_and_counts_two_of_them(spark):
    source = data_dir("odd")
    counts = {r["table_name"]: r["row_count"] for r in load_campaign_tables(spark, source).collect()}
    assert set(counts) == {"projects", "locations"}
    assert counts["projects"] == spark.read.parquet(os.path.join(source, "projects.parquet")).count()
    for name in ("projects", "categories", "locations"):
        assert spark.table(name).count() >= 1


def test_counts_do_not_depend_on_file_splits(spark, scratch):
    source = data_dir("odd")
    p = spark.read.parquet(os.path.join(source, "projects.parquet"))
    split = os.path.join(scratch, "projects.parquet")
    p.repartition(7).write.parquet(split)
    assert read_table(spark, split, "projects").count() == p.count()


def test_a_missing_column_names_table_and_column(spark):
    p = load_tables(spark, data_dir("odd"), names=("projects",))["projects"].drop("deadline")
    with pytest.raises(SchemaError, match=r"projects\.deadline"):
        conform(p, PROJECTS, "projects")


def test_a_mistyped_column_names_table_and_column(spark):
    p = load_tables(spark, data_dir("odd"), names=("projects",))["projects"]
    with pytest.raises(SchemaError, match=r"projects\.backers_count"):
        conform(p.withColumn("backers_count", F.col("backers_count").cast("string")), PROJECTS, "projects")
    with pytest.raises(SchemaError, match=r"projects\.goal"):
        conform(p.withColumn("goal", F.col("goal").cast("double")), PROJECTS, "projects")


def test_narrower_types_widen_and_extra_columns_pass_through(spark):
    p = load_tables(spark, data_dir("odd"), names=("projects",))["projects"]
    narrow = p.withColumn("backers_count", F.col("backers_count").cast("int")).withColumn("extra", F.lit(1))
    out = conform(narrow, PROJECTS, "projects")
    assert [f.dataType for f in out.schema.fields[: len(PROJECTS.fields)]] == [f.dataType for f in PROJECTS.fields]
    assert out.columns[-1] == "extra"
