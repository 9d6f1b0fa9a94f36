"""Removes boilerplate lines: those that many different sites have.

A HyperLogLog sketch for each line (by its hash) estimates on how many sites the line occurs.
Tasks build sketches from their own rows, and merging them is the aggregation, so a line on a
third of all documents costs each task one row.  Where an estimate is too close to the
threshold to tell, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 8
# The sketches have 2**SKETCH_BITS registers; their relative standard error follows from it.
SKETCH_BITS = 10
ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)
# Estimates within so many standard errors of the threshold are counted exactly.
NEAR = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n")


def _hash(line: Column) -> Column:
    """The line's hash without white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def common_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (column ``line``) of the lines that occur on at least ``min_sites`` sites."""
    lines = docs.select(F.col(site).cast("string").alias("site"), F.explode(_lines()).alias("text")).select(
        "site", _hash(F.col("text")).alias("line")
    )
    lines = lines.where("line is not null and site is not null")
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    margin = NEAR * ERROR * min_sites + 1
    sure = spread.where(F.col("sites") > min_sites + margin).select("line")
    near = spread.where(F.col("sites").between(min_sites - margin, min_sites + margin)).select("line")
    counted = (
        lines.join(near, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
        .select("line")
    )
    return sure.unionByName(counted)


def remove_common_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` different values of ``site`` have.

    Returns for each row of ``docs``: ``doc_id``, ``n_lines`` (lines that are not blank),
    ``n_removed`` and ``kept_text``.  Lines are separated by line feeds and compared without white
    space around them.  Blank lines stay.  Rows without ``site`` do not count as a site, but lose
    common lines like others.  A NULL text has no lines and stays NULL; rows that share a
    ``doc_id`` are each cleaned; an empty table gives an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = common_lines(docs, site, min_sites)
    found = (
        texts.select("doc_id", F.explode(_lines()).alias("text"))
        .select("doc_id", _hash(F.col("text")).alias("line"))
        .join(common, "line")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("common"))
    )
    t, f = texts.alias("t"), found.alias("f")
    joined = t.join(f, F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")), "left").select(
        "t.doc_id", F.transform(_lines("t.text"), lambda x: F.struct(x.alias("text"), _hash(x).alias("line"))).alias("lines"), "common"
    )
    gone = lambda x: F.coalesce(F.array_contains("common", x["line"]), F.lit(False))
    return joined.select(
        "doc_id",
        _count("lines", lambda x: x["line"].isNotNull()).alias("n_lines"),
        _count("lines", gone).alias("n_removed"),
        F.array_join(F.transform(F.filter("lines", lambda x: ~gone(x)), lambda x: x["text"]), "\n").alias("kept_text"),
    )


def _count(lines: str, test) -> Column:
    return F.when(F.col(lines).isNull(), 0).otherwise(F.size(F.filter(lines, test))).cast("long")
