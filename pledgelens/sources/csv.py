"""CSV ingestion of projects with a quarantine for unreadable records.

Files carry a header.  Fields follow RFC 4180 quoting: quotes inside a quoted
field are doubled, and quoted fields may span lines.  An empty unquoted field
is NULL; a quoted empty string stays an empty string.  Values are parsed with
the declared schema (never inferred); a record that does not fit it goes to
the quarantine with its raw text instead of the output.

Quoted fields may hold line breaks, so a file cannot be split at arbitrary
byte offsets: each file is parsed by one task.  Deliveries should therefore
come as many moderately sized files (as ``write_projects_csv`` writes them),
which Spark reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pledgelens.sources.schemas import PROJECTS

CORRUPT = "_corrupt_record"

# What the parser returns for a quoted empty field, so it stays apart from an
# unquoted empty field (NULL); mapped back to "" after parsing.
QUOTED_EMPTY = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnPruning": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


# One column more than the files have: the parser then reports every record's raw text.
BEYOND = "_beyond"


def read_projects_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)``: conforming rows, and ``(raw_record)`` for the rest.

    Fields are read as text and converted to the declared types, so a record is checked on
    every column whatever a later query selects.  A record is quarantined, with its text as
    delivered, when it has too few or too many fields, has no ``id``, or holds a value that its
    column's type cannot hold exactly (such as a third decimal place in an amount).
    """
    names = [f.name for f in PROJECTS.fields]
    schema = StructType([StructField(n, StringType()) for n in (*names, BEYOND, CORRUPT)])
    parsed = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    raw = parsed.select(
        *[F.when(F.col(n) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(n)).alias(n) for n in names],
        F.coalesce(CORRUPT, F.concat_ws(",", *names, BEYOND)).alias(CORRUPT),
    )
    separators = F.regexp_count(F.regexp_replace(CORRUPT, '"[^"]*"', ""), F.lit(","))
    bad = (separators != len(names) - 1) | F.col("id").isNull()
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in PROJECTS.fields}
    for f in PROJECTS.fields:
        if not isinstance(f.dataType, StringType):
            # More decimal places than any column has show what the declared type would round.
            exact = F.col(f.name).try_cast("decimal(38,12)").eqNullSafe(typed[f.name])
            bad = bad | (F.col(f.name).isNotNull() & (typed[f.name].isNull() | ~exact))
    rows = raw.filter(~bad).select(*[typed[n].alias(n) for n in names])
    return rows, raw.filter(bad).select(F.col(CORRUPT).alias("raw_record"))


def write_projects_csv(df: DataFrame, path: str) -> None:
    """Write projects in the layout ``read_projects_csv`` reads."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def ingest_projects_csv(spark: SparkSession, path: str, quarantine_root: str) -> DataFrame:
    """Read projects CSV files at ``path``; publish unreadable records under ``quarantine_root``.

    The quarantine is written as a new version of the table at
    ``quarantine_root`` (one ``raw_record`` column), so every rejected record
    is kept for inspection.  Returns the conforming rows, lazily.
    """
    from pledgelens.sources.store import publish

    rows, quarantine = read_projects_csv(spark, path)
    publish(quarantine, quarantine_root)
    return rows
