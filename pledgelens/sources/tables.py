"""Loading, validating and registering the campaign tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StructType,
)

from pledgelens.sources.schemas import TABLES


class SchemaError(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


# Bytes and decimal digits of each integral type.
_INTEGRAL_BYTES = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8}
_INTEGRAL_DIGITS = {1: 3, 2: 5, 4: 10, 8: 19}


def _widens(found: DataType, declared: DataType) -> bool:
    """True when every value of ``found`` converts to ``declared`` without loss."""
    if found == declared:
        return True
    if isinstance(found, IntegralType) and isinstance(declared, IntegralType):
        return _INTEGRAL_BYTES[type(found)] <= _INTEGRAL_BYTES[type(declared)]
    if isinstance(declared, DecimalType):
        if isinstance(found, DecimalType):
            return (
                found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale
            )
        if isinstance(found, IntegralType):
            digits = _INTEGRAL_DIGITS[_INTEGRAL_BYTES[type(found)]]
            return digits <= declared.precision - declared.scale
    return False


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Put the declared columns first, with their declared types; extras pass through.

    Raises ``SchemaError`` naming the table and column when a declared column is
    missing or has a type that cannot hold every value losslessly.  The check
    reads only the schema, so it costs no Spark job.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in found:
            raise SchemaError(f"{table}.{field.name}: column is missing")
        if not _widens(found[field.name], field.dataType):
            raise SchemaError(
                f"{table}.{field.name}: stored as {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        cols.append(c if found[field.name] == field.dataType else c.cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    extras = [F.col(n) for n in df.columns if n not in declared]
    return df.select(*cols, *extras)


# Text columns that reports compare or group by: the outcome state and the labels.
LABEL_COLUMNS = {"projects": ("state",), "categories": ("name",), "locations": ("displayable_name",)}


def collate_labels(df: DataFrame, table: str, collation: str) -> DataFrame:
    """Give the label columns of ``table`` an explicit collation, such as ``UNICODE_CI_AI``.

    Labels compare exactly by default.  Under ``UNICODE_CI_AI`` every filter,
    grouping and join on them ignores case and accents (composed and
    decomposed forms alike), so ``Successful`` counts as ``successful`` and
    ``Café`` groups with ``cafe``; ``UNICODE_CI_AI_RTRIM`` also ignores
    trailing spaces.  Spark evaluates collated keys natively, but a filter on a
    collated column is no longer pushed into the Parquet scan.
    """
    return df.withColumns({c: F.collate(F.col(c), collation) for c in LABEL_COLUMNS[table] if c in df.columns})


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", collation: str | None = None
) -> DataFrame:
    """Read one table and conform it to its declared schema (labels collated if asked)."""
    schema = TABLES[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        if fmt == "csv":
            raise ValueError("read CSV deliveries with pledgelens.sources.csv, which keeps unreadable records apart")
        df = spark.read.format(fmt).schema(schema).load(path)
    df = conform(df, schema, table)
    return collate_labels(df, table, collation) if collation else df


def load_tables(
    spark: SparkSession,
    source_dir: str,
    names=("projects", "categories", "locations"),
    fmt: str = "parquet",
    collation: str | None = None,
) -> dict[str, DataFrame]:
    """Read the campaign tables found as ``<source_dir>/<name>.parquet``."""
    return {name: read_table(spark, table_path(source_dir, name), name, fmt, collation) for name in names}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Make each table addressable by name from Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def row_counts(tables: dict[str, DataFrame], counted=("projects", "locations")) -> DataFrame:
    """The load check: one ``(table_name, row_count)`` row per counted table.

    Each count is a column-free scan, which Parquet answers from its footers.
    """
    parts = [
        tables[name].select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in counted
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_campaign_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and validate all three tables, register them as views, report counts."""
    tables = load_tables(spark, source_dir)
    register_tables(tables)
    return row_counts(tables)
