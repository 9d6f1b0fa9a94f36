"""Declared schemas of the campaign tables, of the log of scrapes, and of the prepared fact table."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROJECTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType()),
        StructField("state", StringType()),
        StructField("goal", DecimalType(20, 2)),
        StructField("pledged", DecimalType(20, 2)),
        StructField("currency", StringType()),
        StructField("country", StringType()),
        StructField("static_usd_rate", DecimalType(12, 8)),
        StructField("backers_count", LongType()),
        StructField("category_id", LongType()),
        StructField("location_id", LongType()),
        StructField("created_at", LongType()),
        StructField("launched_at", LongType()),
        StructField("deadline", LongType()),
        StructField("state_changed_at", LongType()),
    ]
)

CATEGORIES = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType()),
        StructField("parent_id", LongType()),
        StructField("position", LongType()),
    ]
)

LOCATIONS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("displayable_name", StringType()),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("state", StringType()),
        StructField("location_type", StringType()),
    ]
)

SCRAPES = StructType(
    [
        StructField("id", LongType(), False),
        StructField("scraped_at", LongType(), False),
        StructField("state", StringType()),
        StructField("pledged", DecimalType(20, 2)),
        StructField("backers_count", LongType()),
    ]
)

TABLES = {"projects": PROJECTS, "categories": CATEGORIES, "locations": LOCATIONS, "scrapes": SCRAPES}

# Epoch column -> derived datetime column, in the order preparation appends them.
EPOCH_COLUMNS = {
    "created_at": "created_date",
    "deadline": "deadline_date",
    "state_changed_at": "state_changed_date",
    "launched_at": "launched_date",
}

PREPARED = StructType(
    list(PROJECTS.fields) + [StructField(c, TimestampNTZType()) for c in EPOCH_COLUMNS.values()]
)

PROJECT_COLUMNS = [f.name for f in PROJECTS.fields]
