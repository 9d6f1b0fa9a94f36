"""Preparation: derive wall-clock datetimes from the raw epoch columns.

Every report reads the prepared table, so this is the one place where epochs
become datetimes.  The conversion is a single projection, so Spark fuses it
into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelens.functions.time import epoch_to_datetime
from pledgelens.sources.schemas import EPOCH_COLUMNS


def prepare_projects(projects: DataFrame, tz: str = "UTC") -> DataFrame:
    """Append ``created_date``, ``deadline_date``, ``state_changed_date`` and ``launched_date``.

    Each is the zone-less wall-clock time of its epoch in ``tz`` (UTC by
    default), NULL for a NULL, negative or out-of-range epoch.  Existing
    columns pass through unchanged, so preparing twice gives the same table.
    """
    return projects.withColumns({dst: epoch_to_datetime(src, tz) for src, dst in EPOCH_COLUMNS.items()})


def backfill_epoch_dates(prepared: DataFrame, tz: str = "UTC") -> DataFrame:
    """Refresh the date columns of an already prepared table from the epochs.

    Where an epoch is present its date becomes the conversion (NULL when out of
    range); where the epoch is NULL the existing date is kept.  Idempotent.
    """
    return prepared.withColumns(
        {
            dst: F.when(F.col(src).isNotNull(), epoch_to_datetime(src, tz)).otherwise(F.col(dst))
            for src, dst in EPOCH_COLUMNS.items()
        }
    )


def with_created_year(prepared: DataFrame) -> DataFrame:
    """Add ``created_year``, the partition key of the persisted prepared table."""
    return prepared.withColumn("created_year", F.year("created_date").cast("bigint"))
