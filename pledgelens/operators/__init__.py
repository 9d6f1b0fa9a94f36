"""Reusable, scale-aware building blocks for the reports."""

from pledgelens.operators.joins import (
    MAX_BROADCAST_ROWS,
    category_labels,
    join_null_safe,
    join_category,
    join_location,
    location_labels,
    sized_broadcast,
)

__all__ = [
    "MAX_BROADCAST_ROWS",
    "category_labels",
    "join_null_safe",
    "join_category",
    "join_location",
    "location_labels",
    "sized_broadcast",
]
