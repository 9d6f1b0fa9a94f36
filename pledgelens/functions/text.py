"""Text columns without stray white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(text: Column | str) -> Column:
    """Text without outer white space (Unicode's), NULL if nothing is left."""
    bare = F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.when(bare != "", bare)
