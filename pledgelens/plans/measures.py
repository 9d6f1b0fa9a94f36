"""Row-level measures and group aggregates shared by the reports.

Aggregates here are decomposable (counts and exact sums), so a report can
aggregate by a key, join a dimension to the much smaller aggregate, and
aggregate again by the dimension's label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgelens.functions.numeric import success_flag, to_usd
from pledgelens.functions.time import days_between


def goal_usd() -> Column:
    return to_usd("goal")


def pledged_usd() -> Column:
    return to_usd("pledged")


def campaign_days() -> Column:
    """Calendar days from the created date to the deadline date; may be 0 or negative."""
    return days_between("deadline_date", "created_date")


def rows() -> Column:
    return F.count(F.lit(1))


def wins() -> Column:
    """Rows whose state is exactly 'successful'."""
    return F.sum(success_flag()).cast("bigint")


def total(c: Column) -> Column:
    return F.sum(c)


def present(c: Column) -> Column:
    return F.count(c)
