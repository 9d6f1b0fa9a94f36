"""Column-level building blocks shared by every report."""
from pledgelens.functions.numeric import (
    SUCCESSFUL,
    funded_pct,
    half_up_ratio,
    is_successful,
    money_mean,
    money_ratio_pct,
    round_money,
    to_usd,
)
from pledgelens.functions.time import (
    MAX_EPOCH_SECONDS,
    day_of_week,
    days_between,
    epoch_to_datetime,
    quarter_label,
    year_month,
    year_of,
)

__all__ = [
    "SUCCESSFUL",
    "funded_pct",
    "half_up_ratio",
    "is_successful",
    "money_mean",
    "money_ratio_pct",
    "round_money",
    "to_usd",
    "MAX_EPOCH_SECONDS",
    "day_of_week",
    "days_between",
    "epoch_to_datetime",
    "quarter_label",
    "year_month",
    "year_of",
]
