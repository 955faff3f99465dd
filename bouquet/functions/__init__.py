"""Column expressions and small generated tables."""

from bouquet.functions.columns import (
    conditional_count_distinct,
    conditional_sum,
    conversion_rate,
    day_index,
    days_between,
    epoch_millis_to_timestamp,
    growth_rate,
    hour_index,
    hours_between,
    month_start,
    month_start_date,
    safe_divide,
    second_index,
    seconds_between,
    threshold_ladder,
    utc_date,
    week_start,
)

__all__ = [
    "conditional_count_distinct",
    "conditional_sum",
    "conversion_rate",
    "day_index",
    "days_between",
    "epoch_millis_to_timestamp",
    "growth_rate",
    "hour_index",
    "hours_between",
    "month_start",
    "month_start_date",
    "safe_divide",
    "second_index",
    "seconds_between",
    "threshold_ladder",
    "utc_date",
    "week_start",
]
