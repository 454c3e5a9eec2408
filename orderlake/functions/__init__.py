"""Column expressions: pure `Column -> Column` helpers evaluated inside the JVM."""

from orderlake.functions.numeric import haversine_km, money_sum, round_half_away, round_metric, safe_ratio
from orderlake.functions.text import (
    fold_accents,
    normalize_category,
    tidy_text,
    title_key,
    trim_space,
    upper_trim,
)
from orderlake.functions.timestamps import (
    calendar_days_between,
    day_text,
    delivery_days,
    hours_between,
    month_text,
    parse_time,
    parses,
)

__all__ = [
    "calendar_days_between",
    "day_text",
    "delivery_days",
    "fold_accents",
    "haversine_km",
    "money_sum",
    "hours_between",
    "month_text",
    "normalize_category",
    "parse_time",
    "parses",
    "round_half_away",
    "round_metric",
    "safe_ratio",
    "tidy_text",
    "title_key",
    "trim_space",
    "upper_trim",
]
