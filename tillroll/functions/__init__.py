"""Column expressions shared by the jobs; all are JVM-side built-ins, no Python UDFs."""

from tillroll.functions.dates import (
    calendar_columns,
    date_key,
    date_of_key,
    is_valid_date_key,
    monday_week_number,
    utc_wall_time,
)
from tillroll.functions.numbers import half_up, money, strict_double, strict_long, to_decimal
from tillroll.functions.text import blank_if_null, full_name, join_tags
from tillroll.functions.segments import AGE_SEGMENTS, age_segment

__all__ = [
    "AGE_SEGMENTS",
    "age_segment",
    "blank_if_null",
    "calendar_columns",
    "date_key",
    "date_of_key",
    "full_name",
    "half_up",
    "is_valid_date_key",
    "join_tags",
    "monday_week_number",
    "money",
    "strict_double",
    "strict_long",
    "to_decimal",
    "utc_wall_time",
]
