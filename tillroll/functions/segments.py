"""Customer age segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age segment labels with their exclusive upper age bound, youngest first; the last has none.
AGE_SEGMENTS = [
    ("Gen Z (<25)", 25),
    ("Millennial (25-39)", 40),
    ("Gen X (40-54)", 55),
    ("Boomer+ (55+)", None),
]
UNKNOWN_SEGMENT = "Unknown"


def age_segment(age: Column) -> Column:
    """Segment label of an age; NULL age is 'Unknown'."""
    expr = F.when(age.isNull(), F.lit(UNKNOWN_SEGMENT))
    for label, bound in AGE_SEGMENTS:
        expr = expr.when(age < bound, F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr
