"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from tabml.functions.columns import (
    all_finite, coerce_double, finite, is_decimal_text, is_int_text, utc_day,
)

__all__ = ["all_finite", "coerce_double", "finite", "is_decimal_text", "is_int_text", "utc_day"]
