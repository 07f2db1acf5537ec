"""Column expressions: lenient number parsing, finiteness and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point (at least one digit),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+$"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def coerce_double(c) -> Column:
    """Text to double without ever failing the job.

    Trimmed decimal or scientific text gives its value; ``NaN`` gives NaN and
    ``Inf``/``Infinity`` with an optional sign give that infinity (any case);
    everything else, the empty string included, gives null. Spark's own cast
    would also accept forms such as ``1d`` or raise under ANSI mode, so the
    text is checked against the pattern first.
    """
    t = strip_space(c)
    low = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(low == "nan", F.lit(float("nan")))
        .when(low.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
        .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(arr) -> Column:
    """True when an array of doubles holds no null, NaN or infinite value.

    Array built-ins instead of a per-value lambda, so it stays in generated
    code: Spark orders NaN above +inf, so the maximum is NaN or +inf exactly
    when one of them is present, and dropping nulls shrinks the array exactly
    when one is there. An empty array counts as finite.
    """
    a = _col(arr)
    top, bottom = F.array_max(a), F.array_min(a)
    bad = ((F.size(a) != F.size(F.array_compact(a))) | F.isnan(top)
           | (top == F.lit(float("inf"))) | (bottom == F.lit(float("-inf"))))
    return ~F.coalesce(bad, F.lit(False))


def is_int_text(c) -> Column:
    """Text that is an optional sign and digits within the 32-bit range."""
    x = _col(c)
    return x.rlike(INT_PATTERN) & x.try_cast("int").isNotNull()


def is_decimal_text(c) -> Column:
    """Text that is a decimal or scientific number, with no surrounding spaces."""
    return _col(c).rlike(DECIMAL_PATTERN)


def utc_day(c) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
