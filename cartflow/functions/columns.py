"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into SQL NULL so counts and means skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def ratio(numerator: Column, denominator: Column, zero_value: float | None = None) -> Column:
    """``numerator / denominator`` as a double; ``zero_value`` (null by default) when the divisor is 0."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if zero_value is None:
        return value
    return F.when(denominator == 0, F.lit(float(zero_value))).otherwise(value)


def strictly_below(c: str | Column, bound: float) -> Column:
    """1 when the value is strictly below ``bound``, else 0; a null value gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < F.lit(bound), F.lit(1)).otherwise(F.lit(0)).cast("int")


def above_threshold(c: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, 0 otherwise, null for a null score."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise((col > F.lit(threshold)).cast("int"))


def equal_width_bin(value: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """Index of the equal-width bin holding ``value``.

    Bin ``i`` spans ``[lo + i*width, lo + (i+1)*width)`` with edges computed in double; the
    last bin also holds the maximum. The first guess from division is corrected by one
    step either way so that the result agrees with the computed edges exactly.
    """
    n = F.lit(n_bins)
    guess = F.least(n - 1, F.greatest(F.lit(0), F.floor((value - lo) / width).cast("int")))
    down = F.when(value < lo + guess * width, guess - 1).otherwise(guess)
    up = F.when((down < n - 1) & (value >= lo + (down + 1) * width), down + 1).otherwise(down)
    return F.greatest(F.lit(0), F.least(n - 1, up)).cast("int")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
