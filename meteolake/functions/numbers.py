"""Numeric coercion into the warehouse's integer and double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_int(value: Column) -> Column:
    """Round half away from zero (72.5 -> 73, -2.5 -> -3) to INT; null when the value is
    null, NaN, infinite or outside the INT range."""
    nearest = F.rint(value)  # the even one for a half
    half = F.abs(value - nearest) == 0.5
    return F.when(half, value + F.signum(value) * 0.5).otherwise(nearest).try_cast("int")


def nan_if_null(value: Column) -> Column:
    """A missing double measure is stored as NaN rather than rejected."""
    return F.coalesce(value, F.lit(float("nan")))
