"""Day text parsing and report labels, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is 'yyyy-mm-dd' (midnight) or 'yyyy-mm-dd hh:mm:ss'; nothing else is accepted.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_day(text: Column) -> Column:
    """Day text as TIMESTAMP_NTZ: 'yyyy-mm-dd' is that midnight, 'yyyy-mm-dd hh:mm:ss' that
    time; anything else, impossible dates and times included, is null. The pattern fixes
    the shape; Spark's own zone-free cast then checks the calendar and clock values."""
    return F.when(F.regexp_like(text, F.lit(DAY_PATTERN)), text.try_cast("timestamp_ntz"))


def parse_day_status(text: Column) -> Column:
    """'null' for a null day text, 'bad' for text that is not a valid day, else 'ok'."""
    return F.when(text.isNull(), F.lit("null")).when(parse_day(text).isNull(), F.lit("bad")).otherwise(F.lit("ok"))


def day_label(ts: Column) -> Column:
    """Month-day-year label 'MM-dd-yyyy' of a TIMESTAMP_NTZ; the time of day is ignored.
    The calendar date of a TIMESTAMP_NTZ carries no zone, and formatting a DATE only
    reads its fields, so the label is the same whatever the session time zone."""
    return F.date_format(F.to_date(ts), "MM-dd-yyyy")
