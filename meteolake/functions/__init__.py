"""Column expressions shared by the operators. All are built-in Spark functions, so they
run inside whole-stage code generation with no Python in the task."""

from meteolake.functions.dates import day_label, parse_day, parse_day_status
from meteolake.functions.json import (
    daily_arrays_from_variant,
    is_json_object,
    parse_body,
    tag_document,
    well_typed_daily,
)
from meteolake.functions.numbers import nan_if_null, round_to_int
from meteolake.functions.text import city_slug, document_name, trimmed_length

__all__ = [
    "city_slug",
    "daily_arrays_from_variant",
    "day_label",
    "document_name",
    "is_json_object",
    "nan_if_null",
    "parse_body",
    "parse_day",
    "parse_day_status",
    "round_to_int",
    "tag_document",
    "trimmed_length",
    "well_typed_daily",
]
