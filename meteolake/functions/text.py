"""Text rules: document names and register length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def city_slug(city: Column) -> Column:
    """City with every space (U+0020 only) replaced by '_' and lower-cased, not trimmed,
    so a trailing space becomes a trailing '_'."""
    return F.lower(F.translate(city, " ", "_"))


def document_name(location_id: Column, city: Column) -> Column:
    """Bronze document name of a place: ``weather_<id>_<slug>.json``."""
    return F.concat(F.lit("weather_"), location_id.cast("string"), F.lit("_"), city_slug(city), F.lit(".json"))


def trimmed_length(text: Column) -> Column:
    """Length in code points after removing trailing spaces (U+0020 only)."""
    return F.char_length(F.rtrim(text))
