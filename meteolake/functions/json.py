"""JSON body rules: validity, tagging with the place, and typed access to the daily arrays.

Bodies are parsed once into Spark's VARIANT type, so validity checks, tagging and array
extraction all run JVM-side with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.schemas import DAILY_ARRAYS, MEASURES


END_MARK = "end-of-body"


def parse_body(body: Column) -> Column:
    """The body as VARIANT, or null when it is null or not complete valid JSON.

    The parser stops after the first value, so the body is read as the first of two elements
    of an array: text after it breaks the array or keeps the second element from its place.
    The lambda gets the parsed text; written out three times, the parser would run three times."""

    def first_of_two(wrapped: Column) -> Column:
        whole = (F.try_variant_get(wrapped, "$[1]", "string") == END_MARK) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))

    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))
    return F.transform(F.array(wrapped), first_of_two)[0]


def is_json_object(body: Column, parsed: Column | None = None) -> Column:
    """True when the body is complete valid JSON whose top level is an object; false
    otherwise, including for a null body. A valid JSON text starting with '{' after
    whitespace is an object, so no schema walk is needed."""
    parsed = parse_body(body) if parsed is None else parsed
    return F.coalesce(parsed.isNotNull() & F.regexp_like(body, F.lit(r"^\s*\{")), F.lit(False))


def tag_document(body: Column, location_id: Column, city: Column) -> Column:
    """The body's JSON object with top-level `location_id` (a number) and `city` (a string)
    set to the given values, replacing members of those names; every other member keeps
    its value, nested ones and unused fields included."""
    members = F.from_json(body, "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: ~k.isin("location_id", "city"))
    tags = F.create_map(
        F.lit("location_id"), location_id.cast("variant"),
        F.lit("city"), city.cast("variant"),
    )
    return F.to_json(F.map_concat(kept, tags))


def _array_elements(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.daily.{name}", "array<variant>")


def _present(parsed: Column, name: str) -> Column:
    value = F.try_variant_get(parsed, f"$.daily.{name}", "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def _is_text_or_null(element: Column) -> Column:
    return F.is_variant_null(element) | (F.schema_of_variant(element) == F.lit("STRING"))


def _is_number_or_null(element: Column) -> Column:
    kind = F.schema_of_variant(element)
    return F.is_variant_null(element) | kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def well_typed_daily(parsed: Column) -> Column:
    """False when one of the five daily arrays is present but is not an array, or holds a
    value of the wrong JSON type: `time` takes strings, the measures take numbers; null
    elements are allowed. Missing or null arrays are not type errors."""
    checks = []
    for name in DAILY_ARRAYS:
        elements = _array_elements(parsed, name)
        ok_element = _is_text_or_null if name == "time" else _is_number_or_null
        checks.append(~_present(parsed, name) | (elements.isNotNull() & F.forall(elements, ok_element)))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def daily_arrays_from_variant(parsed: Column) -> Column:
    """The `daily` object as the typed struct of five arrays; an absent or null array stays
    null. Whole numbers read as DOUBLE (72 is 72.0)."""
    fields = [F.try_variant_get(parsed, "$.daily.time", "array<string>").alias("time")]
    fields += [F.try_variant_get(parsed, f"$.daily.{m}", "array<double>").alias(m) for m in MEASURES]
    return F.struct(*fields)
