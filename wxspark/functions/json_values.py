"""Column expressions that read loosely typed JSON values held in variant columns.

Provider payloads may send any field as a number, a numeric string, a boolean,
an array, an object or null. These expressions turn such a value into a typed
SQL value by the feed's rules, entirely with built-in functions so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F.
_WS = (
    "\\t\\n\\x0B\\f\\r \\x1C\\x1D\\x1E\\x1F\\x85\\xA0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)
_STRIP_RE = f"^[{_WS}]+|[{_WS}]+\\z"

# A finite decimal number in plain or exponent notation.
_DECIMAL_RE = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
_WHOLE_RE = "^[+-]?[0-9]+$"

# Seconds since the epoch of 0001-01-01 and 9999-12-31T23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched."""
    return F.regexp_replace(col, _STRIP_RE, "")


def json_type(value: Column) -> Column:
    """The JSON type name of a variant value: STRING, BOOLEAN, BIGINT, DECIMAL(..), DOUBLE, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(value)


def field(payload: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when any step is missing or not an object."""
    return F.try_variant_get(payload, path, "variant")


def as_double(value: Column) -> Column:
    """A JSON value as a double.

    Numbers give their value, booleans 1.0 or 0.0, strings their value when the
    stripped text is a finite decimal number; anything else is NULL.
    """
    text = strip_text(F.try_variant_get(value, "$", "string"))
    from_text = F.when(F.regexp_like(text, F.lit(_DECIMAL_RE)), text.try_cast("double"))
    number = F.try_variant_get(value, "$", "double")
    out = F.when(json_type(value) == "STRING", from_text).otherwise(number)
    return F.when(~F.isnan(out) & (F.abs(out) < F.lit(float("inf"))), out)


def as_long(value: Column) -> Column:
    """A JSON value as a whole number.

    Numbers truncate toward zero, booleans give 1 or 0, strings count only when
    the stripped text is an optionally signed whole number; anything else is NULL.
    """
    text = strip_text(F.try_variant_get(value, "$", "string"))
    from_text = F.when(F.regexp_like(text, F.lit(_WHOLE_RE)), text.try_cast("bigint"))
    number = F.try_variant_get(value, "$", "bigint")
    return F.when(json_type(value) == "STRING", from_text).otherwise(number)


def as_text(value: Column) -> Column:
    """A JSON value as stripped text: strings as is, numbers and booleans as their text.

    Null, arrays and objects give NULL, and so does a result that is empty after stripping.
    """
    kind = json_type(value)
    scalar = ~(kind.startswith("ARRAY") | kind.startswith("OBJECT") | (kind == "VOID"))
    text = F.when(scalar, F.try_variant_get(value, "$", "string"))
    return F.nullif(strip_text(text), F.lit(""))


def as_json_text(value: Column) -> Column:
    """The received JSON value rendered as JSON text, NULL when it is missing."""
    return F.to_json(value)


def epoch_seconds(value: Column) -> Column:
    """A JSON epoch value as whole seconds, NULL unless it lies within years 1 to 9999."""
    seconds = as_long(value)
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_timestamp(value: Column) -> Column:
    """A JSON epoch value as a UTC instant, NULL when it is unusable."""
    return F.timestamp_seconds(epoch_seconds(value))


def section(payload: Column, path: str) -> Column:
    """An object section as map<string, variant>; a missing, null or non-object section is empty."""
    as_map = F.try_variant_get(payload, path, "map<string,variant>")
    return F.coalesce(as_map, F.create_map().cast("map<string,variant>"))


def is_json_object(body: Column) -> Column:
    """True when text parses as a single JSON object without repeated keys."""
    # The parser ignores what follows the first value. So the body is parsed as the
    # first item of a list, and the second item has to be the one put there.
    mark = F.md5(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == mark
    return F.coalesce(whole & F.regexp_like(body, F.lit("^[ \\t\\n\\r]*\\{")), F.lit(False))
