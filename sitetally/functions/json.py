"""Typed access to JSON fields held as variants.

``from_json`` would turn the number 10001 into the text '10001'; the reporting payloads rely on the
difference (a numeric facility code is treated as missing), so fields are read from a parsed
VARIANT and their JSON type is checked with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def object_fields(text: Column | str, *names: str) -> Column:
    """Struct of the named fields of a JSON object as variants; NULL for malformed text and other JSON values.

    Of a repeated key the last one counts, as in most JSON readers. The object is read as the one
    element of an array, so that text behind it is noticed.
    """
    t = F.col(text) if isinstance(text, str) else text
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<struct<{', '.join(f'{n}: variant' for n in names)}>>", strict)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def is_object(text: Column | str) -> Column:
    """True if a text is a JSON object, however large it is and even if it repeats a key."""
    return F.json_object_keys(text).isNotNull()


def string_value(v: Column) -> Column:
    """A variant's value when it is a JSON string; numbers, booleans, null and absent fields give NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def plain_text(v: Column) -> Column:
    """A variant's value as text, whatever its type; NULL for objects and arrays."""
    return F.try_variant_get(v, "$", "string")


def integral_value(v: Column) -> Column:
    """A variant as bigint when it is a whole JSON number or a string of digits, and fits; else NULL."""
    kind = F.schema_of_variant(v)
    number, text = F.try_variant_get(v, "$", "bigint"), plain_text(v)
    double = F.try_variant_get(v, "$", "double")
    return (
        F.when(kind.isin(*INTEGRAL_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), number)
        .when(kind.isin("DOUBLE", "FLOAT") & (double == F.floor(double)), number)
        .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    )
