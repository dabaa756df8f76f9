"""Strictly typed reads of JSON values held as Spark VARIANT.

Payloads are parsed once with ``try_parse_json`` (invalid text becomes null) and
fields are read with ``variant_get``. The VARIANT keeps the JSON literal's kind:
``12`` is BIGINT, ``12.0`` a DECIMAL, ``"12"`` a STRING, so a field whose JSON type
is wrong reads as null instead of being coerced. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column) -> Column:
    """Parse text that is exactly one JSON value into a VARIANT, else null.

    ``try_parse_json`` stops after the first value and ignores what follows. Parsed as the
    first of two array elements, the second a hash of the text, a text with anything before
    or after its value gives another array. An object that repeats a key keeps the last
    value where the session allows repeated keys, as ``read_feed_pages`` sees to.
    """
    mark = F.xxhash64(text)
    parts = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))),
                              "$", "array<variant>")
    # The lambda names the parsed array, so that the text is parsed once.
    return F.get(F.transform(F.array(parts), lambda p: F.when(
        (F.size(p) == 2) & (F.try_variant_get(F.get(p, 1), "$", "bigint") == mark), F.get(p, 0))), 0)


def json_member(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as a VARIANT; null when absent or not an object."""
    return F.try_variant_get(value, f"$['{key}']", "variant")


def json_kind(value: Column) -> Column:
    """The JSON kind of a VARIANT as Spark names it: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True when the VARIANT holds JSON null (as opposed to a missing member)."""
    return F.is_variant_null(value)


def is_number(value: Column) -> Column:
    kind = json_kind(value)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def as_integer(value: Column, bits: int = 64) -> Column:
    """An integer literal within ``bits`` bits, else null (text, fractions and overflow)."""
    target = "bigint" if bits == 64 else "int"
    return F.when(json_kind(value) == "BIGINT", F.try_variant_get(value, "$", target))


def as_number(value: Column) -> Column:
    """Any JSON number as a double, else null."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def as_boolean(value: Column) -> Column:
    return F.when(json_kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_string(value: Column) -> Column:
    return F.when(json_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def has_kind(value: Column, kind: str) -> Column:
    """True when the VARIANT holds a value of the column kind named by ``kind``
    (integer, integer32, number, boolean, string), false for other non-null values."""
    readers = {
        "integer": lambda v: as_integer(v, 64),
        "integer32": lambda v: as_integer(v, 32),
        "number": as_number,
        "boolean": as_boolean,
        "string": as_string,
    }
    return readers[kind](value).isNotNull()


def typed(value: Column, kind: str) -> Column:
    """Read a VARIANT as the column kind ``kind``; wrong kinds give null."""
    if kind == "integer":
        return as_integer(value, 64)
    if kind == "integer32":
        return as_integer(value, 32)
    if kind == "number":
        return as_number(value)
    if kind == "boolean":
        return as_boolean(value)
    if kind == "string":
        return as_string(value)
    raise ValueError(f"unknown kind {kind!r}")
