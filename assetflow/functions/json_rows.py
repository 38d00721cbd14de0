"""Strict JSON field checks and typed extraction, all JVM-side.

Text is parsed with ``try_parse_json`` into a VARIANT, which follows the JSON
grammar exactly: single quotes, a byte-order mark, NaN, duplicate fields or a
truncated document give null. ``schema_of_variant`` then tells the JSON type of
a field, so a quoted number ("12") is a string and 12.0 is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def parse(text: Column) -> Column:
    """Parse JSON text to a VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def field(doc: Column, name: str) -> Column:
    """The field ``name`` of a parsed object as a VARIANT (SQL null if absent)."""
    return F.variant_get(doc, f"$.{name}", "variant")


def field_type(doc: Column, name: str) -> Column:
    """JSON type name of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID
    (a JSON null), OBJECT<...>, ARRAY<...>; SQL null when the field is absent."""
    return F.schema_of_variant(field(doc, name))


def is_integer(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name).isin(*INTEGER_TYPES), F.lit(False))


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name) == F.lit("STRING"), F.lit(False))


def is_number(doc: Column, name: str) -> Column:
    t = field_type(doc, name)
    return F.coalesce(t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_null_or(doc: Column, name: str, check) -> Column:
    """True when the field is a JSON null, absent, or passes ``check``."""
    t = field_type(doc, name)
    return F.coalesce(t == F.lit("VOID"), F.lit(True)) | check(doc, name)


def get(doc: Column, name: str, sql_type: str) -> Column:
    """Typed value of a field (null for a JSON null, an absent field or a
    value that does not convert)."""
    return F.try_variant_get(doc, f"$.{name}", sql_type)


KIND_CHECKS = {
    "int": is_integer,
    "string": is_string,
    "number": is_number,
}
KIND_SQL_TYPES = {"int": "bigint", "string": "string", "number": "double"}
