"""Helpers over Spark variants produced by ``try_parse_json``.

A parsed event is held as ``map<string, variant>``: one entry per top-level key, a repeated key
holding its last value.  Variants sort object keys, so document order comes separately from
``json_object_keys`` over the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP_TYPE = "map<string,variant>"


def variant_type(value: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), ARRAY<...> or OBJECT<...>."""
    return F.schema_of_variant(value)


def is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def is_json_number(value: Column) -> Column:
    return is_number_type(variant_type(value))


def is_json_string(value: Column) -> Column:
    return variant_type(value) == "STRING"


def is_json_boolean(value: Column) -> Column:
    return variant_type(value) == "BOOLEAN"


def json_type_name(value: Column) -> Column:
    """The JSON type of a variant value: string, number, boolean, null, array or object."""
    t = variant_type(value)
    return (F.when(t == "STRING", "string")
            .when((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"), "number")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object"))


def as_string(value: Column) -> Column:
    return F.variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.variant_get(value, "$", "double")


def as_boolean(value: Column) -> Column:
    return F.variant_get(value, "$", "boolean")


def number_truncated_to_long(value: Column, t: Column | None = None) -> Column:
    """A JSON number with its fraction dropped toward zero, as a 64-bit integer.

    Null when the number is not finite or lies outside the 64-bit range.  Integers are exact,
    decimals are cut on their exact text, doubles (exponent notation) are cut in binary.  ``t`` is
    the value's variant type when already known.
    """
    t = variant_type(value) if t is None else t
    dbl = F.try_variant_get(value, "$", "double")
    whole_text = F.regexp_extract(F.try_variant_get(value, "$", "string"), r"^-?[0-9]+", 0)
    return (F.when(t == "BIGINT", F.try_variant_get(value, "$", "bigint"))
            .when(t == "DOUBLE",
                  F.when((dbl >= F.lit(-2.0**63)) & (dbl < F.lit(2.0**63)), dbl.cast("long")))
            .when(t.startswith("DECIMAL"), whole_text.try_cast("long")))


def keys_in_document_order(text: Column) -> Column:
    """Top-level keys of a JSON object text, in document order, each once (first occurrence)."""
    return F.array_distinct(F.json_object_keys(text))


def typed_entries(obj: Column) -> Column:
    """The object's entries as array<struct<k, t, v>>: key, variant type name and value, with the
    type computed once per entry."""
    return F.transform(F.map_entries(obj), lambda e: F.struct(
        e["key"].alias("k"), variant_type(e["value"]).alias("t"), e["value"].alias("v")))


def needs_written_text(value: Column) -> Column:
    """Whether a number's text may differ from how its value prints (``5.0``, ``1e3``, ``-0``)."""
    t = variant_type(value)
    return F.coalesce(is_number_type(t) & ((t != "BIGINT") | (F.try_variant_get(value, "$", "bigint") == 0)), F.lit(False))


def numbers_as_written(text: Column) -> Column:
    """The top-level entries of a JSON object text with every number held as a string, spelled as in the text."""
    pieces = F.regexp_extract_all(text, F.lit(r'''(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'''), 0)
    quoted = F.transform(pieces, lambda piece: F.when(piece.startswith('"'), piece).otherwise(F.regexp_replace(piece, "-?[0-9][0-9.eE+-]*", '"$0"')))
    return F.try_parse_json(F.array_join(quoted, "")).try_cast(OBJECT_MAP_TYPE)
