"""JSON decoding with exact type checks.

Message values are parsed once into a VARIANT.  Field types are read from the
variant itself, so a number sent as a string, a float where an integer is
required, or a null are told apart instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of the JSON kinds, as reported by schema_of_variant.
INTEGER_KIND = "BIGINT"
STRING_KIND = "STRING"
NULL_KIND = "VOID"

# The four whitespace characters JSON allows around values: space, tab, CR, LF.
JSON_WHITESPACE = " \t\r\n"

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


def utf8_text(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(binary: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.is_valid_utf8(col.cast("string"))


def parse_object(text: Column) -> Column:
    """Parse text holding exactly one JSON object into a VARIANT, else null.

    Leading and trailing JSON whitespace are allowed.  The parser ignores what
    follows the first value, so the text is parsed as an array element and as
    a member of an object: only a single value closes both.  An object that
    repeats a key is ambiguous and gives null.
    """
    trimmed = F.trim(text, F.lit(JSON_WHITESPACE))
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    as_element = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")))
    return F.when(looks_like_object & as_element.isNotNull(), F.variant_get(as_member, "$.v", "variant"))


def parse_object_bytes(binary: Column | str) -> Column:
    """Parse a UTF-8 JSON object from bytes; invalid UTF-8 gives null."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.when(is_utf8(col), parse_object(col.cast("string")))


def kind(doc: Column, path: str) -> Column:
    """Variant type name at a JSON path (null when the path is absent)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_number_kind(k: Column) -> Column:
    return (k == INTEGER_KIND) | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")


def get_int(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer in 64-bit range, else null."""
    return F.when(kind(doc, path) == INTEGER_KIND, F.variant_get(doc, path, "long"))


def large_integer(text: Column, name: Column) -> Column:
    """The digits of the field ``name`` when it is an integer of 19 digits or more in the message's ``text``, else null.

    A VARIANT holds integers beyond 64 bits as decimals or doubles, like
    fractions, so only the text tells which they were.
    """
    field = F.lit(r'"((?:[^"\\]|\\.)*)"\s*:\s*(-?[0-9]{19,})\s*[,}]')
    found = [F.regexp_extract_all(text, field, F.lit(group)) for group in (1, 2)]
    return F.when(text.rlike("[0-9]{19}"), F.get(found[1], F.array_position(found[0], name).cast("int") - 1))


def get_string(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(kind(doc, path) == STRING_KIND, F.variant_get(doc, path, "string"))


def get_number(doc: Column, path: str) -> Column:
    """The value at ``path`` as double when it is a JSON number, else null."""
    return F.when(is_number_kind(kind(doc, path)), F.variant_get(doc, path, "double"))


def is_object(doc: Column, path: str) -> Column:
    return kind(doc, path).startswith("OBJECT")


def is_array(doc: Column, path: str) -> Column:
    return kind(doc, path).startswith("ARRAY")


def is_present(doc: Column, path: str) -> Column:
    """True when the key exists, even if its value is JSON null."""
    return kind(doc, path).isNotNull()


def string_elements(doc: Column, path: str) -> Column:
    """String elements of a JSON array at ``path``; other elements are dropped."""
    items = F.variant_get(doc, path, "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == STRING_KIND)
    return F.transform(strings, lambda x: F.variant_get(x, "$", "string"))


def number_map(doc: Column, path: str) -> Column:
    """An object at ``path`` as map<string, variant> (null when not an object)."""
    return F.when(is_object(doc, path), F.variant_get(doc, path, "map<string,variant>"))
