"""JSON checks on top of Spark's VARIANT type.

Documents are parsed with an explicit schema whose fields are VARIANT
(``from_json(text, "database VARIANT, ts VARIANT, ...")``): only the named
fields are materialised, the rest of the document is skipped, and
``schema_of_variant`` on a field then tells a JSON string from a number,
which parsing into STRING cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Only what the JSON standard allows.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: key of the element that closes a parsed text
MARKER = "__end_of_text__"
_CLOSING = f',{{"{MARKER}":1}}]'


def parse_fields(text, fields) -> Column:
    """Parse text that should be one JSON object, keeping the named ``fields`` as VARIANT values.

    The parser stops at the end of a value and ignores what follows. The text
    is therefore parsed as the first of two array elements, so that blank
    text, a second object or anything behind the object shows. The second
    element carries a marker, without which the text closed the array itself.
    See ``is_object``.
    """
    schema = "ARRAY<STRUCT<" + ", ".join(f"`{f}`: VARIANT" for f in [*fields, MARKER]) + ">>"
    return F.from_json(F.concat(F.lit("["), _col(text), F.lit(_CLOSING)), schema, STRICT)


def is_object(parsed) -> Column:
    """Whether the text behind ``parse_fields`` was exactly one JSON object."""
    p = _col(parsed)
    return F.coalesce((F.size(p) == 2) & F.get(p, 0).isNotNull() & F.get(p, 1)[MARKER].isNotNull(), F.lit(False))


def kind(value) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(..), DOUBLE, VOID (JSON null), ..."""
    return F.schema_of_variant(_col(value))


def as_string(value) -> Column:
    """The value when it is a JSON string, else null."""
    v = _col(value)
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string"))


def as_integral(value) -> Column:
    """The value when it is an integral JSON number within 64 bits, else null."""
    v = _col(value)
    return F.when(kind(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def sole_value(text) -> Column:
    """Parse text that holds one JSON value, and nothing else, into a VARIANT; other text gives null."""
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(_CLOSING)))
    alone = F.variant_get(both, f"$[1].{MARKER}", "variant").isNotNull() & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(both, "$[0]", "variant"))


def is_object_text(text) -> Column:
    """True when the first non-blank character of ``text`` opens a JSON object."""
    return _col(text).rlike(r"^[ \t\r\n]*\{")


def field_kind(variant, path: str) -> Column:
    """Type name of a field: STRING, BIGINT, DECIMAL(..), DOUBLE, VOID (JSON null), ...; null when absent."""
    return F.schema_of_variant(F.variant_get(_col(variant), path, "variant"))


def string_field(variant, path: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    v = _col(variant)
    return F.when(field_kind(v, path) == "STRING", F.variant_get(v, path, "string"))

