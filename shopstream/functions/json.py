"""Decoding of posted JSON bodies into typed columns.

A body is parsed once with ``from_json`` against a fixed schema: every field
is text (a JSON number gives its decimal text), ``mid`` is kept as a VARIANT
so that its JSON type can be checked, and a corrupt-record column flags text
that is not valid JSON.  Field names match exactly, unknown fields are
ignored and a missing field or JSON null gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

# Fields of a launch (startup) message, in record order.
LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
# Fields of an action (event) message, in record order.
ACTION_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")

# A JSON object: optional leading whitespace, then an opening brace.
OBJECT_START = r"^[ \t\r\n]*\{"
OBJECT_END = r"\}[ \t\r\n]*\z"
# A number that a double may not hold, and all that can stand before one: the number of ``mid``, whose
# type counts, strings, elements of arrays, short numbers, numbers with an exponent, and the rest.
LONG_NUMBER = r"[0-9.]{16}"
BEFORE_LONG_NUMBER = (
    r'\G((?:"mid"\s*+:\s*+-?[0-9.eE+-]++|"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?<!:\s{0,9})-?[0-9.eE+-]++'
    r'|-?[0-9.]{1,15}+(?![0-9.])(?:[eE][0-9+-]++)?+|-?[0-9.]++[eE][0-9+-]++)*+)'
)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def body_schema(fields: Sequence[str]) -> T.StructType:
    out = []
    for name in fields:
        kind = T.VariantType() if name == "mid" else T.StringType()
        out.append(T.StructField(name, kind))
    out.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(out)


def exact_numbers(body: Column) -> Column:
    """The body with quotes around long numbers, so that their digits are not rounded to a double."""
    quoted = F.regexp_replace(body, BEFORE_LONG_NUMBER + r"(-?[0-9.]{16,}+)", r'$1"$2"')
    return F.when(body.rlike(LONG_NUMBER), quoted).otherwise(body)


def parse_body(body: Column, fields: Sequence[str]) -> Column:
    """Struct of the named fields of a JSON body (see module docstring)."""
    return F.from_json(exact_numbers(body), body_schema(fields), STRICT | {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def is_object(body: Column, parsed: Column) -> Column:
    """True when the body is valid JSON whose top level is an object."""
    return (
        body.isNotNull()
        & body.rlike(OBJECT_START)
        & body.rlike(OBJECT_END)
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
        & parsed.isNotNull()
        & parsed.getField(CORRUPT).isNull()
    )


def string_mid(parsed: Column) -> Column:
    """The ``mid`` field when it is a JSON string, else null."""
    mid = parsed.getField("mid")
    return F.when(F.schema_of_variant(mid) == F.lit("STRING"), F.variant_get(mid, "$", "string"))


def field_text(parsed: Column, name: str) -> Column:
    if name == "mid":
        return string_mid(parsed)
    return parsed.getField(name)
