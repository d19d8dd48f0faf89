"""Strict JSON object fields as Spark columns.

A message value is accepted as a JSON object only when it is exactly one object:
double-quoted keys and strings, nothing but JSON white space around it, no text
after the closing brace, and no NaN or Infinity. A repeated key keeps its last
value.

Spark's JSON readers stop at the end of the first value and ignore what follows,
so ``value`` is parsed as the first element of a two-element array whose second
element is a fixed sentinel object. Text after the closing brace of ``value``
breaks the array, and a value that is not an object breaks the array's element
type, so both give null. The whole check is one ``from_json`` call, evaluated in
the JVM. Each wanted field comes back as a VARIANT so that its JSON type can be
told apart (string ``"12"`` versus number ``12``, JSON null versus a missing key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key of the sentinel object appended after the value; it starts with NUL so no
# real message key collides with it.
_SENTINEL_KEY = "\u0000end"
_SENTINEL_JSON = ',{"\\u0000end":1}]'

# Reader options that make Spark's JSON parser strict.
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def strict_object(value: Column | str, fields: list[str]) -> Column:
    """Parse ``value`` as one strict JSON object and return a struct of VARIANT fields.

    The result is null when ``value`` is null or is not exactly one JSON object.
    Inside the struct, a field is SQL null when its key is absent and a VARIANT
    null when the key holds JSON ``null``.
    """
    value = F.col(value) if isinstance(value, str) else value
    members = [f"`{name}`: variant" for name in fields] + [f"`{_SENTINEL_KEY}`: int"]
    schema = f"array<struct<{', '.join(members)}>>"
    wrapped = F.from_json(F.concat(F.lit("["), value, F.lit(_SENTINEL_JSON)), schema, _STRICT_OPTIONS)
    is_one_object = (
        (F.size(wrapped) == 2)
        & (wrapped[1][_SENTINEL_KEY] == 1)
        & wrapped[0].isNotNull()
    )
    return F.when(is_one_object, wrapped[0])


#: JSON types, with numbers told apart by whether they have a fraction or an exponent.
TYPES = ["string", "integer", "float", "boolean", "null", "object", "array"]


def top_level_fields(value: Column) -> Column:
    """Every top-level field of a strict JSON object, in order, as an array of (``name``, ``type``).

    A repeated field is there each time; the array is null when ``value`` is not exactly one
    JSON object. Types are one of :data:`TYPES`. They are read from the value with all strings
    emptied, where the first character of a field's text tells its type: a VARIANT would
    lose ``1.0`` and fail for nested objects with a repeated key.
    """
    parsed = lambda text: F.from_json(F.concat(F.lit("["), text, F.lit(_SENTINEL_JSON)), "array<map<string, string>>", _STRICT_OPTIONS)
    emptied = F.regexp_replace(F.regexp_replace(value, r"\\.", ""), '"[^"]*"', '""')
    named = parsed(value)
    type_of = lambda text: (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise(number_form(text))
    )
    fields = F.zip_with(F.map_keys(named[0]), F.map_values(parsed(emptied)[0]), lambda name, text: F.struct(name.alias("name"), type_of(text).alias("type")))
    return F.when((F.size(named) == 2) & F.array_contains(F.map_keys(named[1]), _SENTINEL_KEY), fields)


def json_kind(field: Column) -> Column:
    """JSON type name of a VARIANT field: string, number, boolean, null, object or array.

    Null when the field itself is SQL null (key absent or record not an object).
    """
    return kind_of_type(F.schema_of_variant(field))


def field_as_text(value: Column, key: str) -> Column:
    """The field ``key`` of a JSON object read as text: strings decoded, other values as JSON.

    Numbers keep their token type in the text (``1.0`` stays ``1.0``, ``1e3``
    becomes ``1000.0``, integers stay integers), which a VARIANT does not: it
    stores ``1.0`` as the decimal 1. A repeated key keeps its last value.
    """
    return F.from_json(value, f"`{key}` STRING", _STRICT_OPTIONS)[key]


_INTEGER_TEXT = r"^-?[0-9]+$"


def number_form(number_text: Column) -> Column:
    """``integer`` for a JSON number written without fraction or exponent, else ``float``.

    ``number_text`` is :func:`field_as_text` of a field whose kind is ``number``.
    """
    return F.when(number_text.rlike(_INTEGER_TEXT), "integer").otherwise("float")


def string_value(field: Column) -> Column:
    """The decoded string when the field holds a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def text_of(field: Column) -> Column:
    """Text of a JSON value the way a JSON tree's ``asText`` gives it.

    A string as decoded; a number or boolean as its JSON text; JSON null as
    ``"null"``; an object or array as ``""``; SQL null when the field is absent.
    """
    return text_of_typed(field, F.schema_of_variant(field))


def integral_number(field: Column, value: Column, key: str) -> Column:
    """A JSON number with no nonzero fractional part within BIGINT range, else null.

    ``1773475953123456.0`` gives 1773475953123456; strings, booleans, JSON null and
    numbers with a fraction give null. ``field`` is ``key`` of the object in ``value``.
    Forms that a VARIANT holds as a double, such as ``1.234567890123456789e18``, are
    read again as decimals, which keep every digit.
    """
    t = F.schema_of_variant(field)
    as_decimal = F.try_variant_get(field, "$", "decimal(38,18)")
    exact = F.from_json(value, f"`{key}` DECIMAL(38,18)", _STRICT_OPTIONS)[key]
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(field, "$", "bigint"))
        .when(
            t.startswith("DECIMAL") & (as_decimal == F.floor(as_decimal)),
            as_decimal.try_cast("bigint"),
        )
        .when(t.isin("DOUBLE", "FLOAT") & (exact == F.floor(exact)), exact.try_cast("bigint"))
    )


def type_of_field(message: Column, value: Column, key: str) -> Column:
    """``schema_of_variant`` of the field ``key``, where ``message`` is :func:`strict_object` of ``value``.

    A VARIANT cannot hold an object with a repeated key and is null for it. Read as text such
    a field is still there, and its first character tells an object from an array.
    """
    nested = F.when(message.isNotNull(), field_as_text(value, key))
    return F.coalesce(
        F.schema_of_variant(message[key]),
        F.when(nested.startswith("{"), "OBJECT").when(nested.startswith("["), "ARRAY"),
    )


def json_integer(field: Column, number_text: Column) -> Column:
    """A JSON integer (no fraction, no exponent) within BIGINT range, else null.

    ``number_text`` is :func:`field_as_text` of the same field.
    """
    return F.when(
        (F.schema_of_variant(field).isin("BIGINT", "INT", "SMALLINT", "TINYINT") | F.schema_of_variant(field).startswith("DECIMAL"))
        & number_text.rlike(_INTEGER_TEXT),
        number_text.try_cast("long"),
    )


# JSON white space, a string with no escapes or control characters, and an
# integer without leading zeros: the pieces of the plain messages producers write.
_WS = "[ \\t\\n\\r]*"
_PLAIN_STRING = '("[^"\\\\\\x00-\\x1F]*")'
_PLAIN_INTEGER = "(-?(?:0|[1-9][0-9]*))"


def plain_string_pattern(key: str) -> str:
    """Regex for exactly ``{"key": "<string without escapes>"}``; group 1 is the string with its quotes."""
    return f'^{_WS}\\{{{_WS}"{key}"{_WS}:{_WS}{_PLAIN_STRING}{_WS}\\}}{_WS}\\z'


def plain_integer_pattern(key: str) -> str:
    """Regex for exactly ``{"key": <integer>}``; group 1 is the integer text."""
    return f"^{_WS}\\{{{_WS}\"{key}\"{_WS}:{_WS}{_PLAIN_INTEGER}{_WS}\\}}{_WS}\\z"


def with_field(df: DataFrame, value: str, key: str, prefix: str) -> DataFrame:
    """Add columns describing the field ``key`` of a JSON-object message in ``value``.

    * ``{prefix}_fast``: the string when ``value`` is exactly ``{"key": "<plain string>"}``;
    * ``{prefix}_msg``: otherwise, :func:`strict_object` of ``value`` (null for fast rows);
    * ``{prefix}_type``: :func:`type_of_field` of the field on the slow path.

    Each is its own projection, so the full JSON parse only runs for messages the
    regular expression does not settle. The fast path is exact: such a value is a
    strict JSON object whose field decodes to the text between the quotes.
    """
    quoted = F.regexp_extract(F.col(value), plain_string_pattern(key), 1)
    fast = F.when(quoted != "", F.substring(quoted, F.lit(2), F.length(quoted) - 2))
    out = df.withColumn(f"{prefix}_fast", fast)
    out = out.withColumn(
        f"{prefix}_msg", F.when(F.col(f"{prefix}_fast").isNull(), strict_object(F.col(value), [key]))
    )
    return out.withColumn(f"{prefix}_type", type_of_field(F.col(f"{prefix}_msg"), F.col(value), key))


def kind_of_type(type_name: Column) -> Column:
    """JSON type name from a ``schema_of_variant`` string (null stays null)."""
    t = type_name
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isNotNull(), "other")
    )


def text_of_typed(field: Column, type_name: Column) -> Column:
    """:func:`text_of` for a field whose ``schema_of_variant`` is already known."""
    kind = kind_of_type(type_name)
    return (
        F.when(kind == "string", F.try_variant_get(field, "$", "string"))
        .when(kind.isin("number", "boolean"), field.cast("string"))
        .when(kind == "null", F.lit("null"))
        .when(kind.isin("object", "array"), F.lit(""))
    )
