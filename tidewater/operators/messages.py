"""Decode and classify the four kinds of topic message.

Each function takes a topic DataFrame and returns it with decoded columns and a
``reason`` column that is null for an accepted record and names the first
rejection rule that applies otherwise. All of it is narrow (no shuffle) and runs
in the JVM.

Messages in the plain form producers write (``{"name": "..."}`` with no escapes)
are settled by one regular expression; only the rest go through the strict JSON
parse of :func:`tidewater.functions.json.strict_object`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import clock, text
from tidewater.functions.json import (
    integral_number,
    field_as_text,
    json_integer,
    kind_of_type,
    number_form,
    plain_integer_pattern,
    string_value,
    strict_object,
    text_of_typed,
    type_of_field,
    with_field,
)

_HELPERS = ["_f_fast", "_f_msg", "_f_type"]


def time_field(topic: DataFrame) -> DataFrame:
    """Add ``time`` (the string under key ``time``, untrimmed) and its ``reason`` when absent.

    Reasons, first that applies: ``null_value``, ``bad_json``, ``missing_field``,
    ``not_string`` (JSON null, a number or any other non-string).
    """
    df = with_field(topic, "value", "time", "_f")
    slow_time = F.when(F.col("_f_type") == "STRING", F.try_variant_get(F.col("_f_msg")["time"], "$", "string"))
    df = df.withColumn("time", F.coalesce(F.col("_f_fast"), slow_time))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_f_fast").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_f_msg").isNull(), F.lit("bad_json"))
        .when(F.col("_f_type").isNull(), F.lit("missing_field"))
        .when(F.col("time").isNull(), F.lit("not_string"))
    )
    return df.withColumn("reason", reason).drop(*_HELPERS)


def time_messages(topic: DataFrame) -> DataFrame:
    """Add ``time``, ``usecs`` and ``reason`` for time messages.

    Accepted: a strict JSON object whose ``time`` is a string of the accepted
    ISO-8601 UTC form naming a real date and time. Further reasons after those of
    :func:`time_field`: ``bad_format`` and ``bad_date``.
    """
    fields = time_field(topic)
    return fields.withColumn("usecs", clock.iso_to_usecs(F.col("time"))).withColumn(
        "reason", F.coalesce(F.col("reason"), clock.iso_reject_reason(F.col("time"), F.col("usecs")))
    )


def name_field(topic: DataFrame) -> DataFrame:
    """Add ``kind`` (JSON type of ``name``) and ``name_text`` (its text as a JSON tree gives it).

    Both are null when the record is not a strict JSON object or has no ``name`` key.
    """
    df = with_field(topic, "value", "name", "_f")
    kind = F.when(F.col("_f_fast").isNotNull(), F.lit("string")).otherwise(kind_of_type(F.col("_f_type")))
    df = df.withColumn("kind", kind)
    # Numbers and booleans read as their JSON text; a number keeps its token type
    # (1.0 stays "1.0"), as a JSON tree's asText renders it.
    scalar_text = F.when(F.col("kind").isin("number", "boolean"), field_as_text(F.col("value"), "name"))
    name_text = F.coalesce(
        F.col("_f_fast"), scalar_text, text_of_typed(F.col("_f_msg")["name"], F.col("_f_type"))
    )
    df = df.withColumn("name_text", name_text)
    return df.withColumn("_is_object", F.col("_f_fast").isNotNull() | F.col("_f_msg").isNotNull()).drop(*_HELPERS)


def name_messages(topic: DataFrame) -> DataFrame:
    """Add ``firstname``, ``length`` (UTF-16 units) and ``reason`` for name messages.

    Reasons, first that applies: ``null_value``, ``bad_json``, ``missing_field``,
    ``blank_name`` (a string of U+0020 spaces only). Any other JSON type of
    ``name`` is accepted and read as text.
    """
    fields = name_field(topic)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.col("kind").isNull(), F.lit("missing_field"))
        .when((F.col("kind") == "string") & text.is_blank_name(F.col("name_text")), F.lit("blank_name"))
    )
    staged = fields.withColumn("reason", reason).drop("_is_object")
    accepted = F.col("reason").isNull()
    staged = staged.withColumn("firstname", F.when(accepted, text.first_token_upper(F.col("name_text"))))
    return staged.withColumn("length", text.utf16_length(F.col("firstname")))


def usecs_messages(topic: DataFrame) -> DataFrame:
    """Add ``usecs`` (integral JSON number within BIGINT range, else null) and ``form``.

    ``form`` is one of ``null_value``, ``bad_json``, ``missing``, ``integer``,
    ``float``, ``string``, ``null`` and ``other``.
    """
    pattern = plain_integer_pattern("usecs")
    value = F.col("value")
    digits = F.regexp_extract(value, pattern, 1)
    df = topic.withColumn("_f_fast", F.when(digits != "", digits))
    df = df.withColumn("_f_msg", F.when(F.col("_f_fast").isNull(), strict_object(value, ["usecs"])))
    field = F.col("_f_msg")["usecs"]
    df = df.withColumn("_f_type", type_of_field(F.col("_f_msg"), value, "usecs"))
    df = df.withColumn("_f_text", F.when(F.col("_f_type").isNotNull(), field_as_text(value, "usecs")))
    kind = kind_of_type(F.col("_f_type"))
    form = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.col("_f_fast").isNotNull(), F.lit("integer"))
        .when(F.col("_f_msg").isNull(), F.lit("bad_json"))
        .when(F.col("_f_type").isNull(), F.lit("missing"))
        .when(kind == "number", number_form(F.col("_f_text")))
        .when(kind.isin("string", "null"), kind)
        .otherwise(F.lit("other"))
    )
    usecs = F.when(F.col("_f_fast").isNotNull(), F.col("_f_fast").try_cast("long")).otherwise(integral_number(field, value, "usecs"))
    return df.withColumn("usecs", usecs).withColumn("form", form).drop(*_HELPERS, "_f_text")


# The first-name job's compact output, {"firstname":"...","totalchars":n}.
_FIRSTNAME_PLAIN = (
    r'\A\{"firstname":"([^"\\\x00-\x1F]*)","totalchars":(-?(?:0|[1-9][0-9]*))\}\z'
)


def firstname_messages(topic: DataFrame) -> DataFrame:
    """Add ``firstname`` (a JSON string, else null) and ``totalchars`` (a JSON integer, else null)."""
    value = F.col("value")
    plain = value.rlike(_FIRSTNAME_PLAIN)
    df = topic.withColumn(
        "_f_fast",
        F.when(
            plain,
            F.struct(
                F.regexp_extract(value, _FIRSTNAME_PLAIN, 1).alias("firstname"),
                F.regexp_extract(value, _FIRSTNAME_PLAIN, 2).try_cast("long").alias("totalchars"),
            ),
        ),
    )
    df = df.withColumn("_f_msg", F.when(F.col("_f_fast").isNull(), strict_object(value, ["firstname", "totalchars"])))
    df = df.withColumn(
        "_f_text", F.when(F.col("_f_msg")["totalchars"].isNotNull(), field_as_text(value, "totalchars"))
    )
    return (
        df.withColumn("firstname", F.coalesce(F.col("_f_fast.firstname"), string_value(F.col("_f_msg")["firstname"])))
        .withColumn(
            "totalchars",
            F.when(F.col("_f_fast").isNotNull(), F.col("_f_fast.totalchars")).otherwise(
                json_integer(F.col("_f_msg")["totalchars"], F.col("_f_text"))
            ),
        )
        .drop("_f_fast", "_f_msg", "_f_text")
    )
