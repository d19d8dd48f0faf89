"""ISO-8601 UTC text, timestamps and epoch microseconds as Spark columns.

Nothing here reads the session time zone: the date of a time text becomes a DATE
(``try_to_date`` then ``unix_date``, both zone-free), the time of day is integer
arithmetic, and formatting splits epoch microseconds into a DATE and a time of
day, so results are the same in every session zone.

Two rules shape the expressions. Every sub-expression is total (``try_`` forms,
no casts of unchecked text), because Spark may evaluate shared sub-expressions
before the condition that guards them. And each function refers to its input
only a few times, because nesting these functions (or letting the optimizer
inline one into a pushed-down filter) copies the input expression at every
reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted time text: four-digit year; month, day, hour, minute and second of
# one or two digits; an optional fraction of 1 to 6 digits; a final Z. T and Z in
# either case.
ISO_UTC_PATTERN = (
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?[Zz]\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_iso_utc_text(text: Column) -> Column:
    """True when ``text`` has the accepted ISO-8601 UTC layout (fields not range-checked)."""
    return text.rlike(ISO_UTC_PATTERN)


def iso_to_usecs(text: Column) -> Column:
    """Epoch microseconds of an ISO-8601 UTC text, or null when the text is not accepted.

    A missing fraction is read as zero and a short one is right-padded, so
    ``...09.4Z`` is 400000 microseconds past the second. The date must exist
    (no February 30, no month 13, no year 0) and the time must be below 24:00:00.
    """
    halves = F.split(F.when(is_iso_utc_text(text), text), "[Tt]", 2)
    day_number = F.unix_date(F.try_to_date(F.try_element_at(halves, F.lit(1)), "yyyy-M-d"))
    clock = F.split(F.try_element_at(halves, F.lit(2)), "[:.Zz]", -1)
    hour = F.try_element_at(clock, F.lit(1)).try_cast("long")
    minute = F.try_element_at(clock, F.lit(2)).try_cast("long")
    second = F.try_element_at(clock, F.lit(3)).try_cast("long")
    fraction = F.when(F.size(clock) == 5, F.try_element_at(clock, F.lit(4))).otherwise(F.lit(""))
    micros = (
        day_number.cast("long") * MICROS_PER_DAY
        + hour * MICROS_PER_HOUR
        + minute * MICROS_PER_MINUTE
        + second * MICROS_PER_SECOND
        + F.rpad(fraction, 6, "0").try_cast("long")
    )
    return F.when((hour < 24) & (minute < 60) & (second < 60) & ~text.startswith("0000"), micros)


# As the accepted form, but with a fraction of any length and a UTC offset in place of Z.
_ISO_OFFSET_PATTERN = r"\A([^.]*?)(\.[0-9]+)?([Zz]|[+-][0-9]{2}(?::[0-9]{2})?)\z"


def lenient_iso_to_usecs(text: Column) -> Column:
    """Epoch microseconds of an ISO-8601 text with a ``Z`` or a UTC offset of at most 14:00, or null.

    Spaces around the text don't matter, and a fraction beyond microseconds is cut.
    """
    trimmed = F.btrim(text, F.lit(" "))
    part = lambda i: F.regexp_extract(trimmed, _ISO_OFFSET_PATTERN, i)
    offset = part(3)
    hours = F.coalesce(F.substring(offset, 2, 2).try_cast("long"), F.lit(0))
    minutes = F.coalesce(F.substring(offset, 5, 2).try_cast("long"), F.lit(0))
    ahead = F.when(offset.startswith("-"), -1).otherwise(1) * (hours * MICROS_PER_HOUR + minutes * MICROS_PER_MINUTE)
    possible = (offset != "") & (minutes < 60) & (hours * 60 + minutes <= 14 * 60)
    usecs = iso_to_usecs(F.concat(part(1), F.substring(part(2), 1, 7), F.lit("Z")))
    return F.when(possible, usecs - ahead)


def iso_reject_reason(text: Column, usecs: Column) -> Column:
    """``bad_format`` or ``bad_date`` for a time text that is not accepted, else null.

    ``usecs`` is the column holding ``iso_to_usecs(text)``.
    """
    return F.when(~is_iso_utc_text(text), F.lit("bad_format")).when(usecs.isNull(), F.lit("bad_date"))


def timestamp_to_usecs(ts: Column) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z of a TIMESTAMP, exact at every magnitude."""
    return F.unix_micros(ts)


def usecs_to_timestamp(usecs: Column) -> Column:
    """The TIMESTAMP (an instant) of epoch microseconds."""
    return F.timestamp_micros(usecs)


def _floor_quotient(value: Column, divisor: int) -> Column:
    """Floor of ``value / divisor`` for ``0 <= value < 2**53`` (exact in DOUBLE)."""
    return F.floor(value / F.lit(float(divisor))).cast("long")


def usecs_to_iso(usecs: Column) -> Column:
    """Epoch microseconds as ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, six fraction digits.

    Exact before 1970 and far into the future: the day number is an exact decimal
    quotient, and the time-of-day parts are quotients of values below 2**53.
    """
    time_of_day = F.pmod(usecs.cast("long"), F.lit(MICROS_PER_DAY))
    day_number = ((usecs.cast("decimal(20,0)") - time_of_day) / F.lit(MICROS_PER_DAY)).cast("long")
    date = F.date_add(F.lit("1970-01-01").cast("date"), day_number.cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        date.cast("string"),
        F.lit("T"),
        two(_floor_quotient(time_of_day, MICROS_PER_HOUR)),
        F.lit(":"),
        two(F.pmod(_floor_quotient(time_of_day, MICROS_PER_MINUTE), F.lit(60))),
        F.lit(":"),
        two(F.pmod(_floor_quotient(time_of_day, MICROS_PER_SECOND), F.lit(60))),
        F.lit("."),
        F.lpad(F.pmod(time_of_day, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"),
        F.lit("Z"),
    )


def usecs_to_date(usecs: Column) -> Column:
    """The UTC calendar date of epoch microseconds, as a DATE."""
    time_of_day = F.pmod(usecs.cast("long"), F.lit(MICROS_PER_DAY))
    day_number = ((usecs.cast("decimal(20,0)") - time_of_day) / F.lit(MICROS_PER_DAY)).cast("long")
    return F.date_add(F.lit("1970-01-01").cast("date"), day_number.cast("int"))


def timestamp_to_iso(ts: Column) -> Column:
    """A TIMESTAMP as ISO-8601 UTC text with six fraction digits."""
    return usecs_to_iso(timestamp_to_usecs(ts))
