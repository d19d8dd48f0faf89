"""Column expressions for lines and words, shared by the text operators. White space is ASCII's."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z alone, so that the result does not depend on a Unicode version."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip_ascii(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; an empty array for a null or blank text."""
    spaced = F.lower(F.coalesce(text, F.lit("")))
    for other in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")
