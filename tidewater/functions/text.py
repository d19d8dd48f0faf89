"""Name and word expressions as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens as Java's ``String.split("\\W+")`` yields them: runs of ASCII
# letters, digits and "_", plus one leading empty token when the line starts
# with a separator before its first word character, and one empty token for an
# empty line. Trailing empty tokens are dropped, as ``split`` drops them.
ASCII_WORD_PATTERN = r"\A(?=\W+\w)|\A\z|\w+"

# Unicode-aware word tokens: runs of letters, marks, numbers and "_".
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(text).cast("long")


def utf8_length(text: Column) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(text).cast("long")


def first_token_upper(name: Column) -> Column:
    """Upper-case the whole name (full Unicode mapping, ß → SS), then cut before the first U+0020.

    Only U+0020 separates and nothing is trimmed, so a leading space gives ``""``.
    """
    return F.substring_index(F.upper(name), " ", 1)


def is_blank_name(name: Column) -> Column:
    """True for a string of one or more U+0020 spaces and nothing else."""
    return name.rlike(r"\A +\z")


def word_tokens(line: Column, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Lower-case a line (full Unicode, locale-independent) and return its word tokens.

    With the default pattern the tokens are those of ``line.toLowerCase.split("\\W+")``.
    """
    return F.regexp_extract_all(F.lower(line), F.lit(pattern), 0)
