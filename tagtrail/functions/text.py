"""Column expressions for strings."""

from functools import cache
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    length,
    lit,
    repeat,
    split,
    substr,
    substring,
    transform,
    when,
)

# Placeholder for a location or chip ID that the reader did not report.
ABSENT = "ABSENT"

# Escape prefix for characters that a sink cannot store. U+FDD0 is a Unicode noncharacter reserved for internal use.
_ESCAPE = "\ufdd0"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_non_empty(name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return col(name).isNotNull() & (col(name) != "")


def is_known(name: str) -> Column:
    """Check whether a string column is non-empty and not the `ABSENT` placeholder."""
    return is_non_empty(name) & (col(name) != ABSENT)


@cache
def or_absent(name: str) -> Column:
    """Replace null or empty values in a string column with the `ABSENT` placeholder."""
    return when(col(name) != "", col(name)).otherwise(ABSENT)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. Unlike a cast, this rejects padding, 'NaN' and '1d'."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_pad(number: Column, width: Column) -> Column:
    """Left-pad a number with zeros to at least `width` digits. Unlike `lpad`, this never truncates."""
    digits = number.cast("string")
    return concat(repeat(lit("0"), width - length(digits)), digits)


@cache
def escaped(name: str, characters: str) -> Column:
    """Escape `characters` and the escape character itself, encoding each as the escape character plus a letter."""
    special_chars = _ESCAPE + characters

    def escape_char(char: Column) -> Column:
        position = F.position(char, lit(special_chars))
        letter = substring(lit(ascii_letters), position, 1)
        return when(position > 0, concat(lit(_ESCAPE), letter)).otherwise(char)

    pattern = "[" + "".join(rf"\x{{{ord(char):X}}}" for char in special_chars) + "]"
    escaped_text = array_join(transform(split(name, ""), escape_char), "")
    return when(col(name).rlike(pattern), escaped_text).otherwise(col(name))


@cache
def unescaped(name: str, characters: str) -> Column:
    """Unescape a string column produced by `escaped`."""
    special_chars = _ESCAPE + characters

    def unescape_part(part: Column, index: Column) -> Column:
        char = substring(
            lit(special_chars), F.position(left(part, lit(1)), lit(ascii_letters)), 1
        )
        return when(index > 0, concat(char, substr(part, lit(2)))).otherwise(part)

    parts = split(name, f"{_ESCAPE}(?=[{ascii_letters[: len(special_chars)]}])")
    return when(
        col(name).contains(_ESCAPE), array_join(transform(parts, unescape_part), "")
    ).otherwise(col(name))


def split_lines(text: Column) -> Column:
    """Split text on LF and CRLF line endings."""
    return split(text, r"\r?\n")
