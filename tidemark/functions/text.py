"""Text helpers: byte decoding, whitespace tokenising, lengths, first-character classes."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_utf8(body: Column | str) -> Column:
    """Bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_c(body).cast("string"))


def is_utf8(body: Column | str) -> Column:
    return F.is_valid_utf8(_c(body).cast("string"))


def lines(text: Column | str) -> Column:
    """The text split at every ``\\n`` (a ``\\r`` stays in its line); null text gives null."""
    return F.split(_c(text), "\n", -1)


def line_tokens(line: Column) -> Column:
    """Tokens of one line split at single spaces (U+0020).

    Trailing spaces are dropped first; leading and repeated spaces give empty tokens.  An empty
    line gives one empty token and a line of spaces gives none.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def string_length(col: Column | str, dtype: DataType | None = None,
                  utf16: bool = False) -> Column:
    """Length of a primitive value rendered as text; null gives 0.

    Counts Unicode code points, or UTF-16 code units with ``utf16=True``.  ``dtype``, when
    given, is checked: arrays, maps, structs and binaries are rejected.
    """
    if dtype is not None and isinstance(dtype, (ArrayType, MapType, StructType, BinaryType)):
        raise TypeError(f"string_length takes a primitive column, not {dtype.simpleString()}")
    text = _c(col).cast("string")
    if utf16:
        n = F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
    else:
        n = F.char_length(text)
    return F.coalesce(n, F.lit(0)).cast("int")


def register_string_length(spark: SparkSession, name: str = "string_length") -> None:
    """Expose :func:`string_length` to SQL as ``name(x)``.

    The function is a SQL macro-like temporary function over built-ins, so it stays in the JVM
    and inside whole-stage code generation.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS INT "
              "RETURN coalesce(char_length(x), 0)")


def first_char_class(body: Column | str, exclusive: bool = False) -> Column:
    """``letter`` when the first byte is ``a``..``z``, ``number`` when ``0``..``9``, else null.

    With ``exclusive`` the range ends (``a``, ``z``, ``0``, ``9``) are also left unclassified.
    An empty body gives null.
    """
    b = _c(body).cast("binary")
    first = F.when(F.octet_length(b) > 0,
                   F.conv(F.hex(F.substring(b, 1, 1)), 16, 10).cast("int"))
    lo_a, hi_z, lo_0, hi_9 = ord("a"), ord("z"), ord("0"), ord("9")
    if exclusive:
        letter = (first > lo_a) & (first < hi_z)
        number = (first > lo_0) & (first < hi_9)
    else:
        letter = first.between(lo_a, hi_z)
        number = first.between(lo_0, hi_9)
    return F.when(letter, F.lit("letter")).when(number, F.lit("number"))

