"""Canonical text of typed values for bulk-load files.

Every value becomes the text a bulk loader reads back unchanged: NULL is
``\\N``; booleans and one-byte binaries are ``1``/``0``; longer binaries are
lower-case hex; timestamps drop fractions; text escapes backslash, tab,
newline and carriage return exactly once and is never trimmed or quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"


def escape_text(c: Column) -> Column:
    """Backslash, tab, newline and carriage return as two-character escapes."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def float_text(c: Column) -> Column:
    """Shortest decimal that reads back exactly, always with a fractional digit
    (``3000.0``); NaN and infinities as ``nan``, ``inf``, ``-inf``."""
    plain = c.cast("string")
    # Spark writes magnitudes outside [1e-3, 1e7) in E notation; move the point in the text.
    sign, first, rest, exponent = (F.regexp_extract(plain, r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$", i) for i in range(1, 5))
    power = exponent.cast("int")
    rest = F.when(rest == "0", F.lit("")).otherwise(rest)
    whole = F.concat(first, F.rpad(F.substring(rest, F.lit(1), power), power, F.lit("0")))
    fraction = F.substring(rest, power + 1, F.length(rest))
    expanded = F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest))
                        .otherwise(F.concat(whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))))
    return (F.when(F.isnan(c), F.lit("nan"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .when(plain.contains("E"), expanded)
            .otherwise(plain))


def canonical_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        out = F.when(c, "1").otherwise("0")
    elif isinstance(dtype, T.BinaryType):
        out = F.when(F.octet_length(c) == 1, F.when(F.hex(c) == "00", "0").otherwise("1")).otherwise(F.lower(F.hex(c)))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        out = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.DateType):
        out = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = float_text(c.cast("double"))
    elif isinstance(dtype, T.StringType):
        out = escape_text(c)
    else:
        out = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_TEXT)).otherwise(out)


def unescape_text(c: Column) -> Column:
    """The inverse of ``escape_text``: an escaped backslash ends each piece, so it is never taken for the start of
    another escape."""
    pieces = F.transform(F.split(c, r"\\\\"), lambda piece: F.replace(F.replace(F.replace(
        piece, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(pieces, "\\")


def parsed_value(c: Column, dtype: T.DataType) -> Column:
    """The typed value of a canonical text.  A one-byte binary comes back as 01 or 00."""
    if isinstance(dtype, T.BooleanType):
        out = c == "1"
    elif isinstance(dtype, T.BinaryType):
        out = F.unhex(F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c))
    elif isinstance(dtype, T.StringType):
        out = unescape_text(c)
    else:
        out = c.cast(dtype)
    return F.when(c != F.lit(NULL_TEXT), out)


def parsed_line(line: Column, schema: T.StructType, sep: str = "\t") -> list[Column]:
    """The columns of ``schema`` from one line of ``bulk_line``."""
    fields = F.split(line, sep)
    return [parsed_value(fields[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def bulk_line(df: DataFrame, sep: str = "\t") -> Column:
    """One tab-separated line of canonical values in column order."""
    return F.concat_ws(sep, *[canonical_value(F.col(f.name), f.dataType) for f in df.schema.fields])
