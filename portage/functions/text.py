"""Column expressions for text forms, blank tests and rounded rates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip and str.isspace understand it: ASCII
# control spaces, the information separators, NEL, no-break space and the
# Unicode space separators.  Spark's own trim removes the space character only.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip)."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def strip_ws_edges(c: Column) -> Column:
    """``strip_ws`` that runs the expression only when the first or last
    character is white space, for scans over long free text."""
    edge = (F.substring(c, 1, 1).rlike(f"^{WHITESPACE_CLASS}$")
            | F.substring(c, -1, 1).rlike(f"^{WHITESPACE_CLASS}$"))
    return F.when(edge, strip_ws(c)).otherwise(c)


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def is_present(c: Column) -> Column:
    """A value that counts for key checks: not null, empty or white space only."""
    return ~is_blank(c)


def value_text(c: Column) -> Column:
    """Text form of any scalar used by profiles and reconciliation.

    Integers in decimal, decimals with their scale, dates YYYY-MM-DD,
    timestamps YYYY-MM-DD HH:MM:SS with the fraction (trailing zeros dropped)
    when not whole, booleans true/false, text unchanged.  This is Spark's own
    cast to string under a UTC session zone.
    """
    return c.cast("string")


def mark_text(c: Column) -> Column:
    """Text form of a high-water mark value (same rules as ``value_text``)."""
    return c.cast("string")


def landed_text(c: Column, dtype: T.DataType) -> Column:
    """Text form for a text-only target.

    Timestamps become YYYY-MM-DDTHH:MM:SS, with a dot and six digits only
    when the microseconds are not zero; booleans become 1 or 0; decimals keep
    their scale; dates are YYYY-MM-DD; nulls stay null.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            micros == "000000", whole
        ).otherwise(F.concat(whole, F.lit("."), micros))
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def rate4(count: Column, total: Column) -> Column:
    """count / total rounded half up to 4 places, 0.0 when total is 0.

    Integer arithmetic ``(20000*count + total) div (2*total)`` gives the
    ten-thousandths rounded half up with no binary fraction involved.
    """
    c = count.cast("long")
    n = total.cast("long")
    a = c * 20000 + n
    b = n * 2
    tenk = F.call_function("div", a, F.when(b != 0, b))
    return F.when(n == 0, F.lit(0.0)).otherwise(tenk.cast("double") / 10000)


def parse_json_exact(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so the text is parsed inside brackets and followed by its digest:
    trailing prose, a second value or a bracket of its own then keeps the
    array from being just the value and the digest.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), F.sha1(text), F.lit('"]')))
    one = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.sha1(text))
    return F.when(one, F.try_variant_get(wrapped, "$[0]", "variant"))


def value_digest(c: Column, dtype: T.DataType) -> Column:
    """16 bytes that stand for a value when values are counted, so that long texts are not shuffled; null stays null.

    NaN is one value and -0.0 equals 0.0.  Text compares exactly.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0).cast(dtype)
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        c = F.when(c.isNotNull(), F.to_json(F.struct(c.alias("c"))))
    return F.unhex(F.md5(c if isinstance(dtype, T.BinaryType) else c.cast("string")))
