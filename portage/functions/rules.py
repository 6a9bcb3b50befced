"""Building blocks for transformation rules written in Python instead of SQL text.

Each returns a Column that stays row-wise and JVM-side, so it can be used
anywhere a rule expression is: ``df.select(normalize_code("pat_st_cd").alias(...))``.
Casts use ``try_cast`` so bad input becomes null (which null reconciliation
then reports) instead of failing the load, and length limits cut text the way
a length-limited column would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Trim surrounding spaces; junk such as 'X', '?' or 'TBD' is kept as it is."""
    return F.trim(_col(c))


def normalize_code(c: str | Column) -> Column:
    """Trim and upper-case a code, so ' d' and 'D' become the same code."""
    return F.upper(F.trim(_col(c)))


def decode_codes(c: str | Column, labels: dict[str, object], keep_unknown: bool = False) -> Column:
    """Map each code to its label; unknown codes become null or pass through."""
    src = _col(c)
    out = None
    for code, label in labels.items():
        out = F.when(src == F.lit(code), F.lit(label)) if out is None else out.when(src == F.lit(code), F.lit(label))
    if out is None:
        return src if keep_unknown else F.lit(None)
    return out.otherwise(src if keep_unknown else F.lit(None))


def decode_with_table(df: DataFrame, column: str, lookup: DataFrame, code_col: str, label_col: str,
                      output: str, keep_unknown: bool = False) -> DataFrame:
    """Decode ``column`` through a lookup table that is too large to write as a CASE.

    A left join keeps every row; Spark broadcasts the lookup when its size,
    measured at run time, is small and shuffles it otherwise.
    """
    lk = lookup.select(F.col(code_col).alias("__code"), F.col(label_col).alias("__label")).dropDuplicates(["__code"])
    joined = df.join(lk, df[column] == lk["__code"], "left")
    label = F.coalesce(F.col("__label"), F.col(column)) if keep_unknown else F.col("__label")
    return joined.withColumn(output, label).drop("__code", "__label")


def flag_to_boolean(c: str | Column, true_value: str = "Y", false_value: str = "N",
                    ignore_case: bool = False) -> Column:
    """'Y' is true, 'N' is false, anything else (including null) is null."""
    src = _col(c)
    if ignore_case:
        src = F.upper(F.trim(src))
    return F.when(src == F.lit(true_value), F.lit(True)).when(src == F.lit(false_value), F.lit(False))


def cast_column(c: str | Column, target_type: str, max_length: int | None = None) -> Column:
    """Cast to ``target_type``; unreadable input becomes null rather than failing.

    ``max_length`` cuts text to that many characters, as a length-limited
    text column would.
    """
    out = _col(c).try_cast(target_type)
    if max_length is not None:
        out = F.substring(out.cast("string"), 1, max_length)
    return out
