"""High-water marks: what a strict above-the-mark load takes, ties, misses
late rows, and the extract it produces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portage.functions.text import landed_text, mark_text
from portage.operators.ordered import running_max_before
from portage.operators.rules import Rule, apply_rules


def rows_around_mark(table: str, df: DataFrame, column: str, mark: str) -> DataFrame:
    """Rows above, tied with and below the mark, and nulls, in one pass.

    The mark text is read in the column's own type (timestamps in the UTC
    session zone).
    """
    m = F.lit(mark).cast(df.schema[column].dataType)
    c = F.col(column)
    return df.agg(
        F.count_if(c > m).alias("rows_above"),
        F.count_if(c == m).alias("rows_tied"),
        F.count_if(c < m).alias("rows_below"),
        F.count_if(c.isNull()).alias("rows_null"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(mark).alias("mark"),
        *[F.col(n).cast("long") for n in ("rows_above", "rows_tied", "rows_below", "rows_null")],
    )


def rows_tied_at_mark(sources: dict[str, DataFrame], marks: list[tuple[str, str, str]]) -> DataFrame:
    """One row per stored (table, column, mark) that names a source column."""
    parts = [rows_around_mark(t, sources[t], c, m) for t, c, m in marks
             if t in sources and c in sources[t].columns]
    if not parts:  # no mark is stored before a first load
        spark = next(iter(sources.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, mark string, rows_above long, "
                                         "rows_tied long, rows_below long, rows_null long")
    return reduce(lambda a, b: a.unionByName(b), parts)


def late_rows(enc: DataFrame, id_col: str = "enc_id", time_col: str = "enc_dt") -> DataFrame:
    """Back-dated rows: time earlier than the largest time among smaller ids.

    Repeated rows count once.  The running maximum is computed over ranges of
    ids in parallel (no global window), then compared per row.
    """
    pairs = enc.select(id_col, time_col).filter(F.col(id_col).isNotNull())
    running = running_max_before(pairs, id_col, time_col, "running_mark", distinct=True)
    late = running.filter(F.col(time_col) < F.col("running_mark"))
    micros = F.timestamp_diff("MICROSECOND", F.col(time_col), F.col("running_mark"))
    return late.select(
        id_col, time_col, "running_mark",
        ((micros - F.pmod(micros, F.lit(1000000))) / 1000000).cast("long").alias("behind_seconds"),
    )


def extract_above_mark(src: DataFrame, rules: list[Rule], column: str, mark: str) -> DataFrame:
    """Transformed rows whose raw ``column`` is strictly above ``mark``.

    The filter sits on the raw column below the projection, so it reaches the
    Parquet scan as a pushed filter and row groups wholly below the mark are
    skipped.
    """
    m = F.lit(mark).cast(src.schema[column].dataType)
    return apply_rules(src.filter(F.col(column) > m), rules)


def new_mark(src: DataFrame, column: str, mark: str) -> str:
    """The largest raw value above ``mark``, else ``mark`` itself, as mark text."""
    m = F.lit(mark).cast(src.schema[column].dataType)
    r = src.filter(F.col(column) > m).agg(mark_text(F.max(column)).alias("m")).first()
    return r.m if r.m is not None else mark


def land_as_text(transformed: DataFrame) -> DataFrame:
    """Every column as text for a text-only target, losing no value."""
    return transformed.select(*[
        landed_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in transformed.schema.fields])


def dedupe_copies(df: DataFrame) -> DataFrame:
    """One row per distinct stored row (nulls equal), with its number of copies."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("landed_copies"))
