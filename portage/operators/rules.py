"""Rule-driven transformation: one Spark SQL row expression per target column.

A rule maps one source column of one source table to one target column with a
``logic`` expression written in Spark SQL.  Rules are control data, bounded by
the number of columns in the estate, so they are read to the driver to build
the projection; source rows never leave the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portage.functions.text import is_blank

# Source columns that may carry a high-water mark, in order of preference.
MARK_COLUMN_PREFERENCE = ("updated_ts", "created_ts", "enc_dt", "admit_dt", "discharge_dt")


@dataclass(frozen=True)
class Rule:
    source_table: str
    ordinal: int
    source_column: str
    target_column: str | None
    logic: str | None
    confidence: object = None
    human_reviewed: bool | None = None
    override_note: str | None = None
    prompt_id: str | None = None

    @property
    def usable(self) -> bool:
        return not (_blank(self.logic) or _blank(self.target_column))


def _blank(v: str | None) -> bool:
    return v is None or v.strip() == ""


def usable_rules_filter(rules: DataFrame) -> Column:
    return ~is_blank(F.col("logic")) & ~is_blank(F.col("target_column"))


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Read the (small) rule table to the driver in (table, ordinal) order."""
    cols = [
        "source_table", "ordinal", "source_column", "target_column", "logic",
        "confidence", "human_reviewed", "override_note", "prompt_id",
    ]
    present = [c for c in cols if c in rules.columns]
    rows = rules.select(*present).orderBy("source_table", "ordinal").collect()
    out = []
    for r in rows:
        d = r.asDict()
        out.append(Rule(**{k: d.get(k) for k in cols}))
    return out


QUOTED = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.S)
SUBQUERY = re.compile(r"\(\s*(?:select|with|from|values)\b", re.I)


def rules_by_table(rules: list[Rule], usable_only: bool = True) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for r in rules:
        if r.source_table is None or (usable_only and not r.usable):
            continue
        grouped.setdefault(r.source_table, []).append(r)
    for t in grouped:
        grouped[t].sort(key=lambda r: r.ordinal)
    return grouped


def rule_columns(rules: list[Rule]) -> list[Column]:
    """The target projection: one aliased expression per usable rule, in order."""
    return [F.expr(r.logic).alias(r.target_column) for r in rules if r.usable]


def apply_rules(source: DataFrame, rules: list[Rule]) -> DataFrame:
    """Transform a source table: one output column per usable rule, in rule order.

    The rule's target name wins over any alias inside the expression; rows
    keep their multiplicity; unmapped source columns are dropped.
    """
    return source.select(*rule_columns(rules))


def mark_column(rules: list[Rule], source_columns: list[str]) -> str | None:
    """The first preferred mark column that is the source of a usable rule."""
    mapped = {r.source_column for r in rules if r.usable}
    for c in MARK_COLUMN_PREFERENCE:
        if c in mapped and c in source_columns:
            return c
    return None


def check_row_expression(source: DataFrame, logic: str) -> str | None:
    """Why ``logic`` is not a row-wise expression over ``source``, or None.

    No data is read.  The text must parse as one expression by itself, and
    resolve over ``source``.  As a filter operand it may not hold aggregates,
    generators or window functions.  A subquery is a SELECT or its like right
    behind a bracket, outside quotes and comments.
    """
    try:
        column = F.expr(logic)
        source.select(column).schema
        source.filter(column.isNull() | F.lit(True)).schema
    except PySparkException as exc:
        return type(exc).__name__
    return "Subquery" if SUBQUERY.search(QUOTED.sub(" x ", logic)) else None
