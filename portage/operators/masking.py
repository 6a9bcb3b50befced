"""Keyed tokens in place of sensitive values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portage.functions.patterns import name_categories, value_category
from portage.operators.rules import Rule

BLOCK = 64  # bytes that SHA-256 reads at a time


def token(value: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of the text form of ``value`` in hex; null stays null.

    Equal values get equal tokens, in all columns and tables.  Without the
    secret nobody can test a guess.  The secret is part of the query plan: keep
    plans and event logs of such a job as safe as the data itself.
    """
    if len(secret) > BLOCK:
        raise ValueError(f"a secret has at most {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), F.encode(value.cast("string"), "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), inner), 256)


def sensitive_targets(spark: SparkSession, rules: list[Rule]) -> set[tuple[str, str]]:
    """(source table, target column) of the rules whose source column has a sensitive name."""
    names = spark.createDataFrame([(r.source_table, r.source_column, r.target_column) for r in rules], "t string, c string, target string")
    return {(r.t, r.target) for r in names.where(F.size(name_categories(F.col("c"))) > 0).collect()}


def masked(target: DataFrame, sensitive: set[str], secret: bytes) -> DataFrame:
    """``target`` with tokens in its sensitive columns, and in place of any other text that looks like personal data."""
    out = []
    for f in target.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in sensitive:
            c = token(c, secret)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(value_category(c).isNotNull(), token(c, secret)).otherwise(c)
        out.append(c.alias(f.name))
    return target.select(*out)
