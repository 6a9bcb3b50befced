"""Data dictionary and lineage: joins of rules, reviews, profile and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portage.functions.text import is_blank

# Phrases appended to a column's words when no approved meaning exists,
# chosen by the first keyword found in the upper-cased logic.
DESCRIBE_CASE = ", derived by mapping source codes to explicit values."
DESCRIBE_DATE_CAST = ", parsed from the source value into a date/time type."
DESCRIBE_CAST = ", type-cast from the source column."
DESCRIBE_NORMALISED = ", normalised from the source column."
DESCRIBE_CARRIED = ", carried over from the source column."


def _named_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("source_table").isNotNull() & F.col("target_column").isNotNull())


def describe_columns(rules: DataFrame) -> DataFrame:
    """A description from the logic's shape, never an invented business meaning."""
    L = F.upper(F.coalesce(F.col("logic"), F.lit("")))
    words = F.trim(F.regexp_replace(F.col("target_column"), "_", " "))
    tail = (F.when(L.contains("CASE"), F.lit(DESCRIBE_CASE))
            .when(L.contains("CAST") & L.contains("DATE"), F.lit(DESCRIBE_DATE_CAST))
            .when(L.contains("CAST"), F.lit(DESCRIBE_CAST))
            .when(L.contains("UPPER") | L.contains("LOWER") | L.contains("TRIM"), F.lit(DESCRIBE_NORMALISED))
            .otherwise(F.lit(DESCRIBE_CARRIED)))
    return _named_rules(rules).select("source_table", "target_column", F.concat(words, tail).alias("description"))


def sensitive_inventory(rules: DataFrame, profile: DataFrame) -> DataFrame:
    """Target columns inheriting a sensitive category from their source column."""
    p = profile.select(F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column"),
                       F.col("pii_categories").alias("categories"))
    return (_named_rules(rules).join(p, ["source_table", "source_column"])
            .filter(F.col("categories") != "")
            .select("source_table", "target_column", "source_column", "categories"))


def data_dictionary(rules: DataFrame, profile: DataFrame) -> DataFrame:
    """One lineage record per named rule: logic, review fields, source statistics
    and sensitivity; a rule whose source column is not profiled keeps nulls."""
    p = profile.select(F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column"),
                       "data_type", "null_rate", "cardinality", "pii_categories")
    reviewed = F.coalesce(F.col("human_reviewed"), F.lit(False))
    return _named_rules(rules).join(p, ["source_table", "source_column"], "left").select(
        "source_table", "source_column", "target_column", "logic", "data_type", "confidence",
        "human_reviewed", "override_note", "prompt_id", "null_rate", "cardinality", "pii_categories",
        (F.coalesce(F.col("pii_categories"), F.lit("")) != "").alias("sensitive"),
        F.when(reviewed, "human reviewed").otherwise("auto-approved").alias("review_label"),
    )


def mapping_context(profile: DataFrame, samples: DataFrame, fk_edges: DataFrame,
                    hide_sensitive_samples: bool = False) -> DataFrame:
    """The evidence for mapping each profiled column: statistics, samples,
    sibling columns in ordinal order and foreign keys in both directions.

    With ``hide_sensitive_samples`` a column flagged as sensitive gets no
    samples, so raw personal values never reach the mapper.
    """
    samp = samples.groupBy("table_name", "column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "sample"))), lambda s: s["sample"]).alias("samples"))
    cols = profile.select("table_name", "column_name", "ordinal")
    sib = cols.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))).alias("__cols"))
    out_refs = fk_edges.groupBy(F.col("from_table").alias("table_name"), F.col("from_column").alias("column_name")).agg(
        F.sort_array(F.collect_set(F.concat_ws(".", "to_table", "to_column"))).alias("refs_out"))
    in_refs = fk_edges.groupBy(F.col("to_table").alias("table_name"), F.col("to_column").alias("column_name")).agg(
        F.sort_array(F.collect_set(F.concat_ws(".", "from_table", "from_column"))).alias("refs_in"))
    empty = F.array().cast("array<string>")
    return (
        profile.join(samp, ["table_name", "column_name"], "left")
        .join(sib, "table_name", "left")
        .join(out_refs, ["table_name", "column_name"], "left")
        .join(in_refs, ["table_name", "column_name"], "left")
        .select(
            "table_name", "column_name", "data_type", "null_rate", "cardinality", "primary_key",
            (F.when(F.lit(hide_sensitive_samples) & (F.col("pii_categories") != ""), empty)
             .otherwise(F.coalesce("samples", empty))).alias("samples"),
            F.transform(F.filter("__cols", lambda c: c["column_name"] != F.col("column_name")),
                        lambda c: c["column_name"]).alias("siblings"),
            F.coalesce("refs_out", empty).alias("refs_out"),
            F.coalesce("refs_in", empty).alias("refs_in"),
        )
    )


def unmapped_source_columns(catalog: DataFrame, proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog columns no usable rule maps, with why: no proposal or no usable rule."""
    cols = catalog.select("table_schema", "table_name", "column_name").dropDuplicates()
    named = proposals.select(F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"),
                             F.col("source_column").alias("column_name")).distinct()
    usable = rules.filter(~is_blank(F.col("logic")) & ~is_blank(F.col("target_column"))).join(
        proposals.select("prompt_id", "source_schema"), "prompt_id").select(
        F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"),
        F.col("source_column").alias("column_name")).distinct()
    keys = ["table_schema", "table_name", "column_name"]
    missing = cols.join(usable, keys, "left_anti")
    return missing.join(named.withColumn("__named", F.lit(True)), keys, "left").select(
        *keys, F.when(F.col("__named"), "no usable rule").otherwise("no proposal").alias("reason"))

