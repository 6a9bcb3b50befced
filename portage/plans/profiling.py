"""Profiling and sensitive-data jobs over the five legacy source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import profile, sensitive
from portage.plans.common import LEGACY_SCHEMA, SOURCE_TABLES, open_estate
from portage.sources import sinks
from portage.sources.tables import SOURCE_SCHEMAS, read_sources, read_table, scan_declared
from portage.sources.workspace import new_workspace, use_session_defaults


def _sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    use_session_defaults(spark)
    return read_sources(spark, base_dir)


def scan_source_table(spark: SparkSession, base_dir: str, table: str = "enc_log") -> DataFrame:
    """A whole source table with its declared schema; fails on a schema mismatch."""
    use_session_defaults(spark)
    return scan_declared(spark, base_dir, table)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every source table, repeated rows included."""
    return profile.table_row_counts(_sources(spark, base_dir))


def profile_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full histogram of every source column with 1 to 25 distinct values."""
    src = profile.few_valued(_sources(spark, base_dir))
    if not src:
        return spark.createDataFrame([], "table_name string, column_name string, value string, value_count long, rank int")
    groups = sinks.write_once(profile.value_groups(src), os.path.join(new_workspace(spark, "values"), "groups"))
    stats = profile.column_stats(spark, src, groups)
    return profile.value_counts(groups, stats)


def profile_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deterministic samples of each source column's distinct values."""
    src = _sources(spark, base_dir)
    groups = sinks.write_once(profile.value_groups(src), os.path.join(new_workspace(spark, "values"), "groups"))
    stats = profile.column_stats(spark, src, groups)
    return profile.samples(groups, stats)


def code_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source columns worth reviewing as codes."""
    src = profile.few_valued(_sources(spark, base_dir))
    if not src:
        return spark.createDataFrame([], "table_name string, column_name string, cardinality long, null_rate double")
    return profile.code_columns(profile.column_stats(spark, src))


def approx_profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts of every source column (1% standard error)."""
    return profile.approx_cardinality(_sources(spark, base_dir))


def pii_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-pattern categories of every column of the estate catalog."""
    return sensitive.pii_by_name(read_table(spark, base_dir, "column_catalog"))


def _single_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell as a group of one, so that values are classified in the scan and only counts are shuffled."""
    return profile.cells(_sources(spark, base_dir)).withColumn("value_count", F.lit(1))


def pii_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value-pattern matches (email, ssn, phone) per source column."""
    return sensitive.pii_by_value(_single_values(spark, base_dir))


def _legacy_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = read_table(spark, base_dir, "column_catalog")
    return cat.filter((F.col("table_schema") == LEGACY_SCHEMA) & F.col("table_name").isin(list(SOURCE_TABLES)))


def column_flags(spark: SparkSession, base_dir: str, groups: DataFrame) -> DataFrame:
    """(table_name, column_name, categories, by_name, by_value) for flagged source columns."""
    names = sensitive.pii_by_name(_legacy_catalog(spark, base_dir))
    values = sensitive.pii_by_value(groups)
    return sensitive.column_categories(names, values)


def pii_table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged columns, categories and detection methods per source table."""
    return sensitive.pii_table_summary(column_flags(spark, base_dir, _single_values(spark, base_dir)))


def build_profile(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(profile, grouped values, column stats) of the five source tables.

    Null counts, distinct counts and value-pattern matches come from one
    aggregation over the grouped value table, so the cells are grouped once.
    """
    src = _sources(spark, base_dir)
    groups = profile.value_groups(src)
    per_col = profile.column_aggregates(groups, *sensitive.value_category_counts())
    stats = profile.column_stats(spark, src, per_col=per_col).persist()
    names = sensitive.pii_by_name(_legacy_catalog(spark, base_dir))
    flags = sensitive.column_categories(names, sensitive.value_hits_from_stats(stats))
    cat = _legacy_catalog(spark, base_dir).dropDuplicates(["table_schema", "table_name", "column_name"])
    prof = (
        cat.join(stats.drop("ordinal"), ["table_name", "column_name"], "left")
        .join(flags.select("table_name", "column_name", "categories"), ["table_name", "column_name"], "left")
        .select(
            "table_name", "column_name", F.col("ordinal_position").cast("int").alias("ordinal"),
            "data_type", (F.col("is_nullable") == "YES").alias("nullable"),
            (F.col("column_key") == "PRI").alias("primary_key"),
            "row_count", "null_count", "null_rate", "cardinality", "low_cardinality",
            F.coalesce(F.array_join("categories", ","), F.lit("")).alias("pii_categories"),
        )
    )
    return prof, groups, stats


def fk_edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    fks = read_table(spark, base_dir, "fk_constraints").filter(F.col("table_schema") == LEGACY_SCHEMA)
    return fks.select(
        F.col("table_name").alias("from_table"), F.col("column_name").alias("from_column"),
        F.col("referenced_table_name").alias("to_table"), F.col("referenced_column_name").alias("to_column"),
    ).distinct()


def profile_source_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every legacy source column; writes the profile and the FK edge list."""
    prof, _, stats = build_profile(spark, base_dir)
    ws = new_workspace(spark, "profile")
    sinks.write_table(prof, os.path.join(ws, "profile"))
    sinks.write_table(fk_edge_list(spark, base_dir), os.path.join(ws, "fk_edges"))
    stats.unpersist()
    return spark.read.parquet(os.path.join(ws, "profile"))


__all__ = [
    "scan_source_table", "table_row_counts", "profile_value_counts", "profile_samples", "code_columns",
    "approx_profile_cardinality", "pii_by_name", "pii_by_value", "pii_table_summary",
    "profile_source_tables", "build_profile", "open_estate",
]


# DuckDB statement giving the same rows as table_row_counts, for testing.
TABLE_ROW_COUNTS_SQL = """
SELECT 'dept_master' AS table_name, count(*) AS row_count FROM dept_master
UNION ALL SELECT 'prv_tbl', count(*) FROM prv_tbl
UNION ALL SELECT 'patient_records', count(*) FROM patient_records
UNION ALL SELECT 'enc_log', count(*) FROM enc_log
UNION ALL SELECT 'dx_codes', count(*) FROM dx_codes
"""


def _duckdb_text(column: str, dtype: str) -> str:
    """DuckDB expression giving the same text form as the profiles."""
    if dtype == "date":
        return f"strftime({column}, '%Y-%m-%d')"
    if dtype in ("timestamp", "timestamp_ntz"):
        ts = f"({column} AT TIME ZONE 'UTC')" if dtype == "timestamp" else column
        return f"rtrim(rtrim(strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
    return f"CAST({column} AS VARCHAR)"


# DuckDB: every cell of the five source tables as (table_name, column_name, value text).
SOURCE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_duckdb_text(c, d)} AS value FROM {t}"
    for t, cols in SOURCE_SCHEMAS.items() for c, d in cols
)

# DuckDB statement giving the same rows as profile_value_counts, for testing.
PROFILE_VALUE_COUNTS_SQL = f"""
WITH cells AS ({SOURCE_CELLS_SQL}),
g AS (SELECT table_name, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
card AS (SELECT table_name, column_name, count(*) AS k FROM g GROUP BY ALL)
SELECT g.table_name, g.column_name, value, n AS value_count,
       row_number() OVER (PARTITION BY g.table_name, g.column_name ORDER BY n DESC, encode(value)) AS rank
FROM g JOIN card USING (table_name, column_name) WHERE k BETWEEN 1 AND 25
"""

# DuckDB statement giving the same rows as code_columns, for testing.
CODE_COLUMNS_SQL = f"""
WITH cells AS ({SOURCE_CELLS_SQL}),
s AS (SELECT table_name, column_name, count(DISTINCT value) AS k, count(*) AS n,
             count(*) - count(value) AS nulls FROM cells GROUP BY ALL)
SELECT table_name, column_name, k AS cardinality, floor((20000 * nulls + n) / (2 * n)) / 10000 AS null_rate
FROM s WHERE k BETWEEN 1 AND 25 AND nulls < n
"""


def _duckdb_word(word: str) -> str:
    return f"regexp_matches(l, '(^|[^a-z0-9_]){word}([^a-z0-9_]|$)')"


# DuckDB statement giving the same rows as pii_by_name, for testing.
PII_BY_NAME_SQL = f"""
WITH m AS (SELECT DISTINCT table_schema, table_name, column_name, lower(column_name) AS l FROM column_catalog),
hits AS (
  SELECT *, [
    CASE WHEN regexp_matches(l, 'nm$') OR l = 'name' OR contains(l, 'fullname') OR contains(l, 'full_name')
         THEN 'person_name' END,
    CASE WHEN {_duckdb_word('dob')} OR contains(l, 'date_of_birth') OR contains(l, 'birthdt')
              OR contains(l, 'birth_dt') THEN 'date_of_birth' END,
    CASE WHEN {_duckdb_word('ssn')} OR contains(l, 'socialsecurity') OR contains(l, 'social_security')
         THEN 'ssn' END,
    CASE WHEN contains(l, 'email') OR contains(l, 'e-mail') OR contains(l, 'e_mail') THEN 'email' END,
    CASE WHEN contains(l, 'phone') OR contains(l, 'mobile') OR contains(l, 'telnum') OR contains(l, 'tel_num')
         THEN 'phone' END,
    CASE WHEN {_duckdb_word('(addr|zip)')} OR contains(l, 'street') OR contains(l, 'postal') THEN 'address' END,
    CASE WHEN {_duckdb_word('mrn')} OR contains(l, 'medical_record') THEN 'medical_record_number' END,
    CASE WHEN regexp_matches(l, '(^|_)npi(_|$)') THEN 'provider_identifier' END,
    CASE WHEN starts_with(l, 'dx_') OR contains(l, 'diagnos') THEN 'diagnosis_phi' END,
    CASE WHEN contains(l, 'admit_dt') OR contains(l, 'admitdt') OR contains(l, 'discharge_dt')
              OR contains(l, 'dischargedt') OR contains(l, 'enc_dt') OR contains(l, 'encdt')
         THEN 'service_date_phi' END] AS cats
  FROM m)
SELECT table_schema, table_name, column_name, category
FROM (SELECT table_schema, table_name, column_name, unnest(cats) AS category FROM hits)
WHERE category IS NOT NULL
"""

_DUCK_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# DuckDB statement giving the same rows as pii_by_value, for testing.
PII_BY_VALUE_SQL = f"""
WITH cells AS ({SOURCE_CELLS_SQL}),
s AS (SELECT table_name, column_name,
             regexp_replace(value, '^[{_DUCK_WS}]+|[{_DUCK_WS}]+$', '', 'g') AS v FROM cells WHERE value IS NOT NULL),
c AS (SELECT table_name, column_name,
        CASE WHEN regexp_matches(v, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN NULL
             WHEN regexp_full_match(v, '[^@{_DUCK_WS}]+@[^@{_DUCK_WS}]+\\.[A-Za-z]{{2,}}') THEN 'email'
             WHEN regexp_full_match(v, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'ssn'
             WHEN regexp_full_match(v, '\\+?[0-9]{{0,3}}[-.{_DUCK_WS}]?\\(?[0-9]{{3}}\\)?[-.{_DUCK_WS}]?[0-9]{{3}}[-.{_DUCK_WS}]?[0-9]{{4}}')
               THEN 'phone' END AS category
      FROM s)
SELECT table_name, column_name, category, count(*) AS value_count FROM c WHERE category IS NOT NULL GROUP BY ALL
"""

# DuckDB statement giving the same rows as profile_samples, for testing.
PROFILE_SAMPLES_SQL = f"""
WITH cells AS ({SOURCE_CELLS_SQL}),
g AS (SELECT DISTINCT table_name, column_name, value FROM cells WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY encode(value)) AS position,
             count(*) OVER (PARTITION BY table_name, column_name) AS k FROM g)
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, value AS sample FROM r
WHERE k <= 25 OR position <= 10
"""

# DuckDB statement giving the same rows as profile_source_tables, for testing.
PROFILE_SOURCE_TABLES_SQL = f"""
WITH cells AS ({SOURCE_CELLS_SQL}),
st AS (SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
              count(DISTINCT value) AS cardinality FROM cells GROUP BY ALL),
names AS (SELECT table_name, column_name, category FROM ({PII_BY_NAME_SQL}) WHERE table_schema = 'ops_legacy'),
vals AS (SELECT table_name, column_name, category FROM ({PII_BY_VALUE_SQL})),
cats AS (SELECT table_name, column_name, string_agg(DISTINCT category, ',' ORDER BY category) AS pii
         FROM (SELECT * FROM names UNION ALL SELECT * FROM vals) GROUP BY ALL),
cat AS (SELECT DISTINCT ON (table_schema, table_name, column_name) * FROM column_catalog
        WHERE table_schema = 'ops_legacy'
          AND table_name IN ('dept_master', 'prv_tbl', 'patient_records', 'enc_log', 'dx_codes'))
SELECT cat.table_name, cat.column_name, CAST(ordinal_position AS INTEGER) AS ordinal, data_type,
       is_nullable = 'YES' AS nullable, column_key = 'PRI' AS primary_key, row_count, null_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE floor((20000 * null_count + row_count) / (2 * row_count)) / 10000 END
         AS null_rate,
       cardinality, cardinality BETWEEN 1 AND 25 AS low_cardinality, coalesce(pii, '') AS pii_categories
FROM cat LEFT JOIN st USING (table_name, column_name) LEFT JOIN cats USING (table_name, column_name)
"""

# DuckDB statement giving the same rows as pii_table_summary, for testing.
PII_TABLE_SUMMARY_SQL = f"""
WITH names AS (SELECT table_name, column_name, category, 'name' AS method FROM ({PII_BY_NAME_SQL})
               WHERE table_schema = 'ops_legacy'
                 AND table_name IN ('dept_master', 'prv_tbl', 'patient_records', 'enc_log', 'dx_codes')),
vals AS (SELECT table_name, column_name, category, 'value' AS method FROM ({PII_BY_VALUE_SQL})),
hits AS (SELECT * FROM names UNION ALL SELECT * FROM vals)
SELECT table_name, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS flagged_columns,
       CAST(count(DISTINCT column_name) AS INTEGER) AS flagged_count,
       string_agg(DISTINCT category, ',' ORDER BY category) AS categories,
       string_agg(DISTINCT method, ',' ORDER BY method) AS methods
FROM hits GROUP BY table_name
"""

# DuckDB statement giving the same rows as scan_source_table, for testing.
SCAN_SOURCE_TABLE_SQL = """
SELECT enc_id, pat_id, prv_id, enc_typ_cd, enc_dt, bill_amt, pmt_st_cd, notes_txt FROM enc_log
"""
