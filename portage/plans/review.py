"""Review-gate and lineage jobs: proposals, decisions, rules and the dictionary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.operators import lineage, review
from portage.plans.profiling import PROFILE_SAMPLES_SQL, PROFILE_SOURCE_TABLES_SQL, build_profile, fk_edge_list
from portage.operators import profile as _profile_ops
from portage.sources import sinks
from portage.sources.tables import read_table
from portage.sources.workspace import new_workspace, use_session_defaults


class ReviewPending(RuntimeError):
    """Raised to pause a run while mappings still wait for review."""


def _write_and_read(spark: SparkSession, df: DataFrame, ws: str, name: str) -> DataFrame:
    path = os.path.join(ws, name)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def proposals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_session_defaults(spark)
    return review.normalize_proposals(read_table(spark, base_dir, "mapping_proposals"))


def mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.review_state(proposals(spark, base_dir), read_table(spark, base_dir, "review_decisions"))


def normalize_proposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed proposals from raw model answers; writes the proposal table."""
    return _write_and_read(spark, proposals(spark, base_dir), new_workspace(spark, "proposals"), "proposals")


def review_mappings(spark: SparkSession, base_dir: str, pause_when_pending: bool = False) -> DataFrame:
    """Current reviewed mappings; writes them and reports pending ones.

    With ``pause_when_pending`` the run stops with ``ReviewPending`` after
    writing, so rules are never compiled while a mapping waits for review.
    """
    out = _write_and_read(spark, mappings(spark, base_dir), new_workspace(spark, "review"), "mappings")
    pending = out.filter(F.col("state") == "pending").count()
    if pending:
        print(f"review pending for {pending} mappings; rules are not compiled until they are resolved")
        if pause_when_pending:
            raise ReviewPending(f"{pending} mappings pending review")
    return out


def compile_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule table from reviewed mappings with gate violations and pipeline_ready."""
    ws = new_workspace(spark, "rules")
    rules = _write_and_read(spark, review.compile_rules(mappings(spark, base_dir)), ws, "rules")
    return rules


def review_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of review-gate counters."""
    return review.review_status(mappings(spark, base_dir))


def review_status_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-gate counters per source table."""
    props = proposals(spark, base_dir)
    return review.review_status_by_table(
        review.review_state(props, read_table(spark, base_dir, "review_decisions")), props)


def rejected_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewer decisions the gate refused, with the reason."""
    use_session_defaults(spark)
    return review.rejected_decisions(proposals(spark, base_dir), read_table(spark, base_dir, "review_decisions"))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every superseded state of each reviewed mapping."""
    return review.revision_history(proposals(spark, base_dir), read_table(spark, base_dir, "review_decisions"))


def review_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provenance label and override flag of every reviewed mapping."""
    return review.review_provenance(mappings(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptions of target columns derived from the shape of their logic."""
    return lineage.describe_columns(read_table(spark, base_dir, "mapping_rules"))


def sensitive_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target columns that inherit a sensitive category."""
    prof, _, _ = build_profile(spark, base_dir)
    return lineage.sensitive_inventory(read_table(spark, base_dir, "mapping_rules"), prof)


def data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    prof, _, _ = build_profile(spark, base_dir)
    return lineage.data_dictionary(read_table(spark, base_dir, "mapping_rules"), prof)


def mapping_context(spark: SparkSession, base_dir: str, hide_sensitive_samples: bool = False) -> DataFrame:
    """Evidence per source column for proposing a mapping."""
    prof, groups, stats = build_profile(spark, base_dir)
    samples = _profile_ops.samples(groups, stats)
    return lineage.mapping_context(prof, samples, fk_edge_list(spark, base_dir), hide_sensitive_samples)


def unmapped_source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog columns the reviewed mappings would drop at load."""
    props = proposals(spark, base_dir)
    rules = review.compile_rules(review.review_state(props, read_table(spark, base_dir, "review_decisions")))
    return lineage.unmapped_source_columns(read_table(spark, base_dir, "column_catalog"), props, rules)


# DuckDB statement giving the same rows as describe_columns, for testing.
DESCRIBE_COLUMNS_SQL = """
SELECT source_table, target_column,
  trim(replace(target_column, '_', ' ')) ||
  CASE WHEN upper(coalesce(logic, '')) LIKE '%CASE%' THEN ', derived by mapping source codes to explicit values.'
       WHEN upper(coalesce(logic, '')) LIKE '%CAST%' AND upper(coalesce(logic, '')) LIKE '%DATE%'
         THEN ', parsed from the source value into a date/time type.'
       WHEN upper(coalesce(logic, '')) LIKE '%CAST%' THEN ', type-cast from the source column.'
       WHEN upper(coalesce(logic, '')) LIKE '%UPPER%' OR upper(coalesce(logic, '')) LIKE '%LOWER%'
         OR upper(coalesce(logic, '')) LIKE '%TRIM%' THEN ', normalised from the source column.'
       ELSE ', carried over from the source column.' END AS description
FROM mapping_rules WHERE source_table IS NOT NULL AND target_column IS NOT NULL
"""


# DuckDB statement giving the same rows as rejected_decisions, for testing.
REJECTED_DECISIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM review_decisions ORDER BY decision_id),
p AS (SELECT DISTINCT prompt_id FROM mapping_proposals),
r AS (SELECT decision_id, prompt_id, decision, reviewed_at,
             CASE WHEN note IS NULL OR trim(note, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''
                  THEN 'blank_note'
                  WHEN prompt_id NOT IN (SELECT prompt_id FROM p) THEN 'unknown_prompt' END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_DUCK_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duck_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"


# DuckDB statement giving the same rows as normalize_proposals, for testing.
NORMALIZE_PROPOSALS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (prompt_id) * FROM mapping_proposals ORDER BY prompt_id),
t AS (SELECT *, {_duck_strip('model_response')} AS j FROM d),
v AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM t),
c AS (SELECT *, json_type(o, '$.confidence') AS ct,
             {_duck_strip("regexp_replace(" + _duck_strip("json_extract_string(o, '$.confidence')") + ", '%$', '')")}
               AS cs
      FROM v),
r AS (SELECT *, CASE WHEN o IS NULL THEN NULL
                     WHEN ct IS NULL OR ct = 'NULL' THEN 0.0
                     WHEN ct IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.confidence') AS DOUBLE)
                     WHEN ct = 'VARCHAR' AND regexp_full_match(cs, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(cs AS DOUBLE) END AS raw
      FROM c),
s AS (SELECT *, CASE WHEN raw > 1 THEN raw / 100 ELSE raw END AS scaled FROM r),
g AS (SELECT *, o IS NOT NULL
             AND coalesce(json_type(o, '$.target_column') = 'VARCHAR', false)
             AND coalesce(json_type(o, '$.transformation_rule') = 'VARCHAR', false)
             AND coalesce(json_type(o, '$.null_handling') = 'VARCHAR', false)
             AND coalesce(json_type(o, '$.inferred_meaning') = 'VARCHAR', false)
             AND coalesce(json_type(o, '$.reasoning') = 'VARCHAR', true)
             AND scaled IS NOT NULL AND scaled >= 0 AND scaled <= 1 AS good,
             json_type(o, '$.edge_cases') AS et
      FROM s)
SELECT prompt_id, source_schema, source_table, source_column,
  CASE WHEN good THEN json_extract_string(o, '$.target_column') END AS target_column,
  CASE WHEN good THEN json_extract_string(o, '$.transformation_rule') END AS transformation_rule,
  CASE WHEN good THEN json_extract_string(o, '$.null_handling') END AS null_handling,
  CASE WHEN good THEN json_extract_string(o, '$.inferred_meaning') END AS inferred_meaning,
  CASE WHEN NOT good OR et IS NULL OR et = 'NULL' THEN []::VARCHAR[]
       WHEN et = 'VARCHAR' THEN CASE WHEN {_duck_strip("json_extract_string(o, '$.edge_cases')")} = ''
                                     THEN []::VARCHAR[] ELSE [json_extract_string(o, '$.edge_cases')] END
       WHEN et = 'ARRAY' THEN coalesce(json_extract_string(o, '$.edge_cases[*]'), []::VARCHAR[])
       ELSE [json_extract(o, '$.edge_cases')::VARCHAR] END AS edge_cases,
  CAST(CASE WHEN good THEN scaled ELSE 0 END AS DECIMAL(7, 6)) AS confidence,
  CASE WHEN good THEN coalesce(json_extract_string(o, '$.reasoning'), '{review.NO_REASONING}') END AS reasoning,
  NOT good AS error
FROM g
"""

# DuckDB statement giving the same rows as review_mappings, for testing.
REVIEW_MAPPINGS_SQL = f"""
WITH props AS ({NORMALIZE_PROPOSALS_SQL}),
d AS (SELECT DISTINCT ON (decision_id) * FROM review_decisions ORDER BY decision_id),
acc AS (SELECT * FROM d WHERE note IS NOT NULL AND {_duck_strip('note')} <> ''
          AND prompt_id IN (SELECT prompt_id FROM props)),
e AS (SELECT *,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(target_column, '')")} <> ''
             THEN {_duck_strip('target_column')} END AS e_target,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(transformation_rule, '')")} <> ''
             THEN {_duck_strip('transformation_rule')} END AS e_rule,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(null_handling, '')")} <> ''
             THEN {_duck_strip('null_handling')} END AS e_null
      FROM acc),
f AS (SELECT prompt_id, count(*) AS n,
        arg_max(decision, decision_id) AS last_decision,
        arg_max({_duck_strip('note')}, decision_id) AS last_note,
        arg_max(reviewed_at, decision_id) AS last_at,
        arg_max(e_target, decision_id) FILTER (WHERE e_target IS NOT NULL) AS e_target,
        arg_max(e_rule, decision_id) FILTER (WHERE e_rule IS NOT NULL) AS e_rule,
        arg_max(e_null, decision_id) FILTER (WHERE e_null IS NOT NULL) AS e_null
      FROM e GROUP BY prompt_id)
SELECT p.prompt_id, p.source_table, p.source_column,
  coalesce(f.e_target, p.target_column) AS target_column,
  coalesce(f.e_rule, p.transformation_rule) AS transformation_rule,
  coalesce(f.e_null, p.null_handling) AS null_handling,
  p.confidence, coalesce(f.n, 0) > 0 AS human_reviewed, f.last_note AS override_note,
  f.last_decision AS review_decision, f.last_at AS reviewed_at,
  CAST(greatest(coalesce(f.n, 0) - 1, 0) AS INTEGER) AS revision_count,
  CASE WHEN p.target_column IS NOT NULL
        AND p.target_column IS DISTINCT FROM coalesce(f.e_target, p.target_column)
       THEN p.target_column END AS original_target_column,
  CASE WHEN p.confidence >= 0.80 THEN 'auto' WHEN coalesce(f.n, 0) > 0 THEN 'resolved' ELSE 'pending' END AS state
FROM props p LEFT JOIN f USING (prompt_id)
"""

# DuckDB statements giving the same rows as the gate summaries, for testing.
COMPILE_RULES_SQL = f"""
WITH m AS ({REVIEW_MAPPINGS_SQL}),
r AS (SELECT prompt_id, source_table, source_column, target_column, transformation_rule AS logic, null_handling,
             confidence, human_reviewed, override_note,
             NOT (coalesce(confidence >= 0.80, false)
                  OR (coalesce(human_reviewed, false) AND coalesce({_duck_strip('override_note')}, '') <> ''))
               AS violation
      FROM m)
SELECT *, (count(*) OVER () > 0) AND NOT coalesce(bool_or(violation) OVER (), false) AS pipeline_ready FROM r
"""

REVIEW_STATUS_SQL = f"""
WITH m AS ({REVIEW_MAPPINGS_SQL})
SELECT count(*) AS total, count(*) FILTER (WHERE confidence < 0.80) AS gated,
       count(*) FILTER (WHERE state = 'pending') AS pending, count(*) FILTER (WHERE state = 'resolved') AS resolved,
       count(*) FILTER (WHERE state = 'auto') AS auto_passed, count(*) FILTER (WHERE revision_count > 0) AS revised,
       count(*) FILTER (WHERE state = 'pending') = 0 AND count(*) > 0 AS ready
FROM m
"""

REVIEW_STATUS_BY_TABLE_SQL = f"""
WITH m AS ({REVIEW_MAPPINGS_SQL}), p AS ({NORMALIZE_PROPOSALS_SQL})
SELECT p.source_schema, m.source_table, count(*) AS total, count(*) FILTER (WHERE p.error) AS error_proposals,
       count(*) FILTER (WHERE m.confidence < 0.80) AS gated,
       count(*) FILTER (WHERE state = 'pending') AS pending, count(*) FILTER (WHERE state = 'resolved') AS resolved,
       count(*) FILTER (WHERE state = 'auto') AS auto_passed, count(*) FILTER (WHERE state = 'pending') = 0 AS ready
FROM m JOIN p USING (prompt_id) GROUP BY p.source_schema, m.source_table
"""

REVIEW_PROVENANCE_SQL = f"""
WITH m AS ({REVIEW_MAPPINGS_SQL})
SELECT prompt_id, source_table, source_column, target_column, confidence,
       coalesce(review_decision, CASE WHEN human_reviewed THEN 'human reviewed' END, 'auto-approved') AS label,
       coalesce(human_reviewed, false) OR coalesce({_duck_strip('override_note')}, '') <> ''
         OR original_target_column IS NOT NULL AS is_override
FROM m
"""

# DuckDB statement giving the same rows as revision_history, for testing.
REVISION_HISTORY_SQL = f"""
WITH props AS ({NORMALIZE_PROPOSALS_SQL}),
d AS (SELECT DISTINCT ON (decision_id) * FROM review_decisions ORDER BY decision_id),
acc AS (SELECT * FROM d WHERE note IS NOT NULL AND {_duck_strip('note')} <> ''
          AND prompt_id IN (SELECT prompt_id FROM props)),
e AS (SELECT *,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(target_column, '')")} <> ''
             THEN {_duck_strip('target_column')} END AS e_target,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(transformation_rule, '')")} <> ''
             THEN {_duck_strip('transformation_rule')} END AS e_rule,
        CASE WHEN decision = 'override' AND {_duck_strip("coalesce(null_handling, '')")} <> ''
             THEN {_duck_strip('null_handling')} END AS e_null
      FROM acc),
s AS (SELECT prompt_id, decision, {_duck_strip('note')} AS note, reviewed_at,
        last_value(e_target IGNORE NULLS) OVER w AS t, last_value(e_rule IGNORE NULLS) OVER w AS r,
        last_value(e_null IGNORE NULLS) OVER w AS n,
        row_number() OVER w AS revision, lead(reviewed_at) OVER w AS superseded_at,
        count(*) OVER (PARTITION BY prompt_id) AS total
      FROM e WINDOW w AS (PARTITION BY prompt_id ORDER BY decision_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT p.prompt_id, 0 AS revision, NULL AS decision, NULL AS note, p.target_column, p.transformation_rule,
       p.null_handling, NULL::TIMESTAMP AS reviewed_at, s.reviewed_at AS superseded_at
FROM props p JOIN s ON s.prompt_id = p.prompt_id AND s.revision = 1
UNION ALL
SELECT s.prompt_id, CAST(s.revision AS INTEGER), s.decision, s.note, coalesce(s.t, p.target_column),
       coalesce(s.r, p.transformation_rule), coalesce(s.n, p.null_handling), s.reviewed_at, s.superseded_at
FROM s JOIN props p USING (prompt_id) WHERE s.revision < s.total
"""

# DuckDB statement giving the same rows as unmapped_source_columns, for testing.
UNMAPPED_SOURCE_COLUMNS_SQL = f"""
WITH props AS ({NORMALIZE_PROPOSALS_SQL}), r AS ({COMPILE_RULES_SQL}),
usable AS (SELECT DISTINCT p.source_schema, r.source_table, r.source_column FROM r JOIN props p USING (prompt_id)
           WHERE coalesce({_duck_strip('r.logic')}, '') <> '' AND coalesce({_duck_strip('r.target_column')}, '') <> ''),
cols AS (SELECT DISTINCT table_schema, table_name, column_name FROM column_catalog)
SELECT c.table_schema, c.table_name, c.column_name,
       CASE WHEN EXISTS (SELECT 1 FROM props p WHERE p.source_schema = c.table_schema
                           AND p.source_table = c.table_name AND p.source_column = c.column_name)
            THEN 'no usable rule' ELSE 'no proposal' END AS reason
FROM cols c
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.source_schema = c.table_schema AND u.source_table = c.table_name
                    AND u.source_column = c.column_name)
"""

# DuckDB statements giving the same rows as the lineage jobs, for testing.
SENSITIVE_INVENTORY_SQL = f"""
WITH prof AS ({PROFILE_SOURCE_TABLES_SQL})
SELECT r.source_table, r.target_column, r.source_column, prof.pii_categories AS categories
FROM mapping_rules r JOIN prof ON prof.table_name = r.source_table AND prof.column_name = r.source_column
WHERE r.source_table IS NOT NULL AND r.target_column IS NOT NULL AND prof.pii_categories <> ''
"""

DATA_DICTIONARY_SQL = f"""
WITH prof AS ({PROFILE_SOURCE_TABLES_SQL})
SELECT r.source_table, r.source_column, r.target_column, r.logic, prof.data_type, r.confidence, r.human_reviewed,
       r.override_note, r.prompt_id, prof.null_rate, prof.cardinality, prof.pii_categories,
       coalesce(prof.pii_categories, '') <> '' AS sensitive,
       CASE WHEN coalesce(r.human_reviewed, false) THEN 'human reviewed' ELSE 'auto-approved' END AS review_label
FROM mapping_rules r LEFT JOIN prof ON prof.table_name = r.source_table AND prof.column_name = r.source_column
WHERE r.source_table IS NOT NULL AND r.target_column IS NOT NULL
"""

MAPPING_CONTEXT_SQL = f"""
WITH prof AS ({PROFILE_SOURCE_TABLES_SQL}), samp AS ({PROFILE_SAMPLES_SQL}),
s AS (SELECT table_name, column_name, list(sample ORDER BY position) AS samples FROM samp GROUP BY ALL),
sib AS (SELECT a.table_name, a.column_name,
               list(b.column_name ORDER BY b.ordinal, b.column_name) FILTER (WHERE b.column_name IS NOT NULL)
                 AS siblings
        FROM prof a LEFT JOIN prof b ON a.table_name = b.table_name AND a.column_name <> b.column_name
        GROUP BY ALL),
fk AS (SELECT DISTINCT table_name AS ft, column_name AS fc, referenced_table_name AS tt,
              referenced_column_name AS tc FROM fk_constraints WHERE table_schema = 'ops_legacy'),
o AS (SELECT ft, fc, list_sort(list(DISTINCT tt || '.' || tc)) AS refs_out FROM fk GROUP BY ALL),
i AS (SELECT tt, tc, list_sort(list(DISTINCT ft || '.' || fc)) AS refs_in FROM fk GROUP BY ALL)
SELECT p.table_name, p.column_name, p.data_type, p.null_rate, p.cardinality, p.primary_key,
       coalesce(s.samples, []) AS samples, coalesce(sib.siblings, []) AS siblings,
       coalesce(o.refs_out, []) AS refs_out, coalesce(i.refs_in, []) AS refs_in
FROM prof p
LEFT JOIN s USING (table_name, column_name)
LEFT JOIN sib USING (table_name, column_name)
LEFT JOIN o ON o.ft = p.table_name AND o.fc = p.column_name
LEFT JOIN i ON i.tt = p.table_name AND i.tc = p.column_name
"""
