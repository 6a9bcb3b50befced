"""Secret scans of a versioned corpus, with a ledger of what was scanned.

Every version of a text is a blob, named by the digest of its content.  The
ledger remembers which blobs were scanned by which rule versions, so a run
reads only blobs that are new, or that a changed rule has not seen.  Findings
are then joined back to every path that holds the blob.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; one counts if ``group`` has ``least`` characters.

    ``hint`` matches every text that has a finding, and is cheaper to test.
    Change ``version`` with any other field, so that old blobs are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str


KEYWORDS = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", 1, KEYWORDS + "([A-Za-z0-9+/_.=-]+)", 2, 12, KEYWORDS + "[A-Za-z0-9+/_.=-]{12}"),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string, version: int>>"
LEDGER = f"blob binary, scanned array<string>, spans {SPANS}"
REDACTED = "[SECRET]"


def blob_id(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches, in characters: the text between matches gives their places."""
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, hit: Column) -> Column:
        begin = state["at"] + F.length(hit["gap"])
        end = begin + F.coalesce(F.length(hit["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        counts = F.coalesce(F.length(hit["value"]) >= rule.least, F.lit(False))
        return F.struct(end.cast("bigint").alias("at"), F.when(
            counts, F.concat(state["spans"], F.array(span).cast(SPANS))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(hits, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast(SPANS))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def scan_unseen(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the blobs of ``docs`` (doc_id, text) that some rule has not scanned.

    One row of each group of copies is picked by its id before any text is
    moved to it, and only rules that a blob has not met are run.  Rows that
    repeat both id and text may give equal ledger rows.
    """
    names = F.array(*(F.lit(f"{r.kind}@{r.version}") for r in rules))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), blob_id().alias("blob"))
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"))
    todo = texts.groupBy("blob").agg(F.min("doc_id").alias("picked")).join(seen, "blob", "left").select(
        F.col("blob").alias("new_blob"), "picked",
        F.array_except(names, F.coalesce("scanned", F.array().cast("array<string>"))).alias("todo")).where("size(todo) > 0")
    picked = texts.join(todo.hint("shuffle_hash"), (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("picked")))
    spans = F.concat(*(F.when(F.array_contains("todo", f"{r.kind}@{r.version}"), rule_spans(F.col("text"), r, k))
                       .otherwise(F.array().cast(SPANS)) for k, r in enumerate(rules)))
    return picked.select("blob", F.col("todo").alias("scanned"), spans.alias("spans"))


def current_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) of blobs with findings by these rule versions, in text order."""
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    kept = ledger.where("size(spans) > 0").withColumn("spans", F.filter("spans", lambda s: F.array_contains(
        current, F.struct(s["kind"].alias("kind"), s["version"].alias("version")))))
    found = kept.groupBy("blob").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return found.select("blob", F.array_sort(F.array_distinct("spans")).alias("spans")).where("size(spans) > 0")


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``docs``, and the ledger rows to append.

    The first result is (doc_id, spans), one for each row; spans are empty
    where there is nothing, as for a null or empty text.  The second covers
    the blobs that ``ledger`` did not hold and is already written.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "secrets")
    ledger = empty_ledger(spark) if ledger is None else ledger
    added = work.keep(scan_unseen(docs, ledger, rules), "ledger")
    found = current_findings(ledger.unionByName(added), rules)
    paths = docs.select("doc_id", blob_id().alias("blob"))
    return paths.join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")), added


def find_with_ledger(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``docs``; what was scanned is added to the ledger stored in ``ledger_dir``.

    A later run with the same ledger scans only new texts, and old ones by new rule versions.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)
    found, added = find_secrets(docs, spark.read.schema(LEDGER).parquet(ledger_dir), rules)
    found = Workspace(spark, "findings").keep(found, "found")
    added.write.mode("append").parquet(ledger_dir)
    return found


def secrets_in_documents(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """For every document: its secrets by kind, and their places.  With ``ledger_dir`` only unseen texts are scanned."""
    docs = read_table(spark, base_dir, "documents")
    found = find_with_ledger(docs, ledger_dir) if ledger_dir else find_secrets(docs)[0]
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(of(r.kind) for r in RULES), F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of spans that overlap, replaced by a mark."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(REDACTED)))
            .otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, add, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    work = Workspace(spark, "redaction")
    found = current_findings(work.keep(scan_unseen(docs, empty_ledger(spark)), "ledger"))
    found = found.select(F.col("blob").alias("found_blob"), F.col("spans").alias("found_spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), blob_id().alias("blob"))
    joined = rows.join(found.hint("shuffle_hash"), F.col("blob") == F.col("found_blob"), "left")
    text = F.col("row.text")
    clean = F.when(F.col("found_spans").isNull(), text).otherwise(redacted(text, F.col("found_spans")))
    return joined.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
