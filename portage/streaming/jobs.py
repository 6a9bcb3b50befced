"""Structured Streaming versions of ingest, monitoring, audit verification,
review folding and proposal normalising.

Every query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Sinks are idempotent per micro-batch: file sinks commit
through the streaming log, and ``foreachBatch`` writers put each batch into a
partition named for its batch id with dynamic partition overwrite, so a
replayed batch replaces its own output instead of adding to it.

Keyed states that need the full history of a key (an audit chain, a
mapping's decisions) are recomputed per micro-batch only for the keys that
batch touched, from the stored history of those keys; the current state of a
key is its row from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portage.functions.text import rate4
from portage.operators import audit, review
from portage.operators.rules import Rule, apply_rules
from portage.sources import sinks

BATCH = "stream_batch"
BUCKET = "key_bucket"
KEY_BUCKETS = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or file) as a stream, with the schema of what is there now."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def encounter_ingest(stream: DataFrame, rules: list[Rule], key: str, target_dir: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Transform arriving encounters by their rules, drop re-delivered repeats
    (same key), and append to a Parquet target through the file sink.

    No watermark is used, so no row is ever dropped for arriving late.  The
    seen keys grow with the input, so this query keeps them in RocksDB, on
    disk rather than in executor memory; other queries of the session keep
    their own setting.
    """
    out = apply_rules(stream.dropDuplicates([key]), rules)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:  # a query takes over the session's settings when it starts
        return _run(out.writeStream.format("parquet").option("path", target_dir).outputMode("append"), checkpoint, once)
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def null_monitor(stream: DataFrame, result_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running row and null counts per column, rewritten as a whole each batch."""
    cols = stream.columns
    counts = stream.agg(
        F.count(F.lit(1)).alias("rows_seen"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])

    def write(batch: DataFrame, batch_id: int) -> None:
        long = batch.select("rows_seen", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(cols)])).alias("s")).select(
            "s.column_name", F.col("rows_seen").cast("long").alias("rows_seen"),
            F.col("s.null_count").cast("long").alias("null_count"),
            rate4(F.col("s.null_count"), F.col("rows_seen")).alias("null_rate"),
            F.lit(batch_id).cast("long").alias(BATCH))
        long.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(
            result_dir)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


def latest_null_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    df = spark.read.parquet(result_dir)
    last = df.agg(F.max(BATCH).alias(BATCH))
    return df.join(last, BATCH).drop(BATCH)


def _keyed_refresh(store_dir: str, result_dir: str, key: str, dedupe: list[str] | None,
                   compute: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = KEY_BUCKETS):
    """foreachBatch writer: store new rows, recompute touched keys, write their state.

    Stored history is partitioned by the batch and by a hash bucket of the
    key.  A micro-batch reads back only the buckets its keys fall in, so the
    work per batch follows the keys it touched, not the whole history.
    Repeats share their key, so de-duplicating within those buckets is enough.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
        hit = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
        fresh = tagged.dropDuplicates(dedupe) if dedupe else tagged
        if dedupe and _exists(spark, store_dir):
            seen = (spark.read.parquet(store_dir).filter(F.col(BUCKET).isin(hit))
                    .filter(F.col(BATCH) != batch_id).select(*dedupe))
            fresh = fresh.join(seen, dedupe, "left_anti")
        (fresh.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, BUCKET).parquet(store_dir))
        touched = batch.select(key).distinct()
        history = (spark.read.parquet(store_dir).filter(F.col(BUCKET).isin(hit))
                   .join(touched, key, "left_semi").drop(BATCH, BUCKET))
        state = compute(history, touched)
        (state.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(result_dir))

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    return sinks.table_exists(spark, path)


def latest_by_key(spark: SparkSession, result_dir: str, key: str) -> DataFrame:
    """Each key's row from the latest batch that touched it."""
    df = spark.read.parquet(result_dir)
    w = Window.partitionBy(key)
    return df.withColumn("__last", F.max(BATCH).over(w)).filter(F.col(BATCH) == F.col("__last")).drop(
        "__last", BATCH)


def audit_verify(stream: DataFrame, store_dir: str, result_dir: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Verify chains as entries arrive in any order; repeated rows are kept,
    since a repeated entry is itself a defect the verifier must see."""
    sink = _keyed_refresh(store_dir, result_dir, "chain_id", None, lambda hist, _: audit.verify_chains(hist))
    return _run(stream.writeStream.foreachBatch(sink), checkpoint, once)


def review_state(stream: DataFrame, proposals: DataFrame, store_dir: str, result_dir: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Fold decisions as they arrive, in decision_id order whatever the arrival
    order; a repeated decision_id counts once."""

    def compute(history: DataFrame, touched: DataFrame) -> DataFrame:
        props = proposals.join(touched, "prompt_id", "left_semi")
        return review.review_state(props, history)

    sink = _keyed_refresh(store_dir, result_dir, "prompt_id", ["decision_id"], compute)
    return _run(stream.writeStream.foreachBatch(sink), checkpoint, once)


def current_review_state(spark: SparkSession, proposals: DataFrame, result_dir: str) -> DataFrame:
    """Latest state of touched mappings plus untouched proposals as they stand."""
    empty = spark.createDataFrame([], "decision_id bigint, prompt_id string, decision string, note string, "
                                      "target_column string, transformation_rule string, null_handling string, "
                                      "reviewed_at timestamp_ntz")
    base = review.review_state(proposals, empty)
    if not _exists(spark, result_dir):
        return base
    latest = latest_by_key(spark, result_dir, "prompt_id")
    return base.join(latest.select("prompt_id"), "prompt_id", "left_anti").unionByName(
        latest.select(*base.columns))


def proposal_normalize(stream: DataFrame, target_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Normalise model answers as they arrive; a re-delivered prompt_id is dropped."""
    out = review.normalize_proposals(stream)
    return _run(out.writeStream.format("parquet").option("path", target_dir).outputMode("append"),
                checkpoint, once)


def await_all(q: StreamingQuery) -> None:
    q.processAllAvailable()
    q.stop()
    q.awaitTermination()


__all__ = ["read_stream", "encounter_ingest", "null_monitor", "latest_null_counts", "audit_verify",
           "review_state", "current_review_state", "proposal_normalize", "latest_by_key", "await_all"]
