"""Mixing of sources to target weights along a training curriculum.

Each source gets a target: a share of the training words by its weight, at
most ``most_repeats`` times its own size.  Its weight may rise or fall while
training runs.  The integral of that schedule is the source's cumulative
demand, and inverting it turns a document's place in its source into the
moment of training at which the document is due.  Documents sorted by that
position give the curriculum.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portage.llm.tables import Workspace, read_table

WORD = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (3.0, 1.0, 2.0)
SLICES = 4096  # parts of a source whose word counts are summed before any running total


def source_weights(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> DataFrame:
    """(source, source_size, weight, slope): sources by code point, null last, take the weights in turn.

    A source's share moves from 1 + slope times its mean to 1 - slope times
    it, so heavier sources come earlier.  There is one row for each source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    lightest, spread = min(weights), max(weights) - min(weights) or 1.0
    return by_source.withColumn("weight", weight).withColumn(
        "slope", (F.col("weight") - lightest) / spread - 0.5)


def source_targets(sources: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """``sources`` with ``target``: words by weight, none above ``most_repeats`` times its size.

    What a full source leaves over goes to the others by weight.  The sources
    that fill up first have the least room for their weight, so one pass in
    that order finds the level at which everything is given out.
    """
    room = F.col("source_size") * most_repeats
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (total * share - F.coalesce(F.sum(room).over(before), F.lit(0))) / F.sum("weight").over(after)
    open_level = F.max(F.when(level * F.col("weight") <= room, level)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levelled = sources.select("*", level.alias("level")).withColumn("open_level", open_level)
    return levelled.withColumn("target", F.least(room, F.coalesce(F.col("open_level") * F.col("weight"), room))).drop(
        "level", "open_level")


def moment(share: Column, slope: Column) -> Column:
    """When a source has met ``share`` of its demand: the inverse of t + slope * (t - t * t)."""
    b = 1 + slope
    return F.when(slope == 0, share).otherwise(
        2 * share / (b + F.sqrt(F.greatest(b * b - 4 * slope * share, F.lit(0.0)))))


def mix_sizes(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
              most_repeats: float = 2.0) -> DataFrame:
    """``sizes`` (id, source, size, ...) with source_size, target, slope, before and taken.

    Documents stand in their source in a fixed random order; ``before`` counts
    the words ahead of one.  A source is read in that order, again from its
    start when it ends, until its target is met, and ``taken`` are the words
    of a document read in all passes.  So a source misses its target by less
    than a word.  Running totals are built from sums over hashed slices; a
    source with a third of all documents is still ordered by many tasks.
    """
    targets = source_targets(source_weights(sizes, weights), share, most_repeats)
    order = F.xxhash64("doc_id", "size")
    placed = sizes.withColumn("order", order).withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(SLICES)))
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
    slices = slices.join(targets, slices["source"].eqNullSafe(targets["source"])).select(
        slices["source"].alias("its_source"), F.col("slice").alias("its_slice"), "ahead", "source_size", "target", "slope")
    joined = placed.join(slices, placed["source"].eqNullSafe(slices["its_source"]) & (F.col("slice") == F.col("its_slice")))
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    goal = F.round("target").cast("long")
    passes = [F.greatest(F.lit(0), F.least("size", goal - F.col("source_size") * k - F.col("before")))
              for k in range(int(-(-most_repeats // 1)))]
    taken = sum(passes[1:], passes[0]).cast("long")
    return joined.withColumn("before", before).withColumn("taken", taken).drop(
        "order", "slice", "its_source", "its_slice", "ahead")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words between ASCII white space; 0 for a null text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, in training order: its size, its source's target, and the words that the mix takes of it."""
    work = Workspace(spark, "mixing")
    sizes = work.keep(document_sizes(read_table(spark, base_dir, "documents")), "sizes")
    return mix_sizes(sizes).withColumn("position", moment(
        F.least(F.lit(1.0), F.try_divide("before", "target")), F.col("slope"))).select(
        "doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")


def curriculum(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix in training order; one read twice is there twice.

    A document of which the mix takes only a part is cut after its last word
    taken.  Documents without words take no room in a mix and stay as they
    are, once.  An empty table gives an empty result.
    """
    work = Workspace(spark, "curriculum")
    columns = docs.columns
    row = docs.select(F.struct(*columns).alias("row"), "doc_id", "source",
                      F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = work.keep(row.select("doc_id", "source", "size"), "sizes")
    plan = mix_sizes(sizes).groupBy("doc_id", "size").agg(*(F.max(c).alias(c) for c in (
        "taken", "before", "source_size", "target", "slope")))
    plan = work.keep(plan.withColumnsRenamed({"doc_id": "its_id", "size": "its_size"}), "plan")
    due = row.drop("source").join(plan.hint("shuffle_hash"), row["doc_id"].eqNullSafe(plan["its_id"]) & (
        row["size"] == plan["its_size"]))
    copies = F.when(F.col("size") == 0, F.array(F.lit(0))).otherwise(F.filter(
        F.array(F.least("taken", "size"), F.greatest(F.col("taken") - F.col("size"), F.lit(0))), lambda n: n > 0))
    due = due.select("row", "size", "before", "source_size", "target", "slope", F.posexplode(copies).alias("again", "words"))
    share = F.least(F.lit(1.0), F.coalesce(F.try_divide(
        F.col("before") + F.col("again") * F.col("source_size"), F.col("target")), F.lit(0.0)))
    cut = F.when(F.col("words") < F.col("size"), F.array_join(
        F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int")), " "))
    due = due.select(moment(share, F.col("slope")).alias("position"), *(
        F.coalesce(cut, F.col("row.text")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))
    return due.orderBy("position", "doc_id").select(*columns)
