"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in random order, gone through several
times and drained at a rate equal to its target. The virtual finish time of a
document is the number of words its source has sent once it is through, divided
by that target. All copies of all sources are sorted by finish time over the
whole cluster and taken in this order until the total budget is spent.

At that moment one document of each source is in transit. Such documents are
sorted in pieces of PIECE words, so each source comes within a few words of its
target however long its documents are.

Running sums never see a whole source: documents fall into SLOTS slots by a
hash, slots are summed first, and only the documents of one slot are ordered
within a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termindex.llm.tables import free_name
from termindex.operators.order import running_total
from termindex.sources.storage import new_run_dir, stage

SLOTS, PIECE = 4096, 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in order of code
    point, null last, take the ``weights`` in turn and divide ``share`` times
    all words. No target exceeds ``repeats`` times its source; what is over
    goes to the others by weight.

    The sources that reach their limit are those with the smallest limit per
    weight. With the sources in that order, every source is tried as the first
    one below its limit. The right one has the highest level of those that fit.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
    ranked = ranked.withColumn("limit", repeats * F.col("source_size"))
    tight = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", budget / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    levels = levels.withColumn("level", F.max(fits).over(everything))
    return levels.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def _sent_before(rows: DataFrame, by: list[Column]) -> DataFrame:
    """Add ``sent``: words of the same source in front of each document."""
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("slots_before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))).drop("slot_size")
    slots = slots.toDF("slot_source", "slot_number", "slots_before")
    inside = Window.partitionBy("source", "slot").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("slot") == F.col("slot_number"))
    )
    return joined.withColumn("sent", F.col("slots_before") + F.col("inside")).drop("slot_source", "slot_number", "slots_before", "inside")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 1
) -> DataFrame:
    """How much of each document a mix of all sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. See ``source_targets`` for weights, share and repeats. A source is
    gone through up to ``repeats`` times in the same random order, which
    depends on ``seed`` and the documents alone. The document in transit when
    the budget is spent is taken in part.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``finish`` (virtual time at which its first copy is through; null in a
    source without words). A null text has no words. Equal rows are
    interchangeable.
    """
    folder = new_run_dir(docs.sparkSession, "mix")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("slot", F.pmod("place", F.lit(SLOTS)))
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    sent = _sent_before(rows, [F.col("place"), F.col("doc_id"), F.col("size")])
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, weights, share, repeats), f"{folder}/targets")
    named = targets.withColumnRenamed("source", "target_source")
    queued = sent.join(named, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    queued = stage(queued.withColumn("finish", F.try_divide(F.col("sent") + F.col("size"), "target")), f"{folder}/queued")

    copies = queued.where("size > 0").select("row", "doc_id", "size", "sent", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy"))
    copies = copies.withColumn("begin", F.col("sent") + F.col("copy") * F.col("source_size"))
    transit = (F.col("begin") < F.col("target")) & (F.col("begin") + F.col("size") > F.col("target"))
    cuts = F.when(transit, F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(PIECE).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    pieces = copies.withColumn("whole", ~transit).withColumn("cut", F.explode(cuts))
    words = F.when(F.col("whole"), F.col("size")).otherwise(F.least(F.lit(PIECE), F.col("size") - F.col("cut")))
    pieces = pieces.select("row", "doc_id", "copy", "cut", words.alias("words"), ((F.col("begin") + F.col("cut") + words) / F.col("target")).alias("through"))
    ordered = running_total(pieces, [F.col(c) for c in ("through", "doc_id", "row", "copy", "cut")], F.col("words"), f"{folder}/order")
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    taken = ordered.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.least(F.col("words"), budget - F.col("before")))).alias("taken"))
    mixed = queued.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", "finish")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, as often as the mix takes them.

    Texts stay whole: the document that the mix takes in part counts if at
    least half of it is taken. Documents without words are left out. The rows
    have no order, since token files are written by doc_id; for training, read
    them in an order shuffled anew.
    """
    number, copies = free_name(docs, "mixed_id"), free_name(docs, "mixed_copies")
    mix = mix_sources(docs, weights, share, repeats).groupBy("doc_id").agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times"))
    mix = mix.select(F.col("doc_id").alias(number), F.round("times").cast("int").alias(copies)).where(F.col(copies) > 0)
    taken = docs.join(mix, F.col("doc_id").eqNullSafe(F.col(number)))
    return taken.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*(docs[c] for c in docs.columns))
