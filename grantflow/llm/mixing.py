"""Mixing sources of text to target weights with capped water-filling, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.storage import saved

#: Steps into which the seeded order of a source's documents is cut to find where its last copies end.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes. A target
    stops at ``max_epochs`` times its source's size and the rest is shared again by weight: sorted by size over
    weight, the capped sources are a prefix. The level that the rest would share rises while a capped source is taken out and
    falls afterwards, so the highest one is right.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) - capped) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    weighed = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    levels = weighed.withColumn("level", level)
    return levels.withColumn("level", F.max("level").over(all_rows)).select(
        "source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """How often each document (``doc_id``, ``text``, ``source``) enters the mix.

    A source whose target is r times its size has each document floor(r) times, and once more for documents in a
    seeded order until the target is reached to within one document. One row per document: doc_id, source, size,
    source_size, target, repeats, taken (size times repeats). Null texts and texts without words have size 0 and
    enter as often as others of their place in the order; a null source is a source; repeated rows count each.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "size", "text_key")
    sized = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                              F.xxhash64("text").alias("text_key"))
                  .withColumn("at", key).withColumn("step", F.pmod("at", F.lit(STEPS))), "sizes")
    steps = sized.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    sources = targets(steps.groupBy("source").agg(F.sum("step_size").alias("source_size")), weights, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    whole = F.floor(rate + 1e-12)
    sources = sources.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
                             F.greatest(F.lit(0.0), (rate - whole) * F.col("source_size")).alias("extra"))
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("earlier", F.coalesce(F.sum("step_size").over(before), F.lit(0))).join(
        sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    steps = steps.select(F.col("source").alias("of"), F.col("step").alias("of_step"), "source_size", "target", "whole", "extra", "earlier")
    inside = Window.partitionBy("source", "step").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("of_step")))
    once_more = F.col("earlier") + F.col("within") + F.col("size") / 2 < F.col("extra")
    repeats = (F.col("whole") + once_more.cast("int")).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", "text_key", repeats.alias("repeats"),
                         (F.col("size") * repeats).alias("taken"))


def _key(text_key: Column) -> Column:
    doc_id, source = F.col("doc_id").cast("long"), F.col("source").cast("string")
    return F.xxhash64(doc_id.isNull(), doc_id, source.isNull(), source, text_key).alias("key")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each as often as ``mix`` takes it.

    Rows equal in id, source and text share what ``mix`` takes of them all as evenly as whole copies allow.
    """
    counts = mix(docs, **options).select(_key(F.col("text_key")), "repeats").groupBy("key").agg(F.count("key").alias("n"), F.sum("repeats").alias("total"))
    rows = docs.select(F.struct("*").alias("row"), _key(F.xxhash64("text"))).join(counts.where("total > 0"), "key")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("n"))
    repeats = F.expr("int(total div n)") + (F.col("nth") <= F.col("total") % F.col("n")).cast("int")
    copies = rows.withColumn("nth", nth).select("row", F.explode(F.array_repeat(F.lit(0), repeats)))
    return copies.select(*[F.col("row")[c].alias(c) for c in docs.columns])
