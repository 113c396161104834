"""Mixing sources to target weights, counted in words.

Each source's target is its weighted share of the mixture, at most ``MOST_REPEATS`` times what it holds;
what is cut off goes to the others by weight. Its repetition rate is the target over its size: every
document is taken as often as the rate's whole part says, and once more if a hashed draw falls below
the fraction. Several hash seeds are tried per source, and the one whose total comes nearest the
target is used, so small sources and very long documents do not throw the mixture off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stimmung.session import cut_lineage

MOST_REPEATS = 2
SEEDS = 64
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """White-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def mixing_plan(sizes: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), total_percent: int = 150) -> DataFrame:
    """One row per source of ``sizes(id, source, size)``: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    Sources take the ``weights`` in turn, by code point with null last, and share ``total_percent`` of all
    words. A source without words has target and rate 0."""
    every = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("place") - 1) % len(weights)))
               .withColumn("full_at", MOST_REPEATS * F.col("source_size") / F.col("weight")))
    # Sources fill up in the order of ``full_at``. The level is what each unit of weight gets.
    earlier = every.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(MOST_REPEATS * F.col("source_size")).over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(every) * total_percent / 100 - filled) / open_weight
    levels = sources.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(every)["level"]
    target = F.least(MOST_REPEATS * F.col("source_size"), F.coalesce(first, F.col("full_at")) * F.col("weight"))
    plan = (levels.withColumn("target", target.cast("double"))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))
    plan = cut_lineage(plan)

    drawn = sizes.join(_to_every_task(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    sums = drawn.groupBy("of", "target").agg(
        *[F.sum(F.col("size") * copies(F.col("id"), F.col("rate"), F.lit(k))).alias(f"s{k}") for k in range(SEEDS)])
    miss = [F.struct(F.abs(F.col(f"s{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    seeds = sums.select("of", F.array_min(F.array(*miss))["seed"].alias("seed"))
    return cut_lineage(plan.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def _to_every_task(plan: DataFrame) -> DataFrame:
    """The plan marked for broadcast while it has at most ``BROADCAST_SOURCES`` rows, so documents stay where
    they are; beyond that Spark joins by source and splits large ones at run time."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def copies(id_: Column, rate: Column, seed: Column) -> Column:
    """How often a document is taken at ``rate``."""
    draw = F.pmod(F.xxhash64(id_, seed), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), total_percent: int = 150) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, and ``taken``, the
    words that the mixture takes from the document, repeats counted.

    Null ids share one draw per source, as do rows that repeat an id. Reruns agree."""
    sizes = cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    plan = mixing_plan(sizes, weights=weights, total_percent=total_percent)
    placed = sizes.join(_to_every_task(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    return placed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * copies(F.col("id"), F.col("rate"), F.col("seed"))).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     weights: tuple[float, ...] = (5, 2, 1), total_percent: int = 150) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, with its number in ``copy`` (from 1).
    Texts are not shuffled; only the plan, one row per source, is joined to them."""
    sizes = cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    plan = mixing_plan(sizes, weights=weights, total_percent=total_percent)
    plan = plan.select(F.col("source").alias("_of"), F.col("rate").alias("_rate"), F.col("seed").alias("_seed"))
    names = [c for c in docs.columns if c != "copy"]
    taken = copies(F.col(id_col).cast("long"), F.col("_rate"), F.col("_seed")).cast("int")
    placed = docs.join(_to_every_task(plan), F.col(source_col).cast("string").eqNullSafe(F.col("_of"))).withColumn("_copies", taken)
    return placed.filter("_copies > 0").select(*names, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
