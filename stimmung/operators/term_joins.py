"""Joining the terms of many posts with a table of terms.

A few terms make up most of every text, so a plain join by term sends most rows to a few tasks once the table is too large
to broadcast. Here the commonest terms never travel: their part of the table does. Nor do most terms that the table lacks,
such as the many word sequences that only one post has: a small table of bits tells them apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.session import cut_lineage

# Terms that every executor can hold at once; with their figures they take some ten megabytes.
COMMON_TERMS = 100_000
# The commonest terms are told apart to within this share of the table.
RANK_STEPS = 100_000
# Hashes of a table's terms are marked in at most this many rows of 64 bits.
BIT_ROWS = 1 << 21


def _hash(df: DataFrame, on: Sequence[str], types: DataFrame) -> Column:
    return F.xxhash64(*[df[c].cast(types.schema[c].dataType) for c in on])


def mark_possible(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with ``_possible``: false only if ``table`` surely has no row with the same values of ``on``."""
    row, bit = F.expr(f"pmod(_hash, {BIT_ROWS})"), F.expr("cast(pmod(shiftright(_hash, 32), 64) as int)")
    bits = table.select(_hash(table, on, table).alias("_hash")).groupBy(row.alias("_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    placed = rows.withColumn("_hash", _hash(rows, on, table)).withColumns({"_row": row, "_bit": bit})
    met = placed.join(F.broadcast(bits), "_row", "left")
    return met.select(*rows.columns, F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False)).alias("_possible"))


def join_terms(rows: DataFrame, table: DataFrame, on: Sequence[str], often: Column, how: str = "inner",
               most: int | None = None) -> DataFrame:
    """Join ``rows``, one per post and term, with ``table``, which has one row per value of ``on``.

    The last column of ``on`` is the term and ``often`` grows with how common it is. ``how`` is ``inner`` or ``left``; a row
    without a term meets nothing. Up to ``most`` terms (``COMMON_TERMS`` by default) the table is broadcast. Of a larger
    table only the commonest terms are, and the rows of other terms that it may hold are shuffled to it. The result is the
    same."""
    on, most = list(on), most or COMMON_TERMS
    ranked = cut_lineage(table.withColumn("_often", often))
    table, n = ranked.drop("_often"), ranked.count()
    if n <= most:
        return rows.join(F.broadcast(table), on, how)
    least = ranked.agg(F.percentile_approx("_often", 1 - most / n, RANK_STEPS)).first()[0]
    common = ranked.where(F.col("_often") > least).drop("_often")
    marked = mark_possible(rows, table, on)
    met = marked.join(F.broadcast(common.withColumn("_met", F.lit(True))), on, "left")
    done = F.col("_met") if how == "inner" else F.col("_met") | ~F.col("_possible")
    others = marked.where("_possible").drop("_possible").join(F.broadcast(common.select(*on)), on, "left_anti")
    return met.where(done).drop("_met", "_possible").unionByName(others.join(table.hint("merge"), on, how))
