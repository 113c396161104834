"""Exact ranks inside very large groups without putting a group in one task.

A group (for instance all positive French posts) is split into *chunks* that are a prefix of
the ordering, such as the day and file a post came from. Rows are numbered inside each chunk,
and each chunk's offset is the running total of the chunk sizes before it, computed on the
small table of chunk counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ordinal(df: DataFrame, group: Sequence[str], chunk: Sequence[str], order: Sequence[str | Column],
            out: str = "ordinal") -> DataFrame:
    """1-based position of each row within ``group`` in the order ``(chunk..., order...)``.

    ``chunk`` columns must be plain column names; rows equal in every order column get
    consecutive, arbitrary positions.
    """
    keys = [*group, *chunk]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_chunk_rows"))
    before = Window.partitionBy(*group).orderBy(*_cols(chunk)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*_cols(order)))
    numbered = df.withColumn("_local", local)
    cond = reduce(lambda a, b: a & b, [numbered[k].eqNullSafe(offsets[k]) for k in keys])
    joined = numbered.join(offsets, cond).select(numbered["*"], offsets["_offset"])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_offset", "_local")
