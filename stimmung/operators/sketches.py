"""Bounded-memory summaries: approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(f"distinct_{column}"))


def heavy_hitters(df: DataFrame, group: str, item: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``support`` of their group's rows, with estimated counts, in one pass.

    Each task keeps a frequent-items sketch of at most ``tracked`` items per group; sketches merge in an
    ordinary aggregation. Estimates are within ``4 n / tracked`` of the exact count. Items are reported from
    ``0.75 * support * n`` on: every item at or above ``support`` then is, and none below half of it.
    """
    most = int(2 / support)
    found = df.groupBy(group).agg(
        F.count("*").alias("_n"),
        F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(tracked)).alias("_top"))
    rows = found.select(group, "_n", F.inline("_top").alias("item", "estimated_count"))
    return rows.where(F.col("estimated_count") >= F.lit(0.75 * support) * F.col("_n")).select(
        group, F.col("item").alias(item), "estimated_count")
