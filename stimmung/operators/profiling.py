"""Exploration of the raw harvests: fields, values, repeats and files.

All profiles are single aggregations over the harvest tables; nothing is collected to the
Spark driver and no repeat is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stimmung.functions.calendar import harvest_file_fields, is_late_delivery


def source_field_names(df: DataFrame) -> list[str]:
    st = df.schema["_source"].dataType
    assert isinstance(st, T.StructType)
    return st.fieldNames()


def discover_fields(df: DataFrame) -> DataFrame:
    """Per source and ``_source`` field: rows where the field is present (not null).

    ``df`` is one harvest table with a ``source`` column. Fields never present are left out.
    """
    names = source_field_names(df)
    agg = df.groupBy("source").agg(*[F.count(F.col(f"_source.{n}")).alias(n) for n in names])
    stacked = agg.select("source", F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"`{n}`").alias("present")) for n in names])).alias("f"))
    return stacked.select("source", "f.field", "f.present").where(F.col("present") > 0)


def flatten_envelope(df: DataFrame) -> DataFrame:
    """One column per ``_source`` field, ``_id`` renamed ``id``; list fields are joined with
    single spaces into ``{field}_text`` (null elements skipped, a null list stays null). Every
    column but ``id`` is null when ``_source`` is null; repeats are kept."""
    cols = [F.col("_id").alias("id")]
    for field in df.schema["_source"].dataType.fields:
        c = F.col(f"_source.{field.name}")
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(c, " ").alias(f"{field.name}_text"))
        else:
            cols.append(c.alias(field.name))
    return df.select(*cols)


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a take-ordered plan; no full sort)."""
    return df.orderBy(*order).limit(n)


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of ``fields`` (``_source`` sub-fields), per source."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_source.{f}").alias("value")) for f in fields]))
    return (df.select("source", pairs.alias("p"))
              .where(F.col("p.value").isNotNull())
              .groupBy("source", F.col("p.field").alias("field"), F.col("p.value").alias("value"))
              .agg(F.count("*").alias("count")))


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Ids on two or more rows of a source, with their rows, files and distinct versions.

    A null ``_source`` counts as a version. Versions and files are made distinct apart from each other, so an id on
    very many rows is no hot key. Versions are told apart by a SHA-256 digest: no text is shuffled or held in memory.
    """
    key = ["source", F.col("_id").alias("id")]
    content = F.unhex(F.sha2(F.to_json("_source", {"ignoreNullFields": "false"}), 256))
    versions = df.groupBy(*key, content.alias("version")).agg(F.count("*").alias("rows")).select(
        "source", "id", "rows", F.lit(0).alias("files"), F.lit(1).alias("versions"))
    files = df.select(*key, "file_name").distinct().select(
        "source", "id", F.lit(0).alias("rows"), F.lit(1).alias("files"), F.lit(0).alias("versions"))
    sums = versions.unionByName(files).groupBy("source", "id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "files", "versions")])
    return sums.where(F.col("rows") > 1)


def harvest_profile(df: DataFrame) -> DataFrame:
    """Records, distinct and repeated ids, exact repeats, missing envelopes and languages, files.

    Whole rows are aggregated once (repeated rows collapse in the map-side partial aggregate,
    and a hot id is spread over tasks by its versions and files); per-id and per-source figures
    are aggregates of that. File counts come from a scan of ``file_name`` alone, and the two
    branches meet in a union and a final aggregate rather than a join.
    """
    whole = df.groupBy("source", "_id", "_source", "file_name").agg(F.count("*").alias("n"))
    per_id = whole.groupBy("source", "_id").agg(
        F.sum("n").alias("rows"), F.count("*").alias("whole_rows"),
        F.sum(F.when(F.col("_source").isNull(), F.col("n")).otherwise(0)).alias("null_source"),
        F.sum(F.when(F.col("_source.lang").isNull(), F.col("n")).otherwise(0)).alias("null_lang"))
    ids = per_id.groupBy("source").agg(
        F.sum("rows").alias("records"), F.count("*").alias("distinct_ids"),
        F.count_if(F.col("rows") > 1).alias("repeated_ids"),
        (F.sum("rows") - F.sum("whole_rows")).alias("exact_repeats"),
        F.sum("null_source").alias("null_source"), F.sum("null_lang").alias("null_lang"))
    files = (df.select("source", "file_name").distinct()
               .groupBy("source").agg(F.count("*").alias("files"),
                                      F.count_if(is_late_delivery("file_name")).alias("late_files")))
    both = ids.unionByName(files, allowMissingColumns=True)
    metrics = ["records", "distinct_ids", "repeated_ids", "exact_repeats", "null_source", "null_lang",
               "files", "late_files"]
    return both.groupBy("source").agg(*[F.coalesce(F.max(m), F.lit(0)).cast("long").alias(m) for m in metrics])


def file_inventory(df: DataFrame) -> DataFrame:
    """One row per harvest file: date fields, records, distinct ids and late delivery."""
    agg = df.groupBy("source", "file_name").agg(
        F.count("*").alias("records"), F.count_distinct("_id").alias("distinct_ids"))
    f = harvest_file_fields("file_name")
    return agg.select(
        "file_name", "source", f["folder"].alias("folder"), f["month_num"].alias("month_num"),
        f["month"].alias("month"), f["day"].alias("day"), f["file_part"].alias("file_part"),
        "records", "distinct_ids", is_late_delivery("file_name").alias("late"))


def top_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``; ties go to the smaller value.

    Only the top ``k`` rows leave the partial aggregation (a take-ordered plan), so no single
    task sees the whole table.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(column))).cast("int")
    return top.withColumn("rank", rank).select("rank", column, "count")
