"""Project tables stored as Parquet, one file or folder per table below a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.calendar import harvest_file_fields

# Harvest source name -> table holding its records.
HARVEST_TABLES = {"twitter": "tweet_harvest", "instagram": "insta_harvest", "news": "news_harvest"}
SOURCES = tuple(HARVEST_TABLES)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def harvest(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """A harvest table (``_id``, ``_source``, ``file_name``) tagged with its ``source``."""
    return read_table(spark, tables_dir, HARVEST_TABLES[source]).withColumn("source", F.lit(source))


def with_file_dates(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add ``month_num``, ``month``, ``day`` and ``file_part`` parsed from the file base name."""
    f = harvest_file_fields(file_col)
    return df.withColumns({k: f[k] for k in ("month_num", "month", "day", "file_part")})


POST_KEY = ["pf", "pr"]


def tweets(spark: SparkSession, tables_dir: str, keyed: bool = False) -> DataFrame:
    """Tweets flattened to ``_id, file_name, source_location, lang, main, sentiment`` plus the
    date fields of the file name. A null ``_source`` gives null fields; repeats are kept.

    With ``keyed``, each row also gets a deterministic identity ``(pf, pr)``: a hash of the
    Parquet file it was read from and its row index in that file. Repeated rows stay distinct
    posts, and the key is the same on every recomputation, so jobs may join on it.
    """
    key = [F.xxhash64(F.col("_metadata.file_path")).alias("pf"), F.col("_metadata.row_index").alias("pr")]
    df = read_table(spark, tables_dir, "tweet_harvest").select(
        *(key if keyed else []), "_id", "file_name",
        F.col("_source.source_location").alias("source_location"),
        F.col("_source.lang").alias("lang"),
        F.col("_source.main").alias("main"),
        F.col("_source.sentiment").alias("sentiment"),
    )
    return with_file_dates(df)


def country_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_aliases")


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gazetteer")
