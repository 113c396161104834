"""Writers for the job outputs, and matching readers for round trips.

Every writer is a plain ``DataFrameWriter`` call; options are spelled out because Spark's CSV
defaults trim values and write null and the empty string alike. Writers refuse an existing
target folder, except the partitioned dataset writer, whose rerun replaces exactly the
partitions it writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stimmung.schemas import MESSAGE

NULL_TEXT = "None"
# Texts that would read as the null marker get one more backslash, which readers take away again.
_LIKE_NULL = r"^\\*None$"
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _told_from_null(df: DataFrame) -> DataFrame:
    """Escape the texts that would be read back as null."""
    return df.withColumns({f.name: F.when(F.col(f.name).rlike(_LIKE_NULL), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
                           for f in df.schema if f.dataType == T.StringType()})


def _plain_again(df: DataFrame) -> DataFrame:
    return df.withColumns({f.name: F.when(F.col(f.name).rlike(_LIKE_NULL), F.substr(f.name, F.lit(2))).otherwise(F.col(f.name))
                           for f in df.schema if f.dataType == T.StringType()})


def write_quoted_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_file: bool = False) -> None:
    """Headerless CSV with every field quoted, ``\\`` escapes and null written as ``None``.

    This is the message-file format the classifier reads. With ``partition_by``, each value
    combination gets its own folder. ``single_file`` moves each combination to one task so it
    is written as one file; use it only for aggregates, whose size is bounded. Row-level data
    (a month of messages) is written by many tasks as part files of the month's folder.
    """
    data_cols = [c for c in df.columns if c not in partition_by]
    out = _told_from_null(df).select(*partition_by,
                    *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias(c) for c in data_cols])
    if partition_by and single_file:
        out = out.repartition(*partition_by)
    (out.write.mode("errorifexists").partitionBy(*partition_by)
        .options(quoteAll="true", escape="\\", header="false", **_KEEP_SPACES)
        .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_quoted_csv`: the first row is data, ``None`` is null,
    quoted line ends are kept as they are."""
    return _plain_again(spark.read.schema(schema)
                        .options(escape="\\", header="false", multiLine="true", lineSep="\n", nullValue=NULL_TEXT, **_KEEP_SPACES)
                        .csv(path))


def scan_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read message files (``source_location, lang, main, sentiment``) written by
    :func:`write_quoted_csv`, including any month folders below ``path``."""
    return read_quoted_csv(spark, path, MESSAGE)


def write_count_files(df: DataFrame, path: str, partition_by: Sequence[str] = ("lang", "month_num"),
                      sort_keys: Sequence[str] = ("source_location", "sentiment")) -> None:
    """One headered, key-sorted CSV file per partition value combination.

    Each combination is moved to a single task and sorted within it, partition columns first,
    so the partitioned writer keeps the order. Count tables are aggregates, so one file per
    language and month stays small.
    """
    (_told_from_null(df).repartition(*partition_by)
       .sortWithinPartitions(*partition_by, *sort_keys)
       .write.mode("errorifexists").partitionBy(*partition_by)
       .options(header="true", escape='"', nullValue=NULL_TEXT, **_KEEP_SPACES)
       .csv(path))


def read_headered_csv(spark: SparkSession, path: str, schema: T.StructType, numbered: bool = False) -> DataFrame:
    """Read headered CSV written by this module (``None`` is null, empty stays empty), with the rows of each
    file numbered in ``line_no`` if ``numbered``."""
    rows = (spark.read.schema(schema)
            .options(header="true", escape='"', nullValue=NULL_TEXT, multiLine="true", lineSep="\n", **_KEEP_SPACES)
            .csv(path))
    return _plain_again(with_line_numbers(rows) if numbered else rows)


def with_line_numbers(df: DataFrame, out_col: str = "line_no") -> DataFrame:
    """Number the data rows of each file read back, 1-based, in file order.

    Rows of one split arrive in file order, and splits of a file are ordered by their start
    offset, so (block start, monotonically increasing id) orders a file. Each window holds one
    file, which these writers keep small.
    """
    w = Window.partitionBy("_file").orderBy("_block", "_seq")
    return (df.withColumns({"_file": F.col("_metadata.file_path"),
                            "_block": F.col("_metadata.file_block_start"),
                            "_seq": F.monotonically_increasing_id()})
              .withColumn(out_col, F.row_number().over(w).cast("int"))
              .drop("_file", "_block", "_seq"))


def write_table_csv(df: DataFrame, path: str) -> None:
    """Headered CSV of a small result table, e.g. the flat winners table for the map step."""
    (_told_from_null(df).write.mode("errorifexists")
       .options(header="true", escape='"', nullValue=NULL_TEXT, **_KEEP_SPACES)
       .csv(path))


def write_text(df: DataFrame, path: str, column: str) -> None:
    """Write one string column as a text file, one value per line."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_partitioned_dataset(df: DataFrame, path: str, partition_by: Sequence[str],
                              fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it covers.

    A rerun over the same months overwrites those months instead of appending duplicates.
    """
    (df.write.mode("overwrite").format(fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .save(path))
