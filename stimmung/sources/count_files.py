"""Per-language, per-month location count files written by earlier runs.

Two CSV dialects exist, told apart by the method in the file name
``tweets_sentiments_{method}_{lang}_{month}.csv``:

* ``given`` -- no header; every field double-quoted; ``\\"`` and ``\\\\`` escapes; null is ``"None"``;
* ``bayes`` -- header ``source_location,sentiment,0``; fields quoted only when needed, with the
  quote doubled; null is a bare ``None``.

Lines are parsed with one anchored pattern per dialect, whose repetitions are possessive so that
lines of any length match, so a comma inside quotes, edge spaces
and the empty string survive, and no header is ever read as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.calendar import base_name, month_number

COUNT_FILE_PATTERN = r"^tweets_sentiments_([A-Za-z]+)_([A-Za-z]+)_([A-Za-z]+)\.csv$"
# given: "loc","sentiment","count" with backslash escapes inside quotes.
GIVEN_LINE_PATTERN = r'^"((?:[^"\\]|\\.)*+)","((?:[^"\\]|\\.)*+)","?(\d+)"?$'
# bayes: each text field either quoted (quote doubled inside) or bare without comma or quote.
BAYES_LINE_PATTERN = r'^("(?:[^"]|"")*+"|[^,"]*),("(?:[^"]|"")*+"|[^,"]*),"?(\d+)"?$'
NULL_TEXT = "None"
# One field of each dialect, found left to right by a single pass over the line. A valid line
# has exactly three fields; a trailing empty match at the end of a bayes line is ignored.
GIVEN_FIELD = r'"((?:[^"\\]|\\.)*+)"'
BAYES_FIELD = r'("(?:[^"]|"")*+"|[^,"]*)(?:,|$)'


def count_file_fields(file_name: str | Column) -> dict[str, Column]:
    """``method``, ``lang``, ``month`` and ``month_num`` from a count file path."""
    base = base_name(F.col(file_name) if isinstance(file_name, str) else file_name)
    valid = base.rlike(COUNT_FILE_PATTERN)
    stem = F.substring_index(base, ".", 1)
    month = F.when(valid, F.split_part(stem, F.lit("_"), F.lit(5)))
    return {
        "method": F.when(valid, F.split_part(stem, F.lit("_"), F.lit(3))),
        "lang": F.when(valid, F.split_part(stem, F.lit("_"), F.lit(4))),
        "month": month,
        "month_num": month_number(month),
    }


def _unquote_bayes(raw: Column) -> Column:
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(F.startswith(raw, F.lit('"')), inner).otherwise(raw)


def _unescape_given(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\\(.)", "$1")


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse raw count-file lines ``(file_name, line_no, line)`` into one row per data line.

    Line 1 of a ``bayes`` file is its header and is dropped. Repeated locations across files or
    batches stay separate rows. A line that matches neither dialect keeps null fields.

    Each line is matched once for validity and scanned once for its fields; the raw fields pass
    through a one-row ``inline`` so later filters reuse them instead of re-running the patterns.
    """
    f = count_file_fields("file_name")
    df = lines.select("file_name", "line_no", "line", *[f[k].alias(k) for k in ("method", "lang", "month", "month_num")])
    is_bayes = F.col("method") == "bayes"
    df = df.where(~(is_bayes & (F.col("line_no") == 1)))
    line = F.col("line")
    ok = F.when(is_bayes, line.rlike(BAYES_LINE_PATTERN)).otherwise(line.rlike(GIVEN_LINE_PATTERN))
    raw = F.when(is_bayes, F.regexp_extract_all(line, F.lit(BAYES_FIELD), 1)).otherwise(
        F.regexp_extract_all(line, F.lit(GIVEN_FIELD), 1))
    raw = F.slice(raw, 1, 3)
    fields = F.when(is_bayes, F.transform(raw, _unquote_bayes)).otherwise(F.transform(raw, _unescape_given))
    keep = ["file_name", "line_no", "method", "lang", "month", "month_num"]
    df = df.select(*keep, F.inline(F.array(F.struct(F.when(ok, fields).alias("_fields")))))
    text = [F.when(F.col("_fields")[i] != NULL_TEXT, F.col("_fields")[i]) for i in range(2)]
    return df.select(
        *keep, text[0].alias("source_location"), text[1].alias("sentiment"),
        F.col("_fields")[2].cast("long").alias("count"),
    )


def read_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/count_lines.parquet")


def parsed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined counts of all count files: the parsed ``count_lines`` table."""
    return parse_count_lines(read_count_lines(spark, tables_dir))


def scan_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Read count CSV files below ``root`` (any folder depth) in both dialects.

    Returns ``file_name, method, lang, month, month_num, source_location, sentiment, count``.
    ``bayes`` files are read with their header; ``given`` files without.
    """
    schema = "source_location string, sentiment string, count long"
    given = (spark.read.schema(schema)
             .options(recursiveFileLookup="true", pathGlobFilter="tweets_sentiments_given_*.csv",
                      escape="\\", nullValue=NULL_TEXT, header="false")
             .csv(root))
    bayes = (spark.read.schema(schema)
             .options(recursiveFileLookup="true", pathGlobFilter="tweets_sentiments_bayes_*.csv",
                      escape='"', nullValue=NULL_TEXT, header="true")
             .csv(root))
    parts = []
    for part in (given, bayes):
        part = part.withColumn("file_name", F.col("_metadata.file_path"))
        f = count_file_fields("file_name")
        parts.append(part.select("file_name", *[f[k].alias(k) for k in ("method", "lang", "month", "month_num")],
                                 "source_location", "sentiment", "count"))
    return parts[0].unionByName(parts[1])
