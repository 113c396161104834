"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one before it kept. Results are
written as Parquet between stages, so a lost executor or a failed stage never repeats earlier ones.
All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.llm.decontamination import find_leaks
from stimmung.llm.jobs import LANGUAGE_ROWS
from stimmung.llm.languages import UNDETERMINED, identify_languages, learn_languages
from stimmung.llm.near_duplicates import near_duplicate_groups
from stimmung.llm.personal_data import redact_personal_data
from stimmung.llm.source_mixing import repeat_documents
from stimmung.llm.training_rows import training_rows_per_label
from stimmung.session import scratch_path
from stimmung.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the learned languages better than the
    others together. The model learns from the documents that state their language."""
    model = learn_languages(training_rows_per_label(docs, "lang", LANGUAGE_ROWS))
    judged = identify_languages(_packed(docs), model, carry=("row",))
    return judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word shingles overlap by 80% or
    more. Rows that share an id are one document and stay or go together."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat the question and the answer of a benchmark item."""
    found = find_leaks(_packed(docs), read_table(spark, tables_dir, "benchmark"), carry=("row",))
    return found.filter(F.size("leaks") == 0).select("row.*")


def redact_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out the documents of each source until the sources have their shares. ``copy`` numbers
    the repeats of a document."""
    return repeat_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_documents),
    ("mixture", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: the finished mixture, read from where it was written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """The id and text, with the whole row in ``row``, so no column can clash with a result's."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
