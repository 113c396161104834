"""Training-data jobs over whole tables: ``job(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to the ``documents`` or ``conversations`` table below
``tables_dir`` and returns one row per document, match or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.llm.chat_logs import collapse_snapshots, render_conversations
from stimmung.llm.collocations import mine_phrases
from stimmung.llm.decontamination import find_leaks
from stimmung.llm.languages import identify_languages, learn_languages
from stimmung.llm.near_duplicates import near_duplicate_groups
from stimmung.llm.personal_data import find_personal_data
from stimmung.llm.quality_classifier import learn_quality, score_quality
from stimmung.llm.quality_rules import apply_quality_rules, learn_rules, text_statistics
from stimmung.llm.repeated_passages import cut_repeats
from stimmung.llm.source_mixing import mix_sources
from stimmung.llm.token_counts import count_tokens, default_vocabulary
from stimmung.llm.toxicity import learn_toxicity, score_toxicity
from stimmung.llm.training_rows import training_rows, training_rows_per_label
from stimmung.llm.whitening import whiten_embeddings
from stimmung.sources.tables import read_table

# The most labelled documents that each classifier learns from.
QUALITY_ROWS = 20_000
NETWORK_ROWS = 10_000
TOXICITY_ROWS = 8_000
# About the most documents of each language that the language model learns from.
LANGUAGE_ROWS = 8_000


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles overlap by at least 85%, and keep the one
    with the smallest id of each group."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document under a lower-casing public vocabulary, and flag those longer
    than a context of 2,048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary("word_bpe_49k.json"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the base rules and a decision list learned from labelled documents to every document."""
    docs = read_table(spark, tables_dir, "documents")
    sample = training_rows(docs, read_table(spark, tables_dir, "labels"), "quality", QUALITY_ROWS, values=(0, 1))
    return apply_quality_rules(docs, learn_rules(text_statistics(sample, carry=("label",))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from documents that state theirs."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, learn_languages(training_rows_per_label(docs, "lang", LANGUAGE_ROWS)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier learned from labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return score_toxicity(docs, learn_toxicity(training_rows(docs, labels, "toxic", TOXICITY_ROWS, values=(0, 1))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a small network learned from labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return score_quality(docs, learn_quality(training_rows(docs, labels, "quality", NETWORK_ROWS, values=(0, 1))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card, telephone and account numbers in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a mixture of all documents in which sources weigh 5, 2 and 1 in turn and repeat at most twice."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every logged conversation that is not an earlier state of a longer one."""
    return render_conversations(collapse_snapshots(read_table(spark, tables_dir, "conversations")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List which documents repeat which benchmark items, with the retrieval score and both overlaps."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language's documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to variance 1. ``deviation`` is null
    where it exceeds a long, which takes more than ten million different vectors."""
    found = whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs twice out of all documents, and describe what is left."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
