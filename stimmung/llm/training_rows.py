"""Which documents teach a classifier, and which are held out to test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of ids kept for testing: CRC-32 of the id's text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, *, values: tuple | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled documents that are not held out.

    ``labels`` has the id and a column named by ``label``; nulls, and anything outside ``values`` where given, are
    passed over. Which rows are drawn when there are more depends on a hash of the id alone, so
    reruns agree. The bounded list of ids is broadcast, so the documents are not shuffled."""
    known = F.col("label").isin(*values) if values else F.col("label").isNotNull()
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label).alias("label"))
              .filter(known & F.col("doc_id").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def training_rows_per_label(docs: DataFrame, label: str, per_label: int, *, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``(doc_id, text, label, label_rows)`` of about ``per_label`` documents of each label that are not held out, and
    of all where there are no more. The label is a column of ``docs``, so each row teaches once. ``label_rows`` counts the label's documents before any were left out.

    Rare labels are thus learned as well. Rows are drawn by a hash of the id alone, so reruns agree, and
    no label is sorted or gathered in one place. What is broadcast is one number for each label."""
    known = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.col(label).alias("label"))
             .filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()))
    sizes = known.groupBy("label").agg(F.count("*").alias("label_rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = known.join(F.broadcast(sizes), "label").filter(place * F.col("label_rows") < per_label)
    return chosen.select("doc_id", "text", "label", "label_rows")
