"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct runs of ``LENGTHS`` characters inside a text's lower-case words; a run at a
word's start or end differs from the same run inside one. Each is scaled by the logarithm of how much
commoner it is in toxic than in other training texts, and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import LETTERS, Block, character_ngrams, distinct_sorted, find, map_blocks, mix
from stimmung.llm.training_rows import held_out

LENGTHS = (3, 4, 5)
PENALTY = 1e-3
_SIEVE_BITS = 20


def _ngrams(block: Block, sieve: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes and their bounds, of those that pass the ``sieve``."""
    words = np.arange(len(block.starts))
    hashes, rows = [], []
    for n in LENGTHS:
        owner, starts, ends = character_ngrams(block, words, n)
        edges = (starts == block.starts[owner]) + 2 * (ends == block.ends[owner])
        found = block.hashes(starts=starts, ends=ends) + edges.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        if sieve is not None:
            passed = sieve[found & np.uint64(len(sieve) - 1)]
            found, owner = found[passed], owner[passed]
        hashes.append(found)
        rows.append(block.word_row[owner])
    found, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return distinct_sorted(found[order], np.searchsorted(row[order], np.arange(block.rows + 1)))


@dataclass
class ToxicityModel:
    """Known n-grams in ascending order with their weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def sieve(self) -> np.ndarray:
        out = np.zeros(1 << _SIEVE_BITS, bool)
        out[self.grams & np.uint64(len(out) - 1)] = True
        return out


def learn_toxicity(rows: DataFrame, *, most_grams: int = 1_000, least_documents: int = 5, steps: int = 300) -> ToxicityModel:
    """Fit on ``rows`` with ``doc_id``, ``text`` and ``label`` (1 toxic); pass a bounded training set.

    Spark counts every n-gram by class; the ``most_grams`` that tell most, among those in at least
    ``least_documents`` documents, are weighed. Without both labels the model is the base rate."""
    classes = dict(rows.groupBy("label").count().collect())
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    base = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(1)
            labels = np.repeat(batch.column(0).to_numpy(), np.diff(grams.offsets.to_numpy()))
            found, at, total = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
            with_label = np.bincount(at, labels, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(with_label), pa.array(total)], ["gram", "toxic", "total"])

    gram_lists = map_blocks(rows, "grams array<bigint>", lambda b: [_lists(*_ngrams(b))], carry=("label",),
                            kinds=LETTERS, lower=True)
    counts = (gram_lists.select("label", "grams").mapInArrow(count, "gram long, toxic long, total long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
              .filter(F.col("total") >= least_documents))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2.0)) - F.log((F.col("total") - F.col("toxic") + 1) / (clean + 2.0))
    top = (counts.withColumn("ratio", ratio)
           .orderBy(F.desc(F.abs("ratio") * F.sqrt("total")), "gram").limit(most_grams).toPandas())
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], top["ratio"].to_numpy(float)[order]
    model = ToxicityModel(grams, ratios, base)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    train = map_blocks(rows, "features array<bigint>", lambda b: [_lists(*_features(b, shared.value))], carry=("label",),
                       kinds=LETTERS, lower=True).toPandas().sort_values("doc_id", ignore_index=True)
    model.weights, model.intercept = _regress(train["features"].tolist(), train["label"].to_numpy(float), ratios, steps)
    return model


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _features(block: Block, model: ToxicityModel, sieve: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the model of each text's known n-grams, and their bounds."""
    found, bounds = _ngrams(block, model.sieve() if sieve is None else sieve)
    at = find(model.grams, found)
    known = np.concatenate([[0], np.cumsum(at >= 0)])
    return at[at >= 0].astype(np.int64), known[bounds]


def _regress(features: list, labels: np.ndarray, ratios: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features, both labels weighing alike, by Adam steps over all
    rows; returns weights that already hold the scale."""
    counts = np.array([len(f) for f in features])
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.concatenate([np.zeros(0, np.int64), *features]).astype(np.int64)
    scaled = ratios[at]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    found = np.zeros(len(ratios) + 1)  # the intercept is last
    mean, square = np.zeros_like(found), np.zeros_like(found)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, scaled * found[at], len(counts)) + found[-1]
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.append(np.bincount(at, scaled * error[rows], len(ratios)) + PENALTY * found[:-1], error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        found -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return found[:-1] * ratios, float(found[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more likely toxic) and
    ``predicted``, 1 from ``threshold`` on. Null and empty texts have no features and get the score of
    the intercept."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.sieve()))

    def work(block: Block) -> list[np.ndarray]:
        model, sieve = shared.value
        at, bounds = _features(block, model, sieve)
        rows = np.repeat(np.arange(block.rows), np.diff(bounds))
        margin = np.bincount(rows, model.weights[at], block.rows) + model.intercept
        return [1 / (1 + np.exp(-np.clip(margin, -30, 30)))]

    found = map_blocks(docs, "score double", work, id_col=id_col, text_col=text_col, kinds=LETTERS, lower=True)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
