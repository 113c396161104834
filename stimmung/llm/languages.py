"""Language identification: words first, then ever shorter character n-grams.

A word that the model knows votes with its log frequency in each language. An unseen word backs off to
its longest character n-grams that the model knows, from ``LONGEST`` characters down to one. Words are
runs of letters in lower case, in training and in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import LETTERS, Block, character_ngrams, find, hash_words, map_blocks, plain_marks
from stimmung.llm.training_rows import held_out

LONGEST = 5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Per language the log frequency of known words, and of n-grams of each length, keyed by hash in
    ascending order, and the log share of each language."""

    languages: list[str]
    prior: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]

    def votes(self, block: Block) -> np.ndarray:
        """The log likelihood of each word of ``block`` per language."""
        keys, logs = self.words
        known = find(keys, block.hashes())
        out = np.zeros((len(known), len(self.languages)), np.float32)
        out[known >= 0] = logs[known[known >= 0]]
        open_words = np.flatnonzero(known < 0)
        for n in range(LONGEST, 0, -1):
            if not len(open_words):
                break
            keys, logs = self.grams[n]
            owner, starts, ends = character_ngrams(block, open_words, n)
            at = find(keys, block.hashes(starts=starts, ends=ends))
            owner, at = owner[at >= 0], at[at >= 0]
            counts = np.bincount(owner, minlength=len(open_words))
            hit = counts > 0
            for k in range(len(self.languages)):
                sums = np.bincount(owner, logs[at, k], len(open_words))
                out[open_words[hit], k] = sums[hit] / counts[hit]
            open_words = open_words[~hit]
        return out


def learn_languages(rows: DataFrame, *, most_words: int = 50_000, most_grams: int = 20_000) -> LanguageModel:
    """A model from ``rows`` with ``text`` and ``label``, the language. Where ``label_rows`` says how many documents each
    language has in all, its share of them is its prior, else its share of the words.

    Counts are taken by Spark over all given rows; the ``most_words`` commonest words and ``most_grams``
    commonest n-grams of each length come to the Python side. Words that a language has only once are left to their
    n-grams."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")
    size = F.col("label_rows") if "label_rows" in rows.columns else F.lit(None).cast("long")
    counts = rows.select(words, "label", size.alias("size")).filter("word <> ''").groupBy("word", "label", "size").count()
    counts = counts.persist()
    totals = counts.groupBy("label").agg(F.coalesce(F.max("size"), F.sum("count")).alias("size")).orderBy("label").toPandas()
    languages = totals["label"].tolist()
    sizes = totals["size"].to_numpy(float)

    def table(frame: DataFrame, key: str, most: int) -> tuple[np.ndarray, np.ndarray]:
        per_language = [F.sum(F.when(F.col("label") == name, F.col("count")).otherwise(0)).alias(f"n{k}")
                        for k, name in enumerate(languages)]
        top = (frame.groupBy(key).agg(F.sum("count").alias("total"), *per_language)
               .orderBy(F.desc("total"), key).limit(most).toPandas())
        found = top[[f"n{k}" for k in range(len(languages))]].to_numpy(float)
        logs = np.log(found + 0.5) - np.log(found.sum(axis=0) + 0.5 * max(len(found), 1))
        hashes = hash_words(top[key].tolist())
        order = np.argsort(hashes)
        return hashes[order], logs[order].astype(np.float32)

    grams = {}
    for n in range(1, LONGEST + 1):
        runs = F.transform(F.sequence(F.lit(1), F.length("word") - (n - 1)), lambda i: F.substr("word", i, F.lit(n)))
        pieces = counts.filter(F.length("word") >= n).select(F.explode(runs).alias("gram"), "label", "count")
        grams[n] = table(pieces, "gram", most_grams)
    known = table(counts.filter("count > 1"), "word", most_words)
    counts.unpersist()
    return LanguageModel(languages, np.log(sizes / max(sizes.sum(), 1)), known, grams)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text",
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of belief in that
    language (0 to 1), with the ``carry`` columns.

    Texts without a letter, empty and null ones are ``und`` with score 0, as is everything if the
    model knows no language. Equal scores go to the language first in alphabetical order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> list:
        model = shared.value
        if not model.languages:
            return [pa.array([UNDETERMINED] * block.rows), np.zeros(block.rows)]
        votes, counts = model.votes(block), np.diff(block.word_offsets)
        sums = np.stack([np.bincount(block.word_row, votes[:, k], block.rows) for k in range(len(model.languages))], 1)
        # The root keeps long texts from being certain: neighbouring words are not independent.
        sums = sums / np.sqrt(np.maximum(counts, 1))[:, None] + model.prior
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = block.totals((block.kinds[block.data] > 0) & (block.data < 128)) > 0
        for i in np.flatnonzero(~lettered & (counts > 0)):
            text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode(errors="ignore")
            lettered[i] = any(map(str.isalpha, text))
        names = [model.languages[k] if known else UNDETERMINED for k, known in zip(best, lettered, strict=True)]
        return [pa.array(names, pa.string()), np.where(lettered, score, 0.0)]

    letters = plain_marks(F.col(text_col).cast("string"), r"\p{L}\p{M}").alias("_letters")
    source = docs.select(F.col(id_col).alias("_id"), *carry, letters)
    found = map_blocks(source, "lang_pred string, score double", work, id_col="_id", text_col="_letters", carry=carry,
                       kinds=LETTERS, lower=True)
    return found.select("doc_id", *carry, held_out().alias("held_out"), "lang_pred", "score")
