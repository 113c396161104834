"""Quality classifier: random-indexing word vectors, pooled per document, under a small neural network.

Every token has a fixed sparse random index vector taken from its hash. A word's vector is the sum of
the index vectors found within ``WINDOW`` tokens of it, brought to unit length, so words used alike
have similar vectors. A document is the mean of its tokens' vectors, with the shares of tokens that
repeat an earlier one close by and of capital letters. A network of two layers turns that into a
probability, whose temperature is set on rows that did not train it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import TOKENS, Block, find, map_blocks, mix, range_sums
from stimmung.llm.training_rows import held_out

DIMENSIONS = 48
WINDOW = 2
HIDDEN = 16
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))


def index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The random index vector of each token hash, as four dimensions with a value of 1 or -1 each."""
    for k in range(4):
        drawn = mix(hashes, 20 + k)
        yield ((drawn >> np.uint64(1)) % np.uint64(DIMENSIONS)).astype(np.int64), np.where(drawn & np.uint64(1), 1.0, -1.0)


@dataclass
class QualityModel:
    """Known tokens in ascending order, their vectors (the last one stands for all others), the scaling of
    the inputs, the network's layers and the temperature."""

    tokens: np.ndarray
    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def pool(self, block: Block) -> np.ndarray:
        """One row of inputs per text; all 0 without a token."""
        tokens, offsets, row = block.hashes(lower=True), block.word_offsets, block.word_row
        counts = np.diff(offsets)
        out = np.zeros((block.rows, DIMENSIONS + 2), np.float32)
        filled = counts > 0
        if filled.any():
            sums = np.add.reduceat(self.vectors[find(self.tokens, tokens)], offsets[:-1][filled], axis=0)
            out[filled, :DIMENSIONS] = sums / counts[filled, None]
        again = np.zeros(len(tokens), bool)
        for back in (1, 2):
            again[back:] |= (tokens[back:] == tokens[:-back]) & (row[back:] == row[:-back])
        out[:, -2] = range_sums(again, offsets) / np.maximum(counts, 1)
        out[:, -1] = block.totals(_CAPITALS[block.data]) / np.maximum(np.diff(block.offsets), 1)
        return out

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        mean, spread = self.scale
        return _sigmoid(_forward((inputs - mean) / spread, self.layers)[1] / self.temperature)


def learn_quality(rows: DataFrame, *, most_tokens: int = 5_000, steps: int = 500) -> QualityModel:
    """Fit on ``rows`` with ``doc_id``, ``text`` and ``label`` (1 good); pass a bounded training set. Spark
    counts the tokens and sums their contexts; ``most_tokens`` vectors and one input row per document
    come to the Python side. An empty set gives a model that scores everything 0.5."""
    hashed = map_blocks(rows, "tokens array<bigint>", _token_lists, kinds=TOKENS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "uses"])

    top = (hashed.select("tokens").mapInArrow(count, "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))
           .orderBy(F.desc("uses"), "token").limit(most_tokens).toPandas())
    known = np.sort(top["token"].to_numpy(np.int64).view(np.uint64))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (len(known) + 1) * DIMENSIONS
        sums = np.zeros(size)
        for batch in batches:
            lists = batch.column(0)
            tokens = lists.flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            at = (find(known, tokens) % (len(known) + 1)) * DIMENSIONS
            for dimension, value in index_entries(tokens):
                for back in range(1, WINDOW + 1):
                    near = row[back:] == row[:-back]
                    sums += np.bincount((at[back:] + dimension[:-back])[near], value[:-back][near], size)
                    sums += np.bincount((at[:-back] + dimension[back:])[near], value[back:][near], size)
        sums = sums.reshape(-1, DIMENSIONS)
        ids = pa.array(np.arange(len(sums)))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, sums.T.copy())], ["token", *names])

    names = [f"v{k}" for k in range(DIMENSIONS)]
    summed = (hashed.select("tokens").mapInArrow(contexts, "token long, " + ", ".join(f"{n} double" for n in names))
              .groupBy("token").agg(*[F.sum(n).alias(n) for n in names]).orderBy("token").toPandas())
    vectors = np.zeros((len(known) + 1, DIMENSIONS), np.float32)
    vectors[summed["token"].to_numpy(int)] = summed[names].to_numpy(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    width = DIMENSIONS + 2
    model = QualityModel(known, vectors, (np.zeros(width), np.ones(width)),
                         (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0), 1.0)
    pooled = (map_blocks(rows, "inputs array<float>", lambda b: [_fixed_lists(model.pool(b))], carry=("label",), kinds=TOKENS)
              .toPandas().sort_values(["doc_id", "label"], ignore_index=True))
    if len(pooled):
        _train(model, np.array(pooled["inputs"].tolist(), float), pooled["label"].to_numpy(float), steps)
    return model


def _token_lists(block: Block) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array(block.word_offsets.astype(np.int32)),
                                     pa.array(block.hashes(lower=True).view(np.int64)))]


def _fixed_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(inputs: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    first, bias, second, last = layers
    hidden = np.tanh(inputs @ first + bias)
    return hidden, hidden @ second + last


def _train(model: QualityModel, inputs: np.ndarray, labels: np.ndarray, steps: int) -> None:
    """Fit the layers by Adam on four fifths of the rows, then the temperature on the rest."""
    model.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    scaled = (inputs - model.scale[0]) / model.scale[1]
    aside = np.arange(len(labels)) % 5 == 4
    x, y = scaled[~aside], labels[~aside]
    drawn = np.random.default_rng(7)
    layers = [drawn.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              drawn.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden, margin = _forward(x, layers)
        error = (_sigmoid(margin) - y) / len(y)
        inner = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ inner + 1e-4 * layers[0], inner.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            layers[k] = layers[k] - 0.01 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
    model.layers = tuple(layers)
    if aside.any():
        margin, y = _forward(scaled[aside], layers)[1], labels[aside]
        choices = np.geomspace(0.5, 10, 40)
        losses = [-np.log(np.where(y == 1, p, 1 - p) + 1e-12).mean() for p in (_sigmoid(margin / t) for t in choices)]
        model.temperature = float(choices[int(np.argmin(losses))])


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``,
    1 from 0.5 on. Null and empty texts are scored as documents without a token."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = map_blocks(docs, "score double", lambda b: [shared.value.probability(shared.value.pool(b))],
                       id_col=id_col, text_col=text_col, kinds=TOKENS)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
