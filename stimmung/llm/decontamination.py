"""Benchmark decontamination: find passages of training documents that repeat test items.

The test items form a BM25 inverted index, and every passage of every document queries it. An item's
impacts are divided by the score it gives itself, so one threshold fits short and long items. Block-max
WAND retrieves all items above the threshold and skips postings that cannot reach it. Most passages are
settled before that: common terms are set apart so that they give no item more than half the threshold,
and a passage whose rarer terms do not bring some item the remainder can hold none. What is retrieved
counts as a leak if word runs of both the item's question and its answer occur in the passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import LETTERS, Block, blocks, distinct_sorted, find, map_blocks, ngram_hashes, plain_marks

THRESHOLD = 0.5
LEAST_OVERLAP = 0.5
RUN_WORDS = 3
ITEMS_PER_INDEX = 20_000
POSTINGS_PER_BLOCK = 64
K1, B = 1.2, 0.75
# Letters and digits make up words; marks and case do not matter.
_TERMS = LETTERS.copy()
_TERMS[48:58] = 1


@dataclass
class BenchmarkStatistics:
    """What term weights and passages depend on, over a whole benchmark: how many ``items`` have a word, their ``average`` and
    ``longest`` length in words, and how many ``holders`` each of the ascending ``terms`` has."""

    items: int
    average: float
    longest: int
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray]) -> BenchmarkStatistics:
        terms, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, items)]), return_counts=True)
        lengths = [len(words) for words in items if len(words)]
        return cls(len(lengths), sum(lengths) / max(len(lengths), 1), max(lengths, default=1), terms, holders)


class BenchmarkIndex:
    """Postings of the items' terms with block maxima, and the items' word runs for verification. ``statistics`` are those
    of the whole benchmark, where these items are only a part of it."""

    def __init__(self, ids: list, questions: list[str], answers: list[str], statistics: BenchmarkStatistics | None = None):
        sides = [self._words(questions), self._words(answers)]
        items = [np.concatenate(both) for both in zip(*sides, strict=True)]
        used = [i for i, words in enumerate(items) if len(words)]
        self.ids = [ids[i] for i in used]
        # A side of fewer words than a run is one run of its own length.
        self.run_words = [[min(len(side[i]), RUN_WORDS) for side in sides] for i in used]
        self.runs = [[self._runs(side[i], RUN_WORDS) for side in sides] for i in used]
        items = [items[i] for i in used]
        whole_benchmark = statistics or BenchmarkStatistics.of(items)
        self.longest = whole_benchmark.longest
        counts = [Counter(words.tolist()) for words in items]
        used_terms = np.array(sorted({term for c in counts for term in c}), np.uint64)
        holders = whole_benchmark.holders[find(whole_benchmark.terms, used_terms)]
        rarity = dict(zip(used_terms.tolist(), np.log1p((whole_benchmark.items - holders + 0.5) / (holders + 0.5)).tolist(), strict=True))
        postings = defaultdict(list)
        for item, (words, c) in enumerate(zip(items, counts, strict=True)):
            damp = K1 * (1 - B + B * len(words) / whole_benchmark.average)
            impact = {t: rarity[t] * n * (K1 + 1) / (n + damp) for t, n in c.items()}
            whole = sum(impact.values())
            for term, value in impact.items():
                postings[term].append((item, value / whole))
        self.terms = np.array(sorted(postings), np.uint64)
        self.postings = [([p[0] for p in found], [p[1] for p in found]) for found in (postings[t] for t in self.terms.tolist())]
        self.most = [max(values) for _, values in self.postings]
        size = POSTINGS_PER_BLOCK
        self.block_most = [[max(values[k:k + size]) for k in range(0, len(values), size)] for _, values in self.postings]

        self._set_common_terms_apart()

    def _set_common_terms_apart(self) -> None:
        """Fill ``need``, what an item's rarer terms must add to, and the rarer terms' postings as flat arrays."""
        common = np.zeros(len(self.ids))
        rare = np.ones(len(self.terms), bool)
        for term in sorted(range(len(self.terms)), key=lambda t: -len(self.postings[t][0])):
            items, impacts = self.postings[term]
            if (common[items] + impacts <= THRESHOLD / 2).all():
                common[items] += impacts
                rare[term] = False
        self.need = THRESHOLD - common - 1e-9
        kept = [found if is_rare else ([], []) for found, is_rare in zip(self.postings, rare, strict=True)]
        self.flat_bounds = np.concatenate([[0], np.cumsum([len(items) for items, _ in kept])]).astype(np.int64)
        self.flat_items = np.array([i for items, _ in kept for i in items], np.int64)
        self.flat_impacts = np.array([v for _, values in kept for v in values], float)

    def _promising(self, terms: np.ndarray, bounds: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The passages, by their first piece, in which rarer terms bring some item what it needs."""
        piece = np.repeat(np.arange(len(joined)), np.diff(bounds))
        counts = self.flat_bounds[terms + 1] - self.flat_bounds[terms]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.flat_bounds[terms] - (ends - counts), counts)
        piece, item, impact = np.repeat(piece, counts), self.flat_items[at], self.flat_impacts[at]
        also = np.append(False, joined[:-1])[piece]
        passage = np.concatenate([piece, piece[also] - 1])
        item, impact = np.concatenate([item, item[also]]), np.concatenate([impact, impact[also]])
        keys, group = np.unique(passage * len(self.ids) + item, return_inverse=True)
        enough = np.bincount(group, impact, len(keys)) >= self.need[keys % len(self.ids)]
        return np.unique(keys[enough] // len(self.ids))

    @staticmethod
    def _words(texts: list[str]) -> list[np.ndarray]:
        found = []
        for block in blocks(pa.array(texts, pa.string()), _TERMS):
            words = block.hashes(lower=True)
            found += np.split(words, block.word_offsets[1:-1])
        return found

    @staticmethod
    def _runs(words: np.ndarray, length: int) -> np.ndarray:
        return np.unique(ngram_hashes(words, np.array([0, len(words)]), length)[0])

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose impacts for ``terms``, positions in ``self.terms``, add up to ``threshold``: block-max WAND."""
        found = []
        lists = [[self.postings[t][0][0], 0, t] for t in terms]  # the item a list stands at, where, and its term
        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for k, (_, _, term) in enumerate(lists):
                bound += self.most[term]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            upto, bound, block_end = lists[:pivot + 1], 0.0, None
            for entry in upto:
                items = self.postings[entry[2]][0]
                at = bisect_left(items, item, entry[1])
                if at < len(items):
                    block = at // POSTINGS_PER_BLOCK
                    bound += self.block_most[entry[2]][block]
                    last = items[min((block + 1) * POSTINGS_PER_BLOCK, len(items)) - 1]
                    block_end = last if block_end is None else min(block_end, last)
            if bound >= threshold and lists[0][0] == item:
                score = sum(self.postings[term][1][at] for _, at, term in upto)
                if score >= threshold:
                    found.append((item, score))
                goal = item + 1
            elif bound >= threshold:
                goal = item
            else:
                beyond = lists[pivot + 1][0] if pivot + 1 < len(lists) else block_end + 1
                goal = max(min(block_end + 1, beyond), item + 1)
            for entry in upto:
                items = self.postings[entry[2]][0]
                entry[1] = bisect_left(items, goal, entry[1])
                entry[0] = items[entry[1]] if entry[1] < len(items) else -1
            lists = [entry for entry in lists if entry[0] >= 0]
        return found

    def leaks(self, block: Block) -> list[dict[int, tuple[float, float, float]]]:
        """For each text the items that it repeats: score, and overlap with question and answer."""
        leaks: list[dict] = [{} for _ in range(block.rows)]
        if not len(self.terms):
            return leaks
        words, offsets = block.hashes(lower=True), block.word_offsets
        # A passage is two neighbouring pieces, each as long as the longest item, so it holds any item whole.
        pieces = np.maximum(-(-np.diff(offsets) // self.longest), 1)
        first_piece = np.concatenate([[0], np.cumsum(pieces)])
        piece = (np.arange(len(words)) - offsets[block.word_row]) // self.longest + first_piece[block.word_row]
        terms = find(self.terms, words)
        known = terms >= 0
        bounds = np.searchsorted(piece[known], np.arange(first_piece[-1] + 1))
        terms, bounds = distinct_sorted(terms[known], bounds)
        row = np.repeat(np.arange(block.rows), pieces)
        joined = np.append(row[1:] == row[:-1], False)
        for p in self._promising(terms, bounds, joined):
            last = p + 1 + int(joined[p])
            hits = self.search(np.unique(terms[bounds[p]:bounds[last]]).tolist(), THRESHOLD)
            if not hits:
                continue
            start = offsets[row[p]] + (p - first_piece[row[p]]) * self.longest
            passage = words[start:min(start + 2 * self.longest, offsets[row[p] + 1])]
            passage_runs = {n: self._runs(passage, n) for n in {n for item, _ in hits for n in self.run_words[item]} if n}
            for item, score in hits:
                overlaps = [np.isin(runs, passage_runs[n]).mean() if n else 1.0
                            for runs, n in zip(self.runs[item], self.run_words[item], strict=True)]
                if min(overlaps) >= LEAST_OVERLAP and score > leaks[row[p]].get(item, (0,))[0]:
                    leaks[row[p]][item] = (score, *overlaps)
        return leaks


def benchmark_statistics(items: DataFrame) -> BenchmarkStatistics:
    """The statistics of ``items (item_id, question, answer)``. The table of terms has the size of the benchmark's vocabulary."""
    def work(block: Block) -> list:
        terms, bounds = distinct_sorted(block.hashes(lower=True), block.word_offsets)
        return [np.diff(block.word_offsets), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms.view(np.int64)))]

    whole = items.select("item_id", F.concat_ws(" ", "question", "answer").alias("text"))
    words = map_blocks(whole, "words long, terms array<bigint>", work, id_col="item_id", kinds=_TERMS)
    size = words.filter("words > 0").agg(F.count("*"), F.avg("words"), F.max("words")).first()
    held = words.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders")).toPandas()
    terms = held["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    return BenchmarkStatistics(size[0], size[1] or 1.0, size[2] or 1, terms[order], held["holders"].to_numpy(np.int64)[order])


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, carry: tuple[str, ...] = (),
               items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``carry`` columns, and ``leaks``, an array of ``(item_id, score,
    question_overlap, answer_overlap)`` for the benchmark items that its text repeats.

    Without ``answer_col`` the second half of an item's words stands for its answer. Null and empty texts
    repeat nothing, and null or empty items are repeated by nothing. The index is sent to the tasks; a
    benchmark of over ``items_per_index`` items is worked through in as many passes as it needs, with the same result."""
    # Capitals on both sides: unlike lower case, they also unite ß with SS and both forms of the small sigma.
    capitals = lambda name: plain_marks(F.upper(F.col(name).cast("string")), r"\p{L}\p{M}\p{N}")
    question = F.coalesce(capitals(question_col), F.lit(""))
    if answer_col:
        sides = [question, F.coalesce(capitals(answer_col), F.lit(""))]
    else:
        words = F.split(F.trim(question), r"\s+")
        half = F.ceil(F.size(words) / 2).cast("int")
        sides = [F.array_join(F.slice(words, 1, half), " "), F.array_join(F.slice(words, half + 1, F.size(words)), " ")]
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), sides[0].alias("question"), sides[1].alias("answer"))
    passes = max(ceil(items.count() / items_per_index), 1)
    statistics = benchmark_statistics(items) if passes > 1 else None
    body = [capitals(text_col).alias("_body")] if passes > 1 else []
    found = docs.select(F.col(id_col).alias("_id"), capitals(text_col).alias("_text"), *carry, *body,
                        F.expr(f"cast(array() as {_LEAKS})").alias("_earlier"))
    kept = (*carry, "_body") if body else carry
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k).orderBy("item_id", "question").toPandas()
        index = BenchmarkIndex(part["item_id"].tolist(), part["question"].tolist(), part["answer"].tolist(), statistics)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        more = map_blocks(found, f"_leaks {_LEAKS}", _finder(shared), id_col="_id", text_col="_body" if k else "_text",
                          carry=(*kept, "_earlier"), kinds=_TERMS)
        found = more.select(F.col("doc_id").alias("_id"), *kept, F.concat("_earlier", "_leaks").alias("_earlier"))
    return found.select(F.col("_id").alias("doc_id"), *carry, F.col("_earlier").alias("leaks"))


_LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def _finder(shared):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    def work(block: Block) -> list[pa.Array]:
        index = shared.value
        return [pa.array([[(index.ids[i], *map(float, found)) for i, found in sorted(leaks.items())] for leaks in index.leaks(block)], kind)]
    return work
