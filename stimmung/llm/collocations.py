"""Phrase collocation mining: which words stand together more often than their parts do elsewhere.

Phrases are runs of words inside a piece of text, that is between punctuation marks or line ends.

1. **Leading words.** Every pair of neighbouring words is counted over all texts. Pairs that are too rare lead no
   phrase and are part of none. The others are marked in a bit table of fixed size, which every task
   gets; a rare pair that shares its bit with a common one passes here and is dropped later.
2. **Suffixes.** Each word starts a suffix of up to ``longest`` words, cut before the first marked-out pair. Equal
   suffixes are added up inside the tasks and once more between them, so even the commonest pair leads
   few rows. Suffixes are then dealt to tasks by their two leading words.
3. **Sorting.** Each task sorts pointers to its suffixes by multikey three-way quicksort. The part that equals the
   pivot at some depth holds all suffixes that begin with the same words, so its size is the count of that
   phrase. Parts that are too small are left unsorted.
4. **Scores.** Counts of phrases and words are joined to score every cut of a phrase and to drop phrases that
   occur mostly inside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import WORDS, Block, blocks, mix
from stimmung.session import scratch_path

LEAST_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
TOP = 2000
UNKNOWN_LANGUAGE = "und"
# The bit table of common pairs takes 16 MB, whatever the corpus.
PAIR_BITS = 27
# About so many pairs or suffixes are added up inside a task before they are handed on.
HELD_ENTRIES = 1 << 21

_SPACE, _BREAK = 0x20, 0x0A
# Bytes as they count here: A-Z lower-cased, tabs as spaces, and every mark that ends a piece as a line feed.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[0x09] = _SPACE
_READ[list(b".,;:!?\x0a\x0b\x0c\x0d")] = _BREAK


def mine_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT,
                 longest: int = LONGEST, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language;
    ``score`` is two million times ``a / (l + r)``, rounded down. A phrase has two to ``longest`` words, occurs
    ``least_count`` times or more, and is left out if ``covered_percent`` of its occurrences lie inside one longer
    phrase. Null texts are empty; a null language counts as ``und``. Repeated rows count each time. Without
    a frequent phrase the result is empty."""
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                         F.col(text_col).cast("string").alias("text"))
    words = _stored(source.mapInArrow(_count_words, "lang string, phrase string, n long")
                    .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    phrases = _stored(count_phrases(source, least_count, longest), "phrases")
    return _rank(_score(phrases, words, least_count), phrases, words, covered_percent, top)


def count_phrases(source: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of two to ``longest`` words that occur ``least_count`` times or more in
    ``source(lang, text)``."""
    pairs = (source.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least_count))
    common = source.sparkSession.sparkContext.broadcast(_bit_table(pairs))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_suffixes(batches, common.value, longest)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sorted_phrases(batches, least_count, longest)

    counted = (source.mapInArrow(suffixes, "lang string, phrase string, n long")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    leading = F.substring_index("phrase", " ", 2)
    return counted.repartition("lang", leading).mapInArrow(sort, "lang string, phrase string, n long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _score(phrases: DataFrame, words: DataFrame, least_count: int) -> DataFrame:
    """Each phrase with its weakest cut. Parts of a frequent phrase are frequent, so their counts are known."""
    parts = phrases.union(words.filter(F.col("n") >= least_count))
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k"))
    first = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.withColumns({"first": first, "rest": F.expr("substr(phrase, length(first) + 2)")})
    sides = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return sides.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _rank(scored: DataFrame, phrases: DataFrame, words: DataFrame, covered_percent: int, top: int) -> DataFrame:
    split = F.split("phrase", " ")
    size = F.size(split)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(split, i, n), " "))))
    covered = (phrases.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")


def _bit_table(pairs: DataFrame) -> np.ndarray:
    """One bit for each common pair, at a place that its hash gives. At most ``2 ** (PAIR_BITS - 6)`` rows are read."""
    place = F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1)
    slots = (pairs.select(F.shiftright(place, 6).cast("int").alias("slot"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))).toPandas()
    table = np.zeros(1 << (PAIR_BITS - 6), np.int64)
    table[slots["slot"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


class _Pieces:
    """The words of a block of texts in one reading: lower-cased and with single spaces, so that equal phrases are
    equal byte ranges. ``joined[i]`` tells whether word ``i`` and the next stand in one piece."""

    def __init__(self, block: Block, langs: np.ndarray):
        data = _READ[block.data]
        blank = data == _SPACE
        keep = np.ones(len(data), bool)
        keep[1:] = ~(blank[1:] & blank[:-1])
        # A text's first byte stays, so that texts keep apart.
        keep[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        places = np.concatenate([[0], np.cumsum(keep)])
        self.block = Block(block.first, data[keep], places[block.offsets], WORDS)
        starts, ends = self.block.starts, self.block.ends
        self.lang = langs[self.block.word_row]
        self.hashes = mix(self.block.hashes() + self.lang.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 31)
        self.joined = np.zeros(len(starts), bool)
        if len(starts):
            near = (starts[1:] == ends[:-1] + 1) & (self.block.word_row[1:] == self.block.word_row[:-1])
            self.joined[:-1] = near & (self.block.data[ends[:-1]] == _SPACE)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs of neighbours begin, and their hashes."""
        at = np.flatnonzero(self.joined)
        return at, mix(self.hashes[at] * np.uint64(0xBF58476D1CE4E5B9) + self.hashes[at + 1], 32)

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The texts from word ``first`` to word ``last``."""
        starts, lengths = self.block.starts[first], self.block.ends[last] - self.block.starts[first]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)),
                                                pa.py_buffer(self.block.data[at])).cast(pa.string())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Pieces]]:
    """The pieces of all texts, with the names that their language numbers stand for. A language's number is a
    hash of its name, so it is the same in every task."""
    for batch in batches:
        named = batch.column(0).dictionary_encode()
        names = named.dictionary
        codes = np.array([_lang_code(name) for name in names.to_pylist()], np.int64)
        codes = codes[named.indices.to_numpy()] if len(names) else codes
        for block in blocks(batch.column(1)):
            yield batch.column(0).slice(block.first, block.rows), _Pieces(block, codes[block.first:block.first + block.rows])


def _lang_code(name: str) -> int:
    value = 0
    for byte in name.encode():
        value = (value * 257 + byte + 1) % ((1 << 61) - 1)
    return value


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    keys = np.concatenate([k for k, _ in held])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    counts = np.concatenate([n for _, n in held])[order]
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def release() -> pa.RecordBatch:
        keys, counts = _merged(held)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "n"])

    for _, pieces in _pieces(batches):
        _, hashes = pieces.pairs()
        held.append((hashes, np.ones(len(hashes), np.int64)))
        size += len(hashes)
        if size >= HELD_ENTRIES:
            yield release()
            held, size = [], 0
    if size:
        yield release()


class _PhraseCounts:
    """Counts of phrases by hash, each with its text, added up until there are many."""

    def __init__(self):
        self.held: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]] = []
        self.size = 0

    def add(self, pieces: _Pieces, langs: pa.Array, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        _, at, counts = np.unique(keys, return_index=True, return_counts=True)
        rows = pieces.block.word_row[first[at]]
        self.held.append((keys[at], counts, langs.take(pa.array(rows)), pieces.phrases(first[at], last[at])))
        self.size += len(at)

    def release(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            keys = np.concatenate([h[0] for h in self.held])
            _, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([h[1] for h in self.held]), len(at)).astype(np.int64)
            langs, phrases = (pa.chunked_array([h[i] for h in self.held], pa.string()).take(pa.array(at)).combine_chunks()
                              for i in (2, 3))
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], ["lang", "phrase", "n"])
        self.held, self.size = [], 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = _PhraseCounts()
    for langs, pieces in _pieces(batches):
        every = np.arange(len(pieces.hashes))
        found.add(pieces, langs, pieces.hashes, every, every)
        if found.size >= HELD_ENTRIES:
            yield from found.release()
    yield from found.release()


def _count_suffixes(batches: Iterator[pa.RecordBatch], common: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    found = _PhraseCounts()
    for langs, pieces in _pieces(batches):
        at, hashes = pieces.pairs()
        place = (hashes & np.uint64((1 << PAIR_BITS) - 1)).astype(np.int64)
        leads = np.zeros(len(pieces.hashes) + longest, bool)
        leads[at] = (common[place >> 3] >> (place & 7).astype(np.uint8)) & 1
        first = np.flatnonzero(leads)
        last = first + 1
        keys = mix(pieces.hashes[first] * np.uint64(0xBF58476D1CE4E5B9) + pieces.hashes[first + 1], 33)
        for words in range(2, longest):
            more = np.flatnonzero((last - first == words - 1) & leads[last])
            last[more] += 1
            keys[more] = mix(keys[more] * np.uint64(0xBF58476D1CE4E5B9) + pieces.hashes[last[more]], 33)
        found.add(pieces, langs, keys, first, last)
        if found.size >= HELD_ENTRIES:
            yield from found.release()
    yield from found.release()


def _sorted_phrases(batches: Iterator[pa.RecordBatch], least_count: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes ``(lang, phrase, n)`` of one partition and return the phrases they begin with."""
    held = list(batches)
    if not any(len(batch) for batch in held):
        return
    table = pa.Table.from_batches(held)
    split = pc.split_pattern(table.column(1).combine_chunks(), " ")
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    codes = np.full((len(table), longest + 1), -1, np.int64)
    codes[:, 0] = table.column(0).combine_chunks().dictionary_encode().indices.to_numpy()
    words = pc.list_flatten(split).dictionary_encode()
    numbers = words.indices.to_numpy()
    for k in range(longest):
        has = lengths > k
        codes[has, k + 1] = numbers[(ends - lengths)[has] + k]
    found = list(frequent_prefixes(codes, table.column(2).to_numpy(), least_count))
    if found:
        rows, depths, counts = (np.array(x, np.int64) for x in zip(*found, strict=True))
        texts = words.dictionary
        phrases = [" ".join(texts[int(c)].as_py() for c in codes[row, 1:depth]) for row, depth in zip(rows, depths, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [table.column(0).combine_chunks().take(pa.array(rows)), pa.array(phrases, pa.string()), pa.array(counts)],
            ["lang", "phrase", "n"])


def frequent_prefixes(codes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the rows of ``codes``, which -1 ends early.

    Yields ``(row, depth, count)`` for each prefix of at least three entries, the language and two words, whose rows weigh
    ``least`` or more: a row that has it, its length, and that weight. Lighter parts are not sorted."""
    open_parts = [(np.arange(len(codes)), 0)]
    while open_parts:
        pointers, depth = open_parts.pop()
        if weights[pointers].sum() < least:
            continue
        keys = codes[pointers, depth]
        pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
        for part in (pointers[keys < pivot], pointers[keys > pivot]):
            if len(part):
                open_parts.append((part, depth))
        equal = pointers[keys == pivot]
        count = int(weights[equal].sum())
        if pivot < 0 or count < least:
            continue
        if depth >= 2:
            yield int(equal[0]), depth + 1, count
        if depth + 1 < codes.shape[1]:
            open_parts.append((equal, depth + 1))
