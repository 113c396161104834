"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

By default a word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Other kinds of word, such as runs of letters, are stated by a table that gives each
byte value a kind: words are maximal runs of one kind, and kind 0 belongs to no word. Texts are worked through in blocks of about ``BLOCK_BYTES``, so memory depends
on the block and on the longest single text, never on the size of an Arrow batch.

Word hashes are 64-bit polynomial hashes taken from one running sum over the block's bytes.
Equal words have equal hashes everywhere, whatever the block, task or machine; two different
words share one with a probability of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
SEED = 20_240_601
_BASE = 0x9E3779B97F4A7C15 | 1

WORDS = np.ones(256, np.uint8)
WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
# Letters are A-Z, a-z and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1
# Runs of letters, of digits, and of each other printable character.
TOKENS = np.where(LETTERS == 1, 1, np.where(WORDS == 1, np.arange(256), 0)).astype(np.uint8)
TOKENS[48:58] = 48
_VALUES = np.random.default_rng(SEED).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit. ``salt`` picks the function."""
    x = x ^ np.uint64((salt * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up[:n], cls.down[:n]


@dataclass
class Block:
    """Consecutive texts of one Arrow batch: rows ``first`` to ``first + rows``.

    ``data`` holds their bytes, ``offsets`` where each text starts and ends in it, and ``kinds`` the
    kind of each byte value."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    kinds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        kind = np.zeros(len(self.data) + 2, np.uint8)
        kind[1:-1] = self.kinds[self.data]
        changed = kind[1:] != kind[:-1]
        changed[self.offsets] = True
        return np.flatnonzero(changed & (kind[1:] > 0)), np.flatnonzero(changed & (kind[:-1] > 0))

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Per text, the index of its first word; one more entry than texts."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def word_row(self) -> np.ndarray:
        """The text (0-based within the block) of every word."""
        return np.repeat(np.arange(self.rows), np.diff(self.word_offsets))

    @cached_property
    def character_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where characters start, with the end of the data, and each word's first and past-the-end
        position among them."""
        firsts = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))
        return firsts, np.searchsorted(firsts, self.starts), np.searchsorted(firsts, self.ends)

    def hashes(self, lower: bool = False, starts: np.ndarray | None = None,
               ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, or per byte range given by ``starts`` and ``ends``; with
        ``lower``, A-Z count as a-z."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        sums = self._lower_sums if lower else self._sums
        _, down = _Powers.get(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * down[starts])

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._running(_VALUES)

    @cached_property
    def _lower_sums(self) -> np.ndarray:
        return self._running(_LOWER_VALUES)

    def _running(self, values: np.ndarray) -> np.ndarray:
        up, _ = _Powers.get(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[:-1], out=sums[1:])
        return sums

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of ``per_byte`` over each text."""
        return range_sums(per_byte, self.offsets)


def plain_marks(text: Column, kept: str) -> Column:
    """``text`` with a space for each run of characters beyond ASCII that are not of the Unicode classes ``kept``. Typographic
    quotes and dashes then end words here as their plain forms do; bytes alone could not tell them from letters."""
    return F.regexp_replace(text, rf"[^\p{{ASCII}}{kept}]+", " ")


def blocks(texts: pa.Array | pa.ChunkedArray, kinds: np.ndarray = WORDS, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], kinds)
        first = last


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The integer sum of ``values`` between each two neighbouring ``bounds``; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def map_blocks(docs: DataFrame, columns: str, work: Callable[[Block], list], *, id_col: str = "doc_id",
               text_col: str = "text", carry: tuple[str, ...] = (), kinds: np.ndarray = WORDS,
               lower: bool = False) -> DataFrame:
    """Apply ``work`` to every text block of ``docs``: a frame of the id, as ``doc_id``, the ``carry`` columns as
    they are, and the declared ``columns``, for which ``work`` returns one array each with an entry per
    text. With ``lower``, texts are put in lower case first."""
    kept = 1 + len(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(batch.column(kept)) if lower else batch.column(kept)
            for block in blocks(texts, kinds):
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in work(block)]
                same = [batch.column(i).slice(block.first, block.rows) for i in range(kept)]
                yield pa.RecordBatch.from_arrays([*same, *made], names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), *carry, F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([*source.schema.fields[:-1], *T.StructType.fromDDL(columns).fields])
    names = schema.names
    return source.mapInArrow(run, schema)


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words within a text, and each text's bounds among them.

    A text with fewer words, but at least one, has a single hash of its whole sequence."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(bounds[-1]) - bounds[rows] + offsets[rows]
    left = np.minimum(counts, n)[rows]
    out = mix(left.astype(np.uint64), 1)
    for k in range(n):
        inside = k < left
        step = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[np.where(inside, at + k, at)], 2)
        out = np.where(inside, step, out)
    return out, bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the new bounds."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[keep], np.searchsorted(rows[keep], np.arange(len(bounds)))


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value its position in the ascending ``keys``, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def hash_words(words: list[str]) -> np.ndarray:
    """The hash that each of ``words``, taken as it is, has as a word of a text."""
    parts = [b.hashes(starts=b.offsets[:-1], ends=b.offsets[1:]) for b in blocks(pa.array(words, pa.string()))]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def character_ngrams(block: Block, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``n`` characters inside the words with the given positions: for each run the index into
    ``words``, and its first and past-the-end byte."""
    firsts, lows, highs = block.character_bounds
    low, high = lows[words], highs[words]
    counts = np.maximum(high - low - n + 1, 0)
    owner = np.repeat(np.arange(len(words)), counts)
    begun = np.cumsum(counts) - counts
    at = np.arange(len(owner)) - begun[owner] + low[owner]
    return owner, firsts[at], firsts[at + n]
