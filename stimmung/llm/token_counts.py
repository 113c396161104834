"""Token counts of whole texts under a public byte-pair vocabulary, without producing tokens.

A text's count is the sum over its white-space separated pieces, and a piece's count is its number
of initial symbols less the merges that apply. Merges are found with a heap of adjacent pairs over a
linked list of symbols: the pair of the lowest rank is merged first, the leftmost among equals.
Counts of recent pieces are remembered, within a fixed number of entries.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED_PIECES = 400_000
LONGEST_REMEMBERED = 60
POSITION_BITS = 40
_POSITION = (1 << POSITION_BITS) - 1
# What the vocabularies' patterns call white space, as ``\\s`` in Unicode's sense.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def count_tokens(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
                 context: int = 2048) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit``, true beyond
    ``context`` tokens.

    ``vocabulary`` is the path of a tokenizer JSON file with byte-pair merges, word-end symbols and
    white space dropped; the Python side reads it once and sends it to the tasks. Special tokens
    written out in a text count as one token each, as its library counts them. Null and empty texts
    have no bytes and no tokens. Ids may be null or repeat.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            tokens = [counter.text(value.as_py()) for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = (docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                           text.alias("text"))
               .mapInArrow(count, "id long, n_bytes long, n_tokens long"))
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _counter(model: str) -> TokenCounter:
    """One counter per worker process and vocabulary, so remembered pieces outlive a task."""
    return TokenCounter(model)


class TokenCounter:
    """Counts tokens under one vocabulary, given as the text of its JSON file."""

    def __init__(self, model: str):
        spec = json.loads(model)
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or byte_level["use_regex"]:
            raise ValueError("only lower-casing byte-level vocabularies that drop white space are supported")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.end = spec["model"]["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(a, b): (rank << POSITION_BITS, a + b) for rank, (a, b) in enumerate(pairs)}
        self.symbols = _byte_symbols()
        self.seen: dict[str, int] = {}
        self.seen_words: dict[str, int] = {}

    def text(self, text: str) -> int:
        """Tokens of a whole text."""
        seen, total = self.seen, 0
        for piece in WHITE_SPACE.split(text) if _ODD_SPACE.search(text) else text.split():
            known = seen.get(piece)
            if known is None:
                known = self._piece(piece)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(seen) >= REMEMBERED_PIECES:
                        seen.clear()
                    seen[piece] = known
            total += known
        return total

    def _piece(self, piece: str) -> int:
        total, start = 0, 0
        for match in self.special.finditer(piece):
            total += 1 + self._plain(piece[start:match.start()])
            start = match.end()
        return total + self._plain(piece[start:])

    def _plain(self, piece: str) -> int:
        # A capital sigma becomes the plain small one even at a word's end, letter by letter.
        lower = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        seen, total = self.seen_words, 0
        for word in self.words.findall(lower):
            known = seen.get(word)
            if known is None:
                known = self.word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(seen) >= REMEMBERED_PIECES:
                        seen.clear()
                    seen[word] = known
            total += known
        return total

    def word(self, word: str) -> int:
        """Tokens of one word: initial symbols less merges."""
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        size = count = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = self.merges
        found = [merges.get(pair) for pair in zip(symbols, symbols[1:], strict=False)]
        found.append(None)
        # An entry holds the rank in its upper bits and the left symbol's position in the lower ones.
        heap = [merge[0] | i for i, merge in enumerate(found) if merge]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & _POSITION
            merge = found[i]
            if merge is None or merge[0] | i != entry:
                continue  # one of the two symbols has been merged meanwhile
            count -= 1
            symbols[i] = merged = merge[1]
            j = after[i]
            found[j] = None
            after[i] = k = after[j]
            found[i] = merge = None
            if k < size:
                before[k] = i
                found[i] = merge = merges.get((merged, symbols[k]))
                if merge:
                    heappush(heap, merge[0] | i)
            h = before[i]
            if h >= 0:
                found[h] = merge = merges.get((symbols[h], merged))
                if merge:
                    heappush(heap, merge[0] | h)
        return count


# Characters that ``str.split()`` takes for white space though the patterns do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where it
    prints, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]
