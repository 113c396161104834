"""Quality rules: text statistics, and a decision list learned from labelled documents.

The list is learned by sequential covering. A rule grows by adding the threshold test that gains most
information about rejected documents, is pruned on rows it has not seen, and is accepted if it is
precise enough there; the rows it covers are set aside and the next rule is grown. The result is an
ordered list of readable conditions that Spark evaluates as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import Block, distinct_sorted, map_blocks, ngram_hashes, range_sums

STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "n_capitals bigint, n_exclamations bigint, n_same_words bigint")
# What a rule may test, by name, as expressions over the statistics.
MEASURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "same_word_share": "n_same_words / greatest(n_words, 1)",
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80

# What a verdict rests on comes first; statistics that only learned rules use follow.
LEADING_COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def text_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``STATISTICS`` of each whole text, one row per row of ``docs``.

    ``n_words`` white-space separated words with ``word_chars`` characters; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines`` lines with a word that equal an earlier line; ``n_repeat_words`` words in three-word
    windows that occur twice or more; ``n_capitals`` A-Z; ``n_exclamations``; ``n_same_words`` words equal to
    the word before. All are 0 for null and empty texts. ``carry`` names columns to keep beside them."""
    return map_blocks(docs, STATISTICS, _statistics, id_col=id_col, text_col=text_col, carry=carry)


def _statistics(block: Block) -> list[np.ndarray]:
    words, offsets, data = block.hashes(), block.word_offsets, block.data
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (block.word_row[1:] == block.word_row[:-1])
    return [np.diff(offsets), block.totals(_CHARACTER_STARTS[data] & (block.kinds[data] > 0)),
            block.totals(_SYMBOLS[data]), _duplicate_lines(block), _repeated_words(words, offsets),
            block.totals(_CAPITALS[data]), block.totals(data == 33), range_sums(same, offsets)]


def _duplicate_lines(block: Block) -> np.ndarray:
    cuts = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1], cuts + 1)
    ends = np.searchsorted(cuts, starts)
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    inside = rows < block.rows
    starts, ends, rows = starts[inside], ends[inside], rows[inside]
    line_end = np.append(cuts, len(block.data))[ends]
    line_end = np.minimum(line_end, block.offsets[rows + 1])
    with_word = np.searchsorted(block.starts, line_end) > np.searchsorted(block.starts, starts)
    starts, line_end, rows = starts[with_word], line_end[with_word], rows[with_word]
    bounds = np.searchsorted(rows, np.arange(block.rows + 1))
    _, distinct = distinct_sorted(block.hashes(starts=starts, ends=line_end), bounds)
    return np.diff(bounds) - np.diff(distinct)


def _repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    windows, bounds = ngram_hashes(words, offsets, 3)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    order = np.lexsort((windows, rows))
    equal = (windows[order][1:] == windows[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    at = (np.arange(len(windows)) - bounds[rows] + offsets[rows])[repeated]
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[at + k] = True
    return range_sums(covered[:len(words)], offsets)


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages: fewer than 50 words, or over half of them in
    repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Reject a document if every ``(measure, sign, threshold)`` holds."""

    tests: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        found = F.lit(True)
        for name, sign, threshold in self.tests:
            value = F.expr(MEASURES[name])
            found = found & (value >= threshold if sign == ">=" else value <= threshold)
        return found

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        found = np.ones(len(next(iter(rows.values()))), bool)
        for name, sign, threshold in self.tests:
            found &= rows[name] >= threshold if sign == ">=" else rows[name] <= threshold
        return found


def learn_rules(statistics: DataFrame, *, precision: float = 0.9, longest: int = 4, most: int = 20) -> list[Rule]:
    """The decision list for ``statistics`` with a ``label`` column (1 good, 0 to reject).

    All rows are brought to the Python side, so pass a bounded training set. Without rejected rows
    there are no rules."""
    table = statistics.select("label", "doc_id", *[F.expr(e).cast("double").alias(n) for n, e in MEASURES.items()]).toPandas()
    table = table.sort_values(["doc_id", "label"], ignore_index=True)
    rows = {n: table[n].to_numpy(float) for n in MEASURES}
    bad = table["label"].to_numpy() == 0
    pruning = np.arange(len(bad)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most and (bad & left & ~pruning).any():
        rule = _prune(_grow(rows, bad, left & ~pruning, longest), rows, bad, left & pruning)
        hit = rule.covers(rows) & left
        seen = hit & pruning
        if not (hit & bad).any() or bad[hit].mean() < precision or (seen.any() and bad[seen].mean() < precision):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept: false at the first rule that covers it, true if none does."""
    if not rules:
        return F.lit(True)
    found = F.when(rules[0].column(), False)
    for rule in rules[1:]:
        found = found.when(rule.column(), False)
    return found.otherwise(True)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, longest: int) -> Rule:
    tests: list[tuple[str, str, float]] = []
    while len(tests) < longest:
        hits, misses = (bad & among).sum(), (~bad & among).sum()
        if not misses:
            break
        best = (1e-9, 0.0, None)
        before = np.log2(hits / (hits + misses))
        for name, values in rows.items():
            at = values[among]
            order = np.argsort(at, kind="stable")
            at, is_bad = at[order], bad[among][order]
            last = np.flatnonzero(np.append(at[1:] != at[:-1], True))
            low_bad, low_good = np.cumsum(is_bad)[last], np.cumsum(~is_bad)[last]
            for sign, p, n in (("<=", low_bad, low_good),
                               (">=", hits - np.append(0, low_bad[:-1]), misses - np.append(0, low_good[:-1]))):
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - before)
                k, edge = int(np.argmax(gain)), at[last]
                beside = edge[min(k + 1, len(edge) - 1)] if sign == "<=" else edge[max(k - 1, 0)]
                # Of tests that tell equally much, the one with the widest gap at its threshold is safest.
                found = (round(float(gain[k]), 9), abs(edge[k] - beside) / (at.std() + 1e-9))
                if found > best[:2]:
                    best = (*found, (name, sign, round(float((edge[k] + beside) / 2), 6)))
        if best[2] is None:
            break
        narrowed = among & Rule((best[2],)).covers(rows)
        if not (narrowed & bad).any() or narrowed.sum() == among.sum():
            break
        tests.append(best[2])
        among = narrowed
    return Rule(tuple(tests))


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> Rule:
    """The shortest beginning of the rule with the best balance of rejected and good rows."""
    best = (-np.inf, rule)
    for size in range(1, len(rule.tests) + 1):
        shorter = Rule(rule.tests[:size])
        hit = shorter.covers(rows) & among
        worth = ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1)
        if worth > best[0] + 1e-9:
            best = (worth, shorter)
    return best[1]


def apply_quality_rules(docs: DataFrame, rules: list[Rule], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of each document with ``base_failed`` and ``kept``: false if the base rules fail, else
    the decision list's verdict. Null and empty texts fail for being short; ids may be null or repeat."""
    judged = (text_statistics(docs, id_col=id_col, text_col=text_col)
              .withColumn("base_failed", base_failed())
              .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict(rules))))
    return judged.select(*LEADING_COLUMNS, *[c for c in judged.columns if c not in LEADING_COLUMNS])
