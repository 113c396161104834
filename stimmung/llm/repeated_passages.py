"""Repeated passages: find every string of 200 bytes or more that a corpus holds twice, and cut it out.

A suffix array of the whole corpus would fit no task, so equal strings are first brought together.

1. **Runs.** The lowest hash of the 48-byte grams inside a 200-byte window depends on that window's content alone, so
   equal windows have equal lowest hashes. Neighbouring windows mostly share theirs and form one run. Runs
   whose hash occurs nowhere else hold no repeat and go no further, unless they repeat themselves.
2. **Stretches.** A run's windows cover a stretch of text. Equal stretches are added up before any text is moved; a
   stretch that occurs more than once is taken twice.
3. **Interval tree.** The stretches with one hash form an enhanced suffix array: suffixes in order, the length each shares
   with the next, and the byte before each. One scan with a stack finds the intervals of suffixes that begin with
   the same passage. An interval whose members follow different bytes is a maximal repeat, and its members are all the
   occurrences.
4. **Crowds.** Where one hash has too many different stretches for a task, as around a notice that stands in millions of
   texts, the windows are compared one by one, each as a key of its own.

Strings are compared by 64-bit hashes within one group, and beyond 200 bytes byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.text_arrays import BLOCK_BYTES, Block, blocks, mix
from stimmung.session import scratch_path

PASSAGE_BYTES = 200
GRAM_BYTES = 48
# The most different stretches of one hash that a single suffix array takes: about 30 MB of text.
CROWD = 100_000
# About so many suffixes are put in order at a time.
SUFFIXES = 50_000
_TEXT = ["id", "print_text"]
_RUN = ["anchor", "print"]
_OUTSIDE = 256


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES,
                crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` of its text in UTF-8, ``spans`` (start and end of every stretch
    that strings of ``length`` bytes cover which occur elsewhere too, in the same text or another) and ``kept`` (binary:
    the text without them).

    All occurrences are cut, the first included. Null texts are empty. Rows without an id, with a repeated one, or repeated as a
    whole are all texts of their own, so a row that repeats is cut whole if long enough."""
    source = _keyed(docs, id_col, text_col)
    found = repeat_occurrences(docs, id_col=id_col, text_col=text_col, length=length, crowd=crowd)
    spans = found.groupBy(_TEXT).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = source.join(spans, _TEXT, "left").select("given_id", "text", "spans")
    made = joined.mapInArrow(_cut, f"id {source.schema['given_id'].dataType.simpleString()}, n_bytes long, "
                                   "spans array<struct<start:long,end:long>>, kept binary")
    return made.withColumnRenamed("id", id_col)


def repeat_occurrences(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES,
                       crowd: int = CROWD) -> DataFrame:
    """Maximal repeats with all their occurrences: ``id``, ``print_text`` (a hash of the text), ``passage`` (a hash of the repeated
    string), ``start`` and ``end`` in bytes.

    An occurrence inside a longer repeat of the same text is not listed again. A repeat is followed as far as the stretch
    around its lowest hash reaches, so a long one is given as several that overlap."""
    source = _keyed(docs, id_col, text_col)
    runs = _stored(source.drop("given_id").mapInArrow(
        _runs(length), "id long, print_text long, anchor long, print long, first int, windows int, again boolean"), "runs")
    shared = (runs.groupBy("anchor").agg(F.count("*").alias("uses"), F.bool_or("again").alias("within"))
              .filter("uses > 1 or within").select("anchor"))
    shared = _stored(runs.drop("again").join(shared, "anchor"), "shared-runs")
    stretches = _stored(shared.groupBy(_RUN).agg(
        (F.count("*") > 1).alias("twice"), F.min(F.struct(*_TEXT, "first", "windows")).alias("at")), "stretches")
    crowded = (stretches.groupBy("anchor").agg(F.count("*").alias("members")).filter(F.col("members") > crowd)
               .select("anchor", F.lit(True).alias("crowded")))
    wanted = (stretches.join(crowded, "anchor", "left").groupBy("at.id", "at.print_text")
              .agg(F.collect_list(F.struct(*_RUN, "twice", F.coalesce("crowded", F.lit(False)).alias("crowded"),
                                           "at.first", "at.windows")).alias("wanted")))
    texts = source.drop("given_id").join(wanted, _TEXT).select("text", "wanted")
    cut = _stored(texts.mapInArrow(_stretches(length), "anchor long, print long, twice boolean, window int, passage long, bytes binary"), "texts")

    repeats = (cut.filter("window is null").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_intervals(length), "anchor long, print long, passage long, low int, high int"))
    lone = cut.filter("window is not null")
    again = (lone.groupBy("passage").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("uses")).filter("uses > 1")
             .select("passage"))
    repeats = repeats.union(lone.join(again, "passage").select(
        *_RUN, "passage", F.col("window").alias("low"), (F.col("window") + length).alias("high")))
    return shared.join(repeats, _RUN).select(
        *_TEXT, "passage", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high")).alias("end"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts with a key that any two rows share only if their texts are equal."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    given = F.col(id_col)
    return docs.select(given.alias("given_id"), F.coalesce(given.cast("long"), F.lit(0)).alias("id"),
                       F.xxhash64(text).alias("print_text"), text.alias("text"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` entries each, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima within aligned rows of that width."""
    count = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


def window_runs(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one lowest gram hash: that hash, a hash of the stretch that the windows
    cover, the first window's place in the block, how many there are, and whether the lowest gram occurs again within the
    stretch, without which no two of its windows are equal."""
    gram = min(GRAM_BYTES, length)
    width = length - gram + 1
    sizes = np.maximum(np.diff(block.offsets) - length + 1, 0)
    if not sizes.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(bool)
    at = np.arange(len(block.data) - gram + 1)
    grams = block.hashes(starts=at, ends=at + gram)
    lowest = _sliding_minimum(grams, width)
    windows = _ranges(block.offsets[:-1], sizes)
    lowest = lowest[windows]
    begins = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (windows[1:] != windows[:-1] + 1)])
    begun = np.flatnonzero(begins)
    lengths = np.diff(np.append(begun, len(windows)))
    # Monotonous text can keep one lowest hash for long; such runs are cut up.
    pieces = -(-lengths // width)
    owner = np.repeat(np.arange(len(begun)), pieces)
    skipped = _ranges(np.zeros(len(pieces), np.int64), pieces) * width
    counts = np.minimum(lengths[owner] - skipped, width)
    first = windows[begun][owner] + skipped
    prints = block.hashes(starts=first, ends=first + counts - 1 + length)
    anchors = lowest[begun][owner]
    within = np.lib.stride_tricks.sliding_window_view(grams, width)
    last = first + counts - 1
    leftmost = first + (within[first] == anchors[:, None]).argmax(axis=1)
    rightmost = last + width - 1 - (within[last] == anchors[:, None])[:, ::-1].argmax(axis=1)
    return anchors.view(np.int64), prints.view(np.int64), first, counts, leftmost < rightmost


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [*_TEXT, *_RUN, "first", "windows", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                anchors, prints, first, counts, again = window_runs(block, length)
                rows = np.searchsorted(block.offsets, first, "right") - 1
                keys = [batch.column(i).take(pa.array(rows + block.first)) for i in (0, 1)]
                rest = [anchors, prints, (first - block.offsets[rows]).astype(np.int32), counts.astype(np.int32), again]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, rest)], names)
    return run


def _binary(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[_ranges(starts, lengths)])])


def _stretches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the wanted stretches out of their texts. Those of crowded hashes become one row per window."""
    names = [*_RUN, "twice", "window", "passage", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            members = lists.flatten()
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for block in blocks(batch.column(0)):
                low, high = bounds[block.first], bounds[block.first + block.rows]
                part = members.slice(low, high - low)
                anchor, prints, twice, crowded, first, windows = (
                    part.field(i).to_numpy(zero_copy_only=False) for i in range(6))
                rows = np.repeat(np.arange(block.rows), sizes[block.first:block.first + block.rows])
                start = block.offsets[rows] + first
                usual = np.flatnonzero(~crowded.astype(bool))
                if len(usual):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[usual]), pa.array(prints[usual]), pa.array(twice[usual].astype(bool)),
                         pa.nulls(len(usual), pa.int32()), pa.nulls(len(usual), pa.int64()),
                         _binary(block.data, start[usual], windows[usual].astype(np.int64) + length - 1)], names)
                many = np.flatnonzero(crowded.astype(bool))
                if len(many):
                    counts = windows[many].astype(np.int64)
                    owner = np.repeat(many, counts)
                    window = _ranges(np.zeros(len(many), np.int64), counts)
                    at = start[owner] + window
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[owner]), pa.array(prints[owner]), pa.array(twice[owner].astype(bool)),
                         pa.array(window.astype(np.int32)),
                         pa.array(block.hashes(starts=at, ends=at + length).view(np.int64)),
                         pa.nulls(len(at), pa.binary())], names)
    return run


def _intervals(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maximal repeats among the stretches of each hash. Rows arrive in order of the hash; whole groups of them are
    taken together until they fill a block."""
    def solve(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        twice = table.column("twice").to_numpy()
        rows = np.repeat(np.arange(len(twice)), np.where(twice, 2, 1))
        texts = table.column("bytes").chunk(0).cast(pa.large_binary()).take(pa.array(rows))
        found = maximal_repeats(next(blocks(texts.view(pa.large_string()), limit=1 << 62)), length)
        if not len(found[0]):
            return
        passage, owner, low, high = found
        same = np.stack([passage.view(np.int64), rows[owner], low, high], axis=1)
        same = np.unique(same, axis=0)
        picked = table.select(_RUN).take(pa.array(same[:, 1])).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [*(picked.column(c).chunk(0) for c in _RUN), pa.array(same[:, 0]),
             *(pa.array(same[:, i].astype(np.int32)) for i in (2, 3))], [*_RUN, "passage", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column(0).to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            before, after = batch.slice(0, last), batch.slice(last)
            if size > BLOCK_BYTES and (last or held[-1].column(0)[-1].as_py() != anchors[0]):
                yield from solve([*held, before])
                held, size = [], 0
                before = before.slice(0, 0)
            held += [part for part in (before, after) if len(part)]
            size += batch.nbytes
        if held:
            yield from solve(held)
    return run


def maximal_repeats(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of ``length`` bytes or more among the texts of ``block``, one entry per occurrence that lies in no longer
    one: a hash of the repeated string, its text, and where it starts and ends there."""
    none = np.zeros(0, np.int64)
    starts = _ranges(block.offsets[:-1], np.maximum(np.diff(block.offsets) - length + 1, 0))
    names = block.hashes(starts=starts, ends=starts + length)
    order = np.argsort(names, kind="stable")
    names, starts = names[order], starts[order]
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    before = np.where(starts == block.offsets[rows], _OUTSIDE, block.data[starts - 1].astype(np.int64)) if len(starts) else none
    heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[:len(names)])
    if not len(heads):
        return names, none, none, none
    # Suffixes that all follow the same byte belong to a repeat that starts further left.
    sizes = np.diff(np.append(heads, len(names)))
    low, high = np.minimum.reduceat(before, heads), np.maximum.reduceat(before, heads)
    keep = np.repeat((sizes > 1) & ((low < high) | (high == _OUTSIDE)), sizes)
    groups = np.repeat(np.arange(len(heads)), sizes)[keep]
    starts, rows, before = starts[keep], rows[keep], before[keep]
    if not len(starts):
        return names[:0], none, none, none

    # Groups are independent, so they are taken a portion at a time.
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    edges = np.append(edges[np.concatenate([[True], edges[1:] // SUFFIXES != edges[:-1] // SUFFIXES])], len(groups))
    parts = [_longest_repeats(block, length, *(x[low:high] for x in (groups, starts, rows, before)))
             for low, high in zip(edges[:-1], edges[1:], strict=True)]
    starts, rows, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort([-ends, starts])
    starts, rows, ends = starts[order], rows[order], ends[order]
    # Texts follow each other in the block, so a repeat inside another of its text ends no later than one before it.
    open_end = np.concatenate([[0], np.maximum.accumulate(ends)])[:len(ends)]
    starts, rows, ends = (x[ends > open_end] for x in (starts, rows, ends))
    passages = mix(block.hashes(starts=starts, ends=ends), 41)
    return passages, rows, starts - block.offsets[rows], ends - block.offsets[rows]


def _longest_repeats(block: Block, length: int, groups: np.ndarray, starts: np.ndarray, rows: np.ndarray,
                     before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest maximal repeat that each suffix begins with: where it starts, its text, and where it ends. Suffixes of one
    group begin with the same ``length`` bytes."""
    # What follows those, as rows of equal width, settles the order within a group.
    beyond = block.offsets[rows + 1] - starts - length
    width = int(beyond.max()) // 8 * 8 + 8
    tails = np.zeros((len(starts), width), np.uint8)
    tails[np.arange(width) < beyond[:, None]] = block.data[_ranges(starts + length, beyond)]
    order = np.lexsort([beyond, *tails.view(">u8").T[::-1], groups])
    starts, rows, before, groups, tails, beyond = (x[order] for x in (starts, rows, before, groups, tails, beyond))
    shared = np.minimum(beyond[1:], beyond[:-1])
    differ = (tails[1:] != tails[:-1]) | (np.arange(width) >= shared[:, None])
    common = np.where(groups[1:] == groups[:-1], length + differ.argmax(axis=1), 0)

    reach = np.zeros(len(starts), np.int64)
    for low, high, depth in lcp_intervals(common.tolist()):
        # Inner intervals come first and are the longer repeats.
        if _diverse(before[low:high + 1]):
            members = reach[low:high + 1]
            members[members == 0] = depth
    found = reach > 0
    return starts[found], rows[found], (starts + reach)[found]


def _diverse(before: np.ndarray) -> bool:
    return bool(before[0] == _OUTSIDE or (before != before[0]).any())


def lcp_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The nodes of the common-prefix interval tree: first and last suffix, and the length that all between them share.
    ``common[i]`` is what suffixes ``i`` and ``i + 1`` share. A stack holds the intervals that are still open."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, 0]):
        low = i
        while stack and stack[-1][1] > depth:
            low, deepest = stack.pop()
            yield low, i, deepest
        if depth and (not stack or stack[-1][1] < depth):
            stack.append((low, depth))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and take them out."""
    names = ["id", "n_bytes", "spans", "kept"]
    for batch in batches:
        lists = batch.column(2)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        members = lists.flatten()
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        for block in blocks(batch.column(1)):
            low, high = bounds[block.first], bounds[block.first + block.rows]
            part = members.slice(low, high - low)
            rows = np.repeat(np.arange(block.rows), sizes[block.first:block.first + block.rows])
            change = np.zeros(len(block.data) + 1, np.int64)
            for field, step in (("start", 1), ("end", -1)):
                np.add.at(change, block.offsets[rows] + part.field(field).to_numpy(zero_copy_only=False), step)
            gone = np.cumsum(change[:-1]) > 0
            previous = np.concatenate([[False], gone])[:len(gone)]
            following = np.concatenate([gone[1:], [False]])[:len(gone)]
            inner = block.offsets[1:-1]
            inner = inner[(inner > 0) & (inner < len(gone))]
            previous[inner] = False
            following[inner - 1] = False
            begins, ends = np.flatnonzero(gone & ~previous), np.flatnonzero(gone & ~following) + 1
            owner = np.searchsorted(block.offsets, begins, "right") - 1
            span_bounds = np.searchsorted(owner, np.arange(block.rows + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(begins - block.offsets[owner]), pa.array(ends - block.offsets[owner])],
                                               ["start", "end"])
            left = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
            kept = pa.BinaryArray.from_buffers(pa.binary(), block.rows, [None, pa.py_buffer(left.astype(np.int32)),
                                                                         pa.py_buffer(block.data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.offsets)),
                 pa.ListArray.from_arrays(pa.array(span_bounds), spans), kept], names)
