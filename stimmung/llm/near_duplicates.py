"""Groups of near-duplicate documents: similarity sketches, banding and exact verification.

A document's set holds its distinct word shingles, lower-cased over A-Z. Two documents are linked
when their sets' Jaccard similarity reaches the threshold; a group is everything connected by links.

1. **Copies.** Documents with equal sets form one class, represented by its smallest id.
2. **Sketch.** Fast similarity sketching fills ``bands * band_rows`` coordinates per class. In each
   round every shingle falls into one hashed bin with a value that grows with the round, and the
   lowest value stays; from a fixed round on the bins are dealt in turn, so every coordinate fills
   even for a set of one shingle. The share of equal coordinates estimates the similarity with
   the concentration of independent samples. Classes that agree in a whole band share a bucket.
3. **Hubs.** Comparing all pairs of a bucket would be quadratic in a large family of copies. Instead
   each bucket names its most central member as hub, and all others are compared with the hub
   on their full sets.
4. **The rest.** Two members not yet connected can only be similar if they share shingles that the
   hub lacks, or if both lie almost wholly inside the hub's set. The first meet by such a shingle, the others
   in the buckets they share. The overlaps already known bound their similarity, and only pairs that may reach
   the threshold are verified on full sets. Excerpts of one long text hardly share a bucket and are not compared.

No cap limits buckets, hubs or candidates. A linked pair is missed only if it agrees in no band:
with 24 bands of 4 coordinates this has a probability of 2 in 10^8 at similarity 0.85 and 3 in 10^6
at 0.8, per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.llm.components import connected_components
from stimmung.llm.text_arrays import blocks, distinct_sorted, mix, ngram_hashes
from stimmung.session import cut_lineage

BANDS = 24
BAND_ROWS = 4
# Members of one hub that are compared with it in one group; the hub's set is copied once for each such group.
HUB_SHARE = 256


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (long), ``component_id`` (the smallest id of
    its group) and ``kept`` (true for that smallest id).

    ``words`` is the shingle length; a shorter text is one shingle. ``percent`` is the least similarity.
    Texts that are null or have no word have no shingles and stay alone. A row without an id stays
    alone too: its component is null and it is kept. Rows that repeat an id are one node: what
    any of its texts links to belongs to all of them. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signs = cut_lineage(source.mapInArrow(
        _signing(words, bands, band_rows), "id long, n long, print_a long, print_b long, bands array<long>"))
    prints = ["n", "print_a", "print_b"]
    classes = (signs.filter("n > 0 and id is not null").groupBy(*prints)
               .agg(F.min("id").alias("first_id"), F.min_by("bands", "id").alias("bands")))
    classes = cut_lineage(classes)

    members = cut_lineage(_bucket_members(classes))
    pairs = cut_lineage(_shared_out(members.select("hub", "id").distinct()))
    involved = pairs.select(F.col("hub").alias("id")).union(pairs.select("id")).distinct()
    sets = cut_lineage(source.join(involved, "id", "left_semi")
                       .mapInArrow(_shingle_sets(words), "id long, shingles array<long>"))
    hub_sets = (pairs.select("hub", "share").distinct()
                .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub"))
    stars = cut_lineage(
        pairs.join(sets, "id").join(hub_sets, ["hub", "share"])
        .select("hub", "id", F.size("hub_shingles").alias("n_hub"), F.size("shingles").alias("n"),
                F.size(F.array_intersect("shingles", "hub_shingles")).alias("common"),
                F.array_except("shingles", "hub_shingles").alias("extra")))
    linked = stars.filter(_similar("common", F.col("n") + F.col("n_hub"), percent))
    groups = cut_lineage(connected_components(linked.select(F.col("hub").alias("a"), F.col("id").alias("b"))))

    rest = _remaining_pairs(stars, members, groups, percent)
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_shingles"))
    late = (rest.join(sets.withColumnRenamed("id", "a"), "a").join(other, "b")
            .filter(_similar(F.size(F.array_intersect("shingles", "b_shingles")),
                             F.size("shingles") + F.size("b_shingles"), percent)))
    first = classes.select(*prints, "first_id").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    first = cut_lineage(first.select(*prints, F.coalesce("component", "first_id").alias("id")))
    links = late.select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    wider = connected_components(links.union(_links_by_id(signs, first, prints)))

    by_print = first.join(wider, "id", "left").select(*prints, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return (signs.select("id", *prints).join(by_print, prints, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"),
                    (F.col("id").isNull() | (F.col("id") == component)).alias("kept")))


def _similar(common, total, percent: int):
    """Whether ``common`` shared shingles of ``total`` in both sets together reach ``percent``."""
    common = F.col(common) if isinstance(common, str) else common
    return common * (100 + percent) >= total * percent


def _links_by_id(signs: DataFrame, placed: DataFrame, prints: list[str]) -> DataFrame:
    """Links ``(a, b)`` between the groups in ``placed`` that hold different texts of one id."""
    texts = signs.filter("n > 0 and id is not null").select("id", F.struct(*prints).alias("print"))
    repeated = texts.groupBy("id").agg(F.min("print").alias("low"), F.max("print").alias("high")).filter("low <> high")
    found = (texts.join(repeated.select("id", "low"), "id").select("low", "print.*").distinct()
             .join(placed.withColumnRenamed("id", "b"), prints))
    low = placed.select(F.struct(*prints).alias("low"), F.col("id").alias("a"))
    return found.join(low, "low").select("a", "b")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """``(bucket, hub, id)``: every member of a shared bucket beside the bucket's hub. The hub is the member
    whose buckets are fullest in sum, which in a family of edited copies is the text they stem from."""
    rows = classes.select(F.col("first_id").alias("id"), "n", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = cut_lineage(rows.join(shared, "bucket"))
    weight = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    best = F.max(F.struct("weight", "n", (-F.col("id")).alias("minus"))).alias("best")
    hubs = shared.join(weight, "id").groupBy("bucket").agg(best).select("bucket", (-F.col("best.minus")).alias("hub"))
    return shared.join(hubs, "bucket").filter("id <> hub").select("bucket", "hub", "id").distinct()


def _shared_out(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``share``: a hub's members are dealt into groups of about ``HUB_SHARE``."""
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_SHARE).alias("shares"))
    return pairs.join(sizes, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), "shares").alias("share"))


def _remaining_pairs(stars: DataFrame, members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, a_group, b_group)`` of one hub's members that are in different groups and may still
    be similar, judged by what is known of their overlap with the hub.

    Members that share a shingle which the hub lacks are joined by it. All others have at most the smaller of
    their overlaps with the hub in common; they are joined by the buckets they share, each pair in the first."""
    of_hub = groups.select(F.col("id").alias("hub"), F.col("component").alias("hub_group"))
    placed = cut_lineage(
        stars.join(groups, "id", "left").join(of_hub, "hub", "left")
        .select("hub", "id", "n", "common", "extra", F.coalesce("component", "id").alias("grp"),
                F.coalesce("hub_group", "hub").alias("hub_group")))
    split = placed.filter("grp <> hub_group").select("hub").distinct()
    open_stars = placed.join(split, "hub", "left_semi")

    extras = open_stars.select("hub", "id", F.explode("extra").alias("shingle"))
    twice = extras.groupBy("hub", "shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    extras = extras.join(twice.select("hub", "shingle"), ["hub", "shingle"])
    shared = extras.groupBy("hub", "id").agg(F.collect_set("shingle").alias("shingles"))
    able = (open_stars.drop("extra").join(shared, ["hub", "id"])
            .filter((F.col("common") + F.size("shingles")) * 100 >= F.col("n") * percent))
    keyed = able.select("hub", F.explode("shingles").alias("shingle"), "id", "n", "common",
                        F.size("shingles").alias("more"), "grp")
    through_extras = _cross_group_pairs(
        keyed, ["hub", "shingle"], F.least("common", "b_common") + F.least("more", "b_more"), F.col("id") < F.col("b_id"), percent)

    buckets = members.groupBy("hub", "id").agg(F.collect_set("bucket").alias("buckets"))
    inside = open_stars.drop("extra").filter(F.col("common") * 100 >= F.col("n") * percent).join(buckets, ["hub", "id"])
    met = cut_lineage(inside.withColumn("bucket", F.explode("buckets")))
    once = (((F.col("grp") != F.col("hub_group")) & (F.col("b_grp") == F.col("hub_group"))) | (F.col("id") < F.col("b_id")))
    first_met = F.array_min(F.array_intersect("buckets", "b_buckets")) == F.col("bucket")
    within_hub = _cross_group_pairs(met, ["bucket"], F.least("common", "b_common"), once & first_met, percent,
                                    left=met.filter("grp <> hub_group"))
    ordered = through_extras.union(within_hub).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.when(F.col("a") < F.col("b"), F.col("a_group")).otherwise(F.col("b_group")).alias("a_group"),
        F.when(F.col("a") < F.col("b"), F.col("b_group")).otherwise(F.col("a_group")).alias("b_group"))
    return cut_lineage(ordered.distinct())


def _cross_group_pairs(rows: DataFrame, keys: list[str], most_common, once, percent: int,
                       left: DataFrame | None = None) -> DataFrame:
    """Pairs of ``left`` (or ``rows``) and ``rows`` that agree in ``keys`` and may be similar; ``once`` picks one of their repeats."""
    other = rows.select(*keys, *[F.col(c).alias(f"b_{c}") for c in rows.columns if c not in keys])
    pairs = (rows if left is None else left).join(other, keys).filter(
        (F.col("grp") != F.col("b_grp")) & _similar(most_common, F.col("n") + F.col("b_n"), percent) & once)
    return pairs.select(F.col("id").alias("a"), F.col("b_id").alias("b"),
                        F.col("grp").alias("a_group"), F.col("b_grp").alias("b_group"))


def sketch(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` sketch coordinates for each set of 64-bit hashes ``values[bounds[i]:bounds[i + 1]]``."""
    sets = len(bounds) - 1
    out = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    counts = np.diff(bounds)
    open_rows = np.flatnonzero(counts)
    rows = np.repeat(np.arange(sets), counts)
    for step in range(2 * size):
        if not len(open_rows):
            break
        drawn = mix(values, 10 + step)
        bins = drawn % np.uint64(size) if step < size else np.full(len(drawn), step - size, np.uint64)
        ranks = (np.uint64(step) << np.uint64(52)) | (mix(drawn, 3) >> np.uint64(12))
        np.minimum.at(out, rows * size + bins.astype(np.int64), ranks)
        filled = out.reshape(sets, size)[open_rows].max(axis=1) < np.iinfo(np.uint64).max
        if filled.any():
            open_rows = open_rows[~filled]
            still = np.zeros(sets, bool)
            still[open_rows] = True
            keep = still[rows]
            values, rows = values[keep], rows[keep]
    return out.reshape(sets, size)


def _signing(words: int, bands: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values, bounds = distinct_sorted(*ngram_hashes(block.hashes(lower=True), block.word_offsets, words))
                n = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values, salt))]) for salt in (4, 5)]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                coordinates = sketch(values, bounds, bands * band_rows).reshape(block.rows, bands, band_rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (block.rows, bands))
                for k in range(band_rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, k], 6)
                ends = np.arange(block.rows + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(n), pa.array(prints[0]), pa.array(prints[1]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "n", "print_a", "print_b", "bands"])
    return sign


def _shingle_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values, bounds = distinct_sorted(*ngram_hashes(block.hashes(lower=True), block.word_offsets, words))
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), sets], ["id", "shingles"])
    return gather
