"""Train the sentiment model on labelled and unlabelled tweets together, in rounds (expectation maximisation, as Nigam,
McCallum, Thrun and Mitchell describe it for Naive Bayes in 2000)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.text import counted, terms
from stimmung.operators import features as FT
from stimmung.operators import naive_bayes as NB
from stimmung.operators.model_search import held_out_flag
from stimmung.operators.ranking import ordinal
from stimmung.operators.term_joins import join_terms
from stimmung.plans import classifier as CL
from stimmung.session import cut_lineage, scratch_path, store_table
from stimmung.sources.tables import POST_KEY

# So many terms, the commonest, are weighed where the posts are; rarer ones are joined.
COMMON_TERMS = 100_000
# Hash chunks for each class of frequency when terms are numbered.
CHUNKS = 1 << 10


def numbered_terms(vocab: DataFrame) -> DataFrame:
    """``lang, term, posts, place``: the terms of all languages numbered from 0, the commoner ones first."""
    rows = vocab.withColumns({"_rarity": -F.floor(F.log2("posts")), "_chunk": F.pmod(F.xxhash64("term"), F.lit(CHUNKS))})
    return ordinal(rows, [], ["_rarity", "_chunk"], ["lang", "term"]).select(
        "lang", "term", "posts", (F.col("ordinal") - 1).cast("int").alias("place"))


def in_vocabulary(posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``key, lang, places, length``: the posts that hold terms of ``vocab``, with the places of those terms, repeats kept,
    and the length of the vector of their occurrences."""
    rows = posts.select(*POST_KEY, "lang", F.explode("terms").alias("term"))
    known = join_terms(rows, vocab, ["lang", "term"], F.col("posts"))
    squares = F.aggregate(counted("places"), F.lit(0.0), lambda total, t: total + t["tf"] * t["tf"])
    # few posts repeat a term, and only those need counting
    size = F.size("places")
    length = F.sqrt(F.when(F.size(F.array_distinct("places")) == size, size.cast("double")).otherwise(squares))
    return known.groupBy(*POST_KEY, "lang").agg(F.collect_list("place").alias("places")).withColumn("length", length)


def summed(values: np.ndarray) -> Callable[[Column], Column]:
    """A function of an array of places, not empty: the sum of ``values`` there, where places past the end count 0."""
    padded = np.append(values, 0.0)

    @F.arrow_udf("double")
    def total(places: pa.Array) -> pa.Array:
        at = np.minimum(places.flatten().to_numpy(zero_copy_only=False), len(padded) - 1)
        starts = places.offsets.to_numpy()[:-1] - places.offsets[0].as_py()
        return pa.array(np.add.reduceat(padded[at], starts) if len(starts) else np.empty(0))
    return total


def positive_chances(posts: DataFrame, model: DataFrame, vocab: DataFrame, most: int | None = None) -> DataFrame:
    """``posts``, as :func:`in_vocabulary` gives them, with ``q``: how likely each is POSITIVE under ``model``.

    Posts stay where they are: how far each of the ``most`` commonest terms (``COMMON_TERMS`` by default) speaks for
    POSITIVE is an array that every task holds. Only rarer terms are joined and summed by post."""
    most = most or COMMON_TERMS

    def lead(value: str) -> Column:
        return F.sum(F.when(F.col("label") == "POSITIVE", F.col(value)).otherwise(-F.col(value)))
    leads = cut_lineage(model.groupBy("lang", "term").agg(lead("log_prob").alias("lead"), lead("log_prior").alias("prior")).join(
        vocab, ["lang", "term"]).select("lang", "place", "lead", "prior"))
    common = leads.where(F.col("place") < most).select("place", "lead").toPandas()
    values = np.zeros(len(common) and common["place"].max() + 1)
    values[common["place"]] = common["lead"]
    total = summed(values)("places")
    rare = leads.where(F.col("place") >= most)
    if has_rare := not rare.isEmpty():
        places = posts.select(*POST_KEY, F.explode("places").alias("place")).where(F.col("place") >= most)
        sums = places.join(rare, "place").groupBy(*POST_KEY).agg(F.sum("lead").alias("_rare"))
        posts, total = posts.join(sums, POST_KEY, "left"), total + F.coalesce("_rare", F.lit(0.0))
    priors = leads.groupBy("lang").agg(F.max("prior").alias("_prior"))
    margin = F.col("_prior") + total / F.col("length")
    scored = posts.join(F.broadcast(priors), "lang").withColumn("q", 1 / (1 + F.exp(-margin))).drop("_rare", "_prior")
    return cut_lineage(scored) if has_rare else scored


def refit(sums: DataFrame, sizes: DataFrame, posts: DataFrame, chances: DataFrame, vocab: DataFrame) -> DataFrame:
    """The model of the labelled posts, given as summed weights and class sizes, and of ``posts`` together. Each of the
    latter counts for POSITIVE with its chance ``q`` and for NEGATIVE with the rest; ``chances`` holds their sums."""
    share = {"POSITIVE": F.col("q"), "NEGATIVE": 1 - F.col("q")}
    weights = posts.select(*[(part / F.col("length")).alias(x) for x, part in share.items()],
                           F.explode("places").alias("place"))
    added = weights.groupBy("place").agg(*[F.sum(x).alias(x) for x in share]).join(vocab, "place")
    by_label = F.array(*[F.struct(F.lit(x).alias("label"), F.col(x).alias("w")) for x in share])
    added = added.select("lang", "term", F.inline(by_label))
    own = F.when(F.col("label") == "POSITIVE", F.col("expected_positive")).otherwise(
        F.col("unlabelled") - F.col("expected_positive"))
    grown = sizes.join(chances, "lang", "left").select(
        "lang", "label", (F.col("n_c") + F.coalesce(own, F.lit(0.0))).alias("n_c"),
        (F.col("N") + F.coalesce("unlabelled", F.lit(0))).alias("N"))
    return NB.multinomial_of(sums.unionByName(added), grown)


def learn_from_unlabelled(spark: SparkSession, tables_dir: str, out: str | None = None, rounds: int = 5,
                          seed: int = 42) -> DataFrame:
    """Whether unlabelled tweets improve the model: its hits on held-out posts after each round of training.

    Round 0 learns from the balanced training posts. Each later round also learns from all NEUTRAL posts, labelled by the
    round before with its chances. The vocabulary stays that of the training posts. The model of round ``r`` is stored at
    ``{out}/round-{r}``. Languages whose training posts lack a label are left out."""
    out = out or scratch_path(spark, "self-training")
    held_out = held_out_flag(F.col("_id"), seed)
    posts = CL.posts(spark, tables_dir)
    train = cut_lineage(CL.balanced_rows(posts, ties=[F.col("main").asc_nulls_first()]).where(~held_out).select(
        *POST_KEY, "lang", F.col("sentiment").alias("label"), "terms"))
    all_sizes = NB.class_sizes(train)
    langs = cut_lineage(all_sizes.groupBy("lang").agg(F.min("n_c").alias("least")).where(F.col("least") > 0).select("lang"))
    train = train.join(F.broadcast(langs), "lang", "left_semi")
    sizes = cut_lineage(all_sizes.join(F.broadcast(langs), "lang", "left_semi"))
    sums = cut_lineage(FT.unit_weights(train, ["lang", "label"]).groupBy("lang", "label", "term").agg(F.sum("w").alias("w")))

    words = posts.withColumn("terms", terms("main"))
    vocab = cut_lineage(numbered_terms(FT.vocabulary(train)))
    unlabelled = store_table(in_vocabulary(words.where(F.col("sentiment") == "NEUTRAL"), vocab), "unlabelled-posts")
    tests = cut_lineage(words.where(F.col("sentiment").isin(*CL.POLAR) & (F.size("terms") > 0) & held_out).select(
        *POST_KEY, "lang", F.col("sentiment").alias("label"), "terms"))

    def report(number: int, model: DataFrame, chances: DataFrame) -> DataFrame:
        right = F.col("predicted") == F.col("label")
        counts = {f"{x.lower()}_{name}": F.count_if((F.col("label") == x) & ok)
                  for x in CL.POLAR for name, ok in (("posts", F.lit(True)), ("right", right))}
        hits = NB.score_multinomial(tests, model, [*POST_KEY, "lang", "label"]).groupBy("lang").agg(
            *[c.alias(name) for name, c in counts.items()])
        rows = langs.join(chances, "lang", "left").join(hits, "lang", "left").fillna(0)
        return rows.select("lang", F.lit(number).alias("round"), "unlabelled", "expected_positive", *counts)

    reports = []
    model = NB.multinomial_of(sums, sizes)
    for number in range(rounds + 1):
        if number:
            model = refit(sums, sizes, scored, chances, vocab)
        model = CL.store_model(model, f"{out}/round-{number}")
        scored = positive_chances(unlabelled, model, vocab)
        chances = cut_lineage(scored.groupBy("lang").agg(
            F.count("*").alias("unlabelled"), F.sum("q").alias("expected_positive")))
        reports.append(report(number, model, chances))
    return reduce(DataFrame.unionByName, reports)
