"""Sparse text features as long tables ``(post key, term, value)``.

A post is one row, so its terms are counted and its plain weights normalised inside that row; no post is
shuffled for it. Only sums over many posts, and weights that need figures of the whole corpus, shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stimmung.functions.text import bound, counted, ngrams
from stimmung.operators.term_joins import join_terms
from stimmung.sources.tables import POST_KEY

KEY = POST_KEY
POLAR = ("POSITIVE", "NEGATIVE")


def term_frequencies(posts: DataFrame, keep: Sequence[str], terms_col: str = "terms",
                     key: Sequence[str] = KEY) -> DataFrame:
    """``key, keep..., term, tf``: occurrences of each distinct term in each post."""
    return posts.select(*key, *keep, F.inline(counted(terms_col)))


def unit_weights(posts: DataFrame, keep: Sequence[str], terms_col: str = "terms",
                 key: Sequence[str] = KEY) -> DataFrame:
    """``key, keep..., term, w``: term occurrences of each post, scaled to squares that sum to 1."""
    def scaled(terms: Column) -> Column:
        squares = F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["tf"] * t["tf"])
        return bound(F.sqrt(squares), lambda norm: F.transform(
            terms, lambda t: F.struct(t["term"].alias("term"), (t["tf"] / norm).alias("w"))))
    return posts.select(*key, *keep, F.inline(bound(counted(terms_col), scaled)))


def tagged_grams(terms_col: str, max_n: int) -> Column:
    """All n-grams of a post with ``1 <= n <= max_n``, as an array of ``(n, gram)``."""
    def tagged(n: int) -> Column:
        return F.transform(ngrams(terms_col, n), lambda g: F.struct(F.lit(n).alias("n"), g.alias("gram")))
    return F.flatten(F.array(*[tagged(n) for n in range(1, max_n + 1)]))


def gram_frequencies(posts: DataFrame, keep: Sequence[str], max_n: int, terms_col: str = "terms",
                     key: Sequence[str] = KEY, outer: bool = False) -> DataFrame:
    """``key, keep..., n, gram, tf`` for all word n-grams with ``1 <= n <= max_n``. With ``outer``, a post
    without any gives one row of nulls."""
    grams = counted(tagged_grams(terms_col, max_n), item="g")
    rows = posts.select(*key, *keep, (F.inline_outer if outer else F.inline)(grams))
    return rows.select(*key, *keep, "g.n", "g.gram", "tf")


def l2_normalise(rows: DataFrame, value: str, out: str = "w", key: Sequence[str] = KEY) -> DataFrame:
    """Divide ``value`` by the square root of the post's sum of squared values."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(*key)))
    return rows.withColumn(out, F.col(value) / norm)


def vocabulary(posts: DataFrame) -> DataFrame:
    """``lang, term, posts``: the terms of each language and how many posts hold them."""
    ex = posts.select("lang", F.explode(F.array_distinct("terms")).alias("term"))
    return ex.groupBy("lang", "term").agg(F.count("*").alias("posts"))


def sentiment_vocabulary(polar: DataFrame) -> DataFrame:
    """Per language and term: whether it occurs in a POSITIVE and in a NEGATIVE post."""
    ex = polar.select("lang", "sentiment", F.explode(F.array_distinct("terms")).alias("term"))
    return ex.groupBy("lang", "term").agg(
        F.max(F.col("sentiment") == "POSITIVE").alias("in_positive"),
        F.max(F.col("sentiment") == "NEGATIVE").alias("in_negative"))


def class_term_frequencies(posts: DataFrame) -> DataFrame:
    """Term occurrences per language and label; repeats inside a post and repeated posts all count."""
    ex = posts.select("lang", "sentiment", F.explode("terms").alias("term"))
    return ex.groupBy("lang", "sentiment", "term").agg(F.count("*").alias("count"))


def ngram_counts(posts: DataFrame, max_n: int = 2) -> DataFrame:
    """Per language, n and n-gram: total occurrences and posts containing it. One shuffle, of partial sums."""
    g = gram_frequencies(posts, ["lang"], max_n, key=())
    return g.groupBy("lang", "n", F.col("gram").alias("ngram")).agg(
        F.sum("tf").alias("occurrences"), F.count("*").alias("posts"))


def tfidf_weights(posts: DataFrame) -> DataFrame:
    """Unigram tf-idf of labelled posts, L2-normalised per post.

    ``idf = ln((1 + N) / (1 + df)) + 1`` with N the posts of the language and df the posts
    containing the term.
    """
    tf = term_frequencies(posts, ["lang", "_id", "file_name"])
    n_posts = posts.groupBy("lang").agg(F.count("*").alias("_N"))
    dfreq = tf.groupBy("lang", "term").agg(F.count("*").alias("_df"))
    idf = dfreq.join(n_posts, "lang").select(
        "lang", "term", (F.ln((F.col("_N") + 1) / (F.col("_df") + 1)) + 1).alias("idf"))
    raw = join_terms(tf, idf, ["lang", "term"], F.negative("idf")).withColumn("raw", F.col("tf") * F.col("idf"))
    return l2_normalise(raw, "raw", "weight").select("_id", "file_name", "lang", "term", "weight")


def presence_features(posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per post and distinct term of ``vocab`` (from :func:`vocabulary`) present in it; repeated posts repeat."""
    ex = posts.select("_id", "file_name", "lang", F.explode(F.array_distinct("terms")).alias("term"))
    return join_terms(ex, vocab, ["lang", "term"], F.col("posts")).select("_id", "file_name", "lang", "term")


def known_term_flags(posts: DataFrame, vocab: DataFrame, keep: Sequence[str] = ("_id", "file_name"),
                     key: Sequence[str] = KEY) -> DataFrame:
    """``key, keep..., lang, known``: whether a post has at least one term of ``vocab`` (from :func:`vocabulary`)."""
    group = [*key, *keep, "lang"]
    ex = posts.select(*group, F.explode_outer(F.array_distinct("terms")).alias("term"))
    hits = join_terms(ex, vocab, ["lang", "term"], F.col("posts"), "left")
    return hits.groupBy(*group).agg((F.count("posts") > 0).alias("known"))
