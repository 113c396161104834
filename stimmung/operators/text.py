"""Post cleaning for the classifier.

1. ``tokenize`` -- tweet tokens: handles removed, URLs, hashtags and emoticons kept whole.
2. ``filter_tokens`` -- handles removed, white-space tokens; listed stop words (case-sensitive), one-character
   tokens and URLs with a path dropped. Filtering happens before lower-casing, so ``Le`` and ``#le``
   survive while ``le`` goes.
3. ``clean_posts`` -- then ``#`` removed, lower-cased and stemmed; words left empty are dropped.

Stop words and suffix rules travel to the posts as one value each, so a post is cleaned inside its row and no word
is shuffled. Stems may also come from a table ``(lang, word, stem)`` of any size; then the words are joined with it,
and a post's words meet again in one aggregation by post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.functions.text import bound, is_url_with_path, remove_handles, tweet_tokens, whitespace_tokens

CLEANED_LANGS = ("fr", "de")
SPLIT = "_candidates"
# Stop words are kept in this many lists by hash, so that looking one up reads a short list however many there are.
STOP_LISTS = 1024


def tokenize(df: DataFrame, text: str = "main", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tweet_tokens(text))


def stop_words(stopword_list: DataFrame, langs: Sequence[str] = CLEANED_LANGS) -> DataFrame:
    """The distinct stop words of the given languages together, as a one-column table ``token``."""
    return stopword_list.where(F.col("lang").isin(*langs)).select(F.col("word").alias("token")).distinct()


def plain_word(token: str | Column) -> Column:
    """A token without ``#``, in lower case: the form that stem tables list."""
    return F.lower(F.replace(F.col(token) if isinstance(token, str) else token, F.lit("#"), F.lit("")))


def split_posts(posts: DataFrame, text: str = "main") -> DataFrame:
    """``posts`` with their text replaced by the tokens that only stop words can still remove. The functions below take
    such posts as well, so a job that reads the words more than once splits the texts only once."""
    tokens = F.filter(whitespace_tokens(remove_handles(text)), lambda t: (F.length(t) > 1) & ~is_url_with_path(t))
    return posts.withColumn(SPLIT, tokens).drop(text)


def _stop_list(token: str | Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(STOP_LISTS)).cast("int")


def _stop_lists(words: DataFrame) -> Column:
    """The table ``words (token)`` as one value, an array of ``STOP_LISTS`` lists."""
    lists = words.groupBy(_stop_list("token").alias("at")).agg(F.collect_list("token").alias("tokens"))
    places = words.sparkSession.range(STOP_LISTS).select(F.col("id").cast("int").alias("at"))
    return places.join(lists, "at", "left").agg(F.array_sort(F.collect_list(F.struct("at", "tokens")))["tokens"]).scalar()


def _kept_tokens(posts: DataFrame, words: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    """``keep, tokens``: each post's tokens that are no stop words; posts without any have an empty array."""
    split = posts if SPLIT in posts.columns else split_posts(posts, text)
    listed = split.select(*keep, SPLIT, _stop_lists(words).alias("_stop"))
    return listed.select(*keep, F.filter(SPLIT, lambda t: ~F.coalesce(
        F.array_contains(F.get("_stop", _stop_list(t)), t), F.lit(False))).alias("tokens"))


def filter_tokens(posts: DataFrame, words: DataFrame, keep: Sequence[str], text: str = "main") -> DataFrame:
    """``keep, tokens``: each post's tokens without the stop words in ``words``; order and repeats kept."""
    return _kept_tokens(posts, words, keep, text)


def word_counts(posts: DataFrame, words: DataFrame, text: str = "main") -> DataFrame:
    """``lang, word, occurrences`` of the lower-cased words that cleaning keeps, over all posts."""
    rows = _kept_tokens(posts, words, ["lang"], text).select("lang", F.explode("tokens").alias("token"))
    rows = rows.select("lang", plain_word("token").alias("word"))
    return rows.where(F.col("word") != "").groupBy("lang", "word").agg(F.count("*").alias("occurrences"))


def _rule_list(rules: DataFrame) -> DataFrame:
    """The suffix rules as one row with one value, ``_rules``: those with the longest suffix first."""
    rule = F.struct(F.negative(F.length("suffix")).alias("cut"), "lang", "suffix", "min_stem",
                    F.coalesce("replacement", F.lit("")).alias("new"))
    return rules.where(F.col("suffix").isNotNull()).agg(F.array_sort(F.collect_list(rule)).alias("_rules"))


def _rule_stem(word: Column, rules: Column) -> Column:
    """``word`` with the first of ``rules`` applied whose suffix ends it and leaves ``min_stem`` characters before it;
    null if none does."""
    n = F.length(word)
    fits = F.get(F.filter(rules, lambda r: word.endswith(r["suffix"]) & (n + r["cut"] >= r["min_stem"])), F.lit(0))
    return bound(fits, lambda r: F.concat(F.substr(word, F.lit(1), n + r["cut"]), r["new"]))


def _rules_of(lang: str, rules: str) -> Column:
    return F.filter(rules, lambda r: r["lang"] == F.col(lang))


def rule_stems(words: DataFrame, rules: DataFrame) -> DataFrame:
    """``lang, word, stem`` for each of the distinct ``words (lang, word)`` that a suffix rule changes.

    Of the language's rules whose suffix ends the word and leaves ``min_stem`` characters before it, the one
    with the longest suffix applies.
    """
    listed = words.crossJoin(F.broadcast(_rule_list(rules)))
    return listed.select("lang", "word", _rule_stem(F.col("word"), _rules_of("lang", "_rules")).alias("stem")).where(
        F.col("stem").isNotNull())


def _with_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("text", F.array_join("stems", " "))


def clean_by_rules(posts: DataFrame, words: DataFrame, rules: DataFrame, keep: Sequence[str], text: str = "main") -> DataFrame:
    """The same as :func:`clean_posts`, with stems from suffix ``rules``. Each post is cleaned inside its row."""
    kept = _kept_tokens(posts, words, keep, text).select(
        *keep, "tokens", _rule_list(rules).scalar().alias("_rules"))
    stems = bound(_rules_of("lang", "_rules"), lambda own: F.transform("tokens", lambda t: bound(
        plain_word(t), lambda word: F.coalesce(_rule_stem(word, own), word))))
    return _with_text(kept.select(*keep, "tokens", F.filter(stems, lambda s: s != "").alias("stems")))


def clean_posts(posts: DataFrame, words: DataFrame, stems: DataFrame, keep: Sequence[str],
                text: str = "main") -> DataFrame:
    """``keep`` with ``tokens`` (filtered), ``stems`` and their space-joined ``text``.

    ``stems (lang, word, stem)`` lists each word once; words it lacks stay as they are. ``keep`` must tell the
    posts apart and include ``lang``. Posts left without tokens survive with an empty text.
    """
    rows = _kept_tokens(posts, words, keep, text).select(*keep, F.posexplode_outer("tokens").alias("at", "token"))
    stemmed = rows.withColumn("word", plain_word("token")).join(stems, ["lang", "word"], "left")
    in_order = F.array_sort(F.collect_list(F.when(F.col("token").isNotNull(), F.struct(
        "at", "token", F.coalesce("stem", "word").alias("stem")))))
    kept = stemmed.groupBy(*keep).agg(in_order.alias("_kept"))
    return _with_text(kept.select(*keep, F.col("_kept.token").alias("tokens"),
                                  F.filter("_kept.stem", lambda s: s != "").alias("stems")))
