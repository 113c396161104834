"""Text, feature and classifier jobs over French and German tweets.

Posts are tweet rows of language ``fr`` or ``de``, repeats included, each its own post; a
post's identity is its Parquet file and row index (``pf, pr``). Two term definitions are used:
*raw terms* (runs of two or more letters, digits or underscores of the lower-cased text) for
the simple feature and model jobs, and terms of the *cleaned* text (handles, stop words,
short tokens and URLs removed, hashes stripped, stemmed) for the tuned relabeller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.calendar import month_name
from stimmung.functions.text import terms
from stimmung.operators import features as FT
from stimmung.operators import naive_bayes as NB
from stimmung.operators import text as TX
from stimmung.operators.counting import count_location_sentiment
from stimmung.operators.model_search import Model, ModelSearch, held_out_flag
from stimmung.operators.ranking import ordinal
from stimmung.operators.snowball import snowball_stems
from stimmung.schemas import LOCATION_COUNT
from stimmung.session import cut_lineage, scratch_path, store_table
from stimmung.sources import sinks
from stimmung.sources.tables import POST_KEY, read_table, tweets

KEY = POST_KEY
LANGS = ("fr", "de")
POLAR = ("POSITIVE", "NEGATIVE")
LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL")


POST = [*KEY, "_id", "file_name", "lang"]


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French and German tweets with their post key."""
    return tweets(spark, tables_dir, keyed=True).where(F.col("lang").isin(*LANGS))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.stop_words(read_table(spark, tables_dir, "stopword_list"))


def cleaned(spark: SparkSession, tables_dir: str, p: DataFrame, keep, stems: DataFrame | None = None) -> DataFrame:
    """Posts cleaned with the project's stop words and with ``stems``, or else with its suffix rules.

    Whole posts are spread by their key before they are split into words; with the rules nothing else is shuffled."""
    words = stop_words(spark, tables_dir)
    split = TX.split_posts(p.repartition(*KEY)).select(*keep, TX.SPLIT)
    if stems is None:
        return TX.clean_by_rules(split, words, read_table(spark, tables_dir, "stem_rules"), keep)
    return TX.clean_posts(split, words, stems, keep)


# ---- text -------------------------------------------------------------------------------
def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet tokens of every French and German post: handles removed; URLs, hashtags and
    emoticons kept whole; case kept."""
    p = posts(spark, tables_dir)
    return TX.tokenize(p).select("_id", "file_name", "lang", "tokens")


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space tokens without stop words, one-character tokens and URLs with a path."""
    p = TX.filter_tokens(posts(spark, tables_dir).repartition(*KEY), stop_words(spark, tables_dir), POST)
    return p.select("_id", "file_name", "lang", "tokens")


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered tokens with hashes stripped, lower-cased and suffix-stemmed, and their joined text."""
    c = cleaned(spark, tables_dir, posts(spark, tables_dir), POST)
    return c.select("_id", "file_name", "lang", "stems", "text")


def clean_posts(spark: SparkSession, tables_dir: str, stems: DataFrame | None = None) -> DataFrame:
    """Every French and German post cleaned once and stored: filtered tokens, stems and the joined text. A table
    ``stems (lang, word, stem)`` takes the place of the suffix rules."""
    c = cleaned(spark, tables_dir, posts(spark, tables_dir), [*POST, "sentiment", "month_num", "source_location"], stems)
    return store_table(c.drop(*KEY), "clean-posts")


def snowball_stem_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Snowball stems of all words that cleaning keeps, with how often each occurs.

    The table is written to ``out`` and returned as read back; ``clean_posts`` takes it in place of the suffix
    rules. Stems are worked out once for each distinct word, not for each post."""
    words = cut_lineage(TX.word_counts(posts(spark, tables_dir), stop_words(spark, tables_dir)))
    stems = snowball_stems(words).select("lang", "word", "stem", "occurrences")
    path = out or scratch_path(spark, "snowball-stems")
    stems.write.mode("errorifexists").parquet(path)
    return spark.read.schema(stems.schema).parquet(path)


# ---- raw-term features and simple models -------------------------------------------------
def _with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", terms("main"))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _with_terms(posts(spark, tables_dir)).where(F.col("sentiment").isin(*POLAR))
    return p.where(F.size("terms") > 0).withColumn("label", F.col("sentiment"))


def class_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrences per language and supplied label."""
    p = _with_terms(posts(spark, tables_dir)).where(F.col("sentiment").isin(*LABELS))
    return FT.class_term_frequencies(p)


def sentiment_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of positive or negative posts per language, and in which class they occur."""
    p = _with_terms(posts(spark, tables_dir)).where(F.col("sentiment").isin(*POLAR))
    return FT.sentiment_vocabulary(p)


def ngram_counts(spark: SparkSession, tables_dir: str, max_n: int = 2) -> DataFrame:
    """Word n-grams up to ``max_n`` per language: occurrences and posts."""
    return FT.ngram_counts(_with_terms(posts(spark, tables_dir)), max_n)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-normalised unigram tf-idf of labelled posts."""
    return FT.tfidf_weights(_labelled(spark, tables_dir))


def _raw_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _with_terms(posts(spark, tables_dir)).where(F.col("sentiment").isin(*POLAR))
    return FT.vocabulary(p)


def presence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse presence features: each post's distinct vocabulary terms."""
    return FT.presence_features(_with_terms(posts(spark, tables_dir)), _raw_vocabulary(spark, tables_dir))


def known_term_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each NEUTRAL post has a term seen in labelled posts of its language."""
    flags = FT.known_term_flags(_neutral(spark, tables_dir), _raw_vocabulary(spark, tables_dir))
    return flags.select("_id", "file_name", "lang", "known")


def _neutral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_terms(posts(spark, tables_dir)).where(F.col("sentiment") == "NEUTRAL")


def multinomial_model(labelled: DataFrame) -> DataFrame:
    """The multinomial model of labelled posts (``label``, ``terms``, the latter not empty)."""
    return NB.fit_multinomial(FT.unit_weights(labelled, ["lang", "label"]), labelled, alpha=1.0)


def store_model(model: DataFrame, out: str) -> DataFrame:
    """Store a multinomial model, by language, and return it as read back."""
    model.write.mode("errorifexists").partitionBy("lang").parquet(out)
    return load_model(model.sparkSession, out)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("label string, term string, log_prob double, log_prior double, lang string").parquet(path)


def fit_multinomial_nb(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Multinomial Naive Bayes log-probabilities and priors per language, stored as a table."""
    model = store_model(multinomial_model(_labelled(spark, tables_dir)), out or scratch_path(spark, "multinomial-model"))
    return model.select("lang", "label", "term", "log_prob", "log_prior")


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial predictions for every NEUTRAL post, and whether it had a known term."""
    model = fit_multinomial_nb(spark, tables_dir)
    return NB.score_multinomial(_neutral(spark, tables_dir), model, POST).select(
        "_id", "file_name", "lang", "predicted", "known")


def bernoulli_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = _labelled(spark, tables_dir)
    present = lab.select("lang", "label", F.explode(F.array_distinct("terms")).alias("term"))
    return NB.fit_bernoulli(present, lab, smoothing=0.5)


def fit_bernoulli_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence/absence Naive Bayes per language with add-half smoothing."""
    return bernoulli_model(spark, tables_dir)


def relabel_bernoulli(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli predictions for NEUTRAL posts that contain a vocabulary term."""
    model = cut_lineage(bernoulli_model(spark, tables_dir))
    scored = NB.predict_bernoulli(_neutral(spark, tables_dir), model, POST)
    return scored.where(F.col("predicted").isNotNull()).select("_id", "file_name", "lang", "predicted")


def bernoulli_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location counts after relabelling NEUTRAL posts with the Bernoulli model."""
    model = cut_lineage(bernoulli_model(spark, tables_dir))
    where = ["lang", "month_num", "source_location"]
    new = NB.predict_bernoulli(_neutral(spark, tables_dir), model, [*KEY, *where])
    new = new.select(*where, F.coalesce("predicted", F.lit("NEUTRAL")).alias("sentiment"))
    polar = posts(spark, tables_dir).where(F.col("sentiment").isin(*POLAR)).select(*where, "sentiment")
    return count_location_sentiment(polar.unionByName(new), ("lang", "month_num")).select(
        "lang", F.col("month_num").cast("int"), "source_location", "sentiment", "count")


# ---- training set and split ----------------------------------------------------------------
def balanced_rows(p: DataFrame, has_terms: str | None = None, ties: Sequence[Column] = ()) -> DataFrame:
    """All NEGATIVE posts and the earliest POSITIVE ones, as many as there are negatives per
    language, in the order (month, day, file part, file name, id); then posts without raw
    terms are dropped. Positives are ranked inside each file, offsets come from file counts.

    ``has_terms`` names a boolean column that already says whether a post has raw terms;
    without it the terms are computed from ``main``. ``ties`` orders positives equal in all of the above.
    """
    polar = p.where(F.col("sentiment").isin(*POLAR))
    if has_terms is None:
        polar = _with_terms(polar).withColumn("_has_terms", F.size("terms") > 0)
        has_terms = "_has_terms"
    n_neg = polar.groupBy("lang").agg(F.count_if(F.col("sentiment") == "NEGATIVE").alias("_n_neg"))
    pos = ordinal(polar.where(F.col("sentiment") == "POSITIVE"), ["lang"],
                  ["month_num", "day", "file_part", "file_name"], ["_id", *ties, *KEY], out="_ord")
    kept_pos = pos.join(F.broadcast(n_neg), "lang").where(F.col("_ord") <= F.col("_n_neg")).drop("_ord", "_n_neg")
    kept = polar.where(F.col("sentiment") == "NEGATIVE").unionByName(kept_pos)
    return kept.where(F.col(has_terms)).drop("_has_terms")


def balanced_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undersampled training posts: every negative plus the earliest positives."""
    return balanced_rows(posts(spark, tables_dir)).select("_id", "file_name", "lang", "sentiment")


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Labelled posts split 90/10 by a seeded md5 of the id, independent of partitioning."""
    lab = _labelled(spark, tables_dir)
    return lab.select("_id", "file_name", "lang", "sentiment", held_out_flag(F.col("_id"), seed).alias("is_test"))


# ---- tuned relabeller ----------------------------------------------------------------------
class Relabeller:
    """The tuned relabelling job: clean once, balance, split, search, refit, relabel. With ``stored``, a folder that
    ``train_sentiment_model`` wrote, the model is loaded from there and nothing is trained."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = 42, stored: str | None = None):
        self.spark, self.seed, self.stored = spark, seed, stored
        p = posts(spark, tables_dir).where(F.col("sentiment").isin(*LABELS)).withColumn(
            "has_terms", F.size(terms("main")) > 0)
        # the post text is not needed after cleaning; keep it out of the materialised table
        clean = cleaned(spark, tables_dir, p, [c for c in p.columns if c != "main"])
        self.cleaned = store_table(clean.withColumn("clean_terms", terms("text")).drop("text", "tokens", "stems"), "clean-posts")

    @cached_property
    def balanced(self) -> DataFrame:
        rows = balanced_rows(self.cleaned, "has_terms").withColumn("is_test", held_out_flag(F.col("_id"), self.seed))
        return cut_lineage(rows.withColumn("label", F.col("sentiment")).select(
            *KEY, "_id", "file_name", "lang", "label", "is_test", F.col("clean_terms").alias("terms")))

    @cached_property
    def search(self) -> ModelSearch:
        return ModelSearch(self.balanced.where(~F.col("is_test")).drop("is_test"), seed=self.seed)

    @cached_property
    def model(self) -> Model:
        return Model.load(self.spark, self.stored) if self.stored else self.search.model

    @cached_property
    def neutral_predictions(self) -> DataFrame:
        """``key, known, sentiment`` of the NEUTRAL posts. Words of posts may travel, so only the key goes with them."""
        neutral = self.cleaned.where(F.col("sentiment") == "NEUTRAL").select(*KEY, "lang", F.col("clean_terms").alias("terms"))
        relabel = F.when(F.col("known"), F.col("predicted")).otherwise(F.lit("NEUTRAL"))
        return store_table(self.model.predict(neutral).select(*KEY, "known", relabel.alias("sentiment")), "neutral-predictions")

    def relabelled_posts(self) -> DataFrame:
        """Every post with its label after relabelling (labelled posts unchanged)."""
        new = self.neutral_predictions.select(*KEY, F.col("sentiment").alias("_new"))
        return (self.cleaned.join(new, KEY, "left")
                .withColumn("relabelled", F.coalesce("_new", "sentiment")).drop("_new"))

    def confusion(self) -> DataFrame:
        held = self.balanced.where(F.col("is_test")).select(*KEY, "lang", "label", "terms")
        pred = self.model.predict(held)
        counts = pred.groupBy("lang", F.col("label").alias("actual"), "predicted").agg(F.count("*").alias("count"))
        cells = self.model.settings.select("lang", F.explode(F.array(*[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in NB.LABELS[::-1]
            for p in NB.LABELS[::-1]])).alias("c")).select("lang", "c.actual", "c.predicted")
        return cells.join(counts, ["lang", "actual", "predicted"], "left").select(
            "lang", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))

    def persist_model(self, out: str | None = None) -> str:
        path = out or scratch_path(self.spark, "relabel-model")
        self.model.store(path)
        return path


def train_sentiment_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The chosen grid candidate per language with its cross-validated accuracy; the refitted
    model is persisted as tables and the accuracy reported to three decimals."""
    r = Relabeller(spark, tables_dir)
    path = r.persist_model(out)
    best = spark.read.parquet(f"{path}/settings")
    report = best.select(F.format_string("%s Accuracy: %.3f", "lang", "cv_accuracy").alias("line"))
    sinks.write_text(report.coalesce(1), f"{path}/report", "line")
    return best.select("lang", F.col("max_n").cast("int"), "use_idf", "alpha", "cv_accuracy", "train_rows")


def grid_search_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of all 32 candidates per language, ranked."""
    g = Relabeller(spark, tables_dir).search.grid_scores
    return g.select("lang", "max_n", "use_idf", "alpha", "cv_accuracy", "fold_min", "fold_max", "rank")


def evaluate_held_out(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Confusion matrix of the refitted model on the held-out 10%, all four cells per language."""
    return Relabeller(spark, tables_dir, stored=stored).confusion()


def relabel_neutral_posts(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """NEUTRAL posts with the model's label when they have a known unigram, else NEUTRAL."""
    r = Relabeller(spark, tables_dir, stored=stored)
    neutral = r.cleaned.where(F.col("sentiment") == "NEUTRAL").select(*KEY, "_id", "file_name", "lang")
    return neutral.join(r.neutral_predictions, KEY).select("_id", "file_name", "lang", "known", "sentiment")


def relabel_report(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Label counts before and after relabelling per language and month."""
    r = Relabeller(spark, tables_dir, stored=stored).relabelled_posts()
    agg = r.groupBy("lang", "month_num").agg(
        *[F.count_if(F.col("sentiment") == x).alias(f"{x.lower()}_before") for x in LABELS],
        *[F.count_if(F.col("relabelled") == x).alias(f"{x.lower()}_after") for x in LABELS])
    return agg.select("lang", F.col("month_num").cast("int"), "positive_before", "negative_before",
                      "neutral_before", "positive_after", "negative_after", "neutral_after")


def model_sentiment_counts(spark: SparkSession, tables_dir: str, out: str | None = None,
                           stored: str | None = None) -> DataFrame:
    """Location counts after relabelling NEUTRAL posts with the tuned model, trained here or ``stored`` earlier.

    Also persists the model, writes the held-out confusion matrix and accuracy report, and
    writes one headered, sorted count file per language and month; the counts are returned as
    read back from those files."""
    r = Relabeller(spark, tables_dir, stored=stored)
    run = r.persist_model(out)
    conf = r.confusion()
    conf.write.mode("errorifexists").parquet(f"{run}/confusion")
    conf = spark.read.parquet(f"{run}/confusion")
    acc = conf.groupBy("lang").agg(
        F.try_divide(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).cast("double"),
                     F.sum("count").cast("double")).alias("accuracy"))
    sinks.write_text(acc.select(F.format_string("%s held-out accuracy: %.3f", "lang", "accuracy").alias("l")),
                     f"{run}/held_out_report", "l")
    relabelled = r.relabelled_posts().withColumn("sentiment", F.col("relabelled"))
    counts = count_location_sentiment(relabelled, ("lang", "month_num"))
    sinks.write_count_files(counts, f"{run}/counts", ("lang", "month_num"), ("source_location", "sentiment"))
    back = sinks.read_headered_csv(spark, f"{run}/counts", LOCATION_COUNT)
    return back.select("lang", F.col("month_num").cast("int"), month_name("month_num").alias("month"),
                       "source_location", "sentiment", "count")
