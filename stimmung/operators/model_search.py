"""Cross-validated grid search for the multinomial Naive Bayes relabeller, as DataFrame jobs.

Grid: ``max_n`` 1..4 (all 1..max_n-grams), ``use_idf`` off/on, smoothing ``alpha`` in
1, 0.1, 0.01, 0.001 -- 32 candidates per language, scored by mean accuracy over 5 folds
stratified by label, then refitted on all training rows (fold ``-1`` below).

Nothing is fitted 160 times. What differs between folds and settings stands side by side in one row and is never a
reason to repeat rows: an n-gram of a training post has one document frequency for each fold left out, a post has one
length for each fold and ``max_n``, and ``alpha`` only enters when scoring, where all four values are summed in the same
aggregate. An idf is the same for all posts that hold the n-gram, so it is multiplied in after summing.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stimmung.operators.features import KEY, gram_frequencies
from stimmung.operators.naive_bayes import LABELS, NO_PRIOR, decide
from stimmung.operators.ranking import ordinal
from stimmung.operators.term_joins import join_terms
from stimmung.session import cut_lineage, store_table

ALPHAS = (1.0, 0.1, 0.01, 0.001)
MAX_NS = (1, 2, 3, 4)
USE_IDF = (False, True)
FOLDS = 5
REFIT = -1
SETTING = ["lang", "fold_out", "max_n", "use_idf"]
# Hash chunks per language and label when dealing folds; each chunk is ranked by one task.
FOLD_CHUNKS = 1 << 16


def held_out_flag(id_col: Column, seed: int = 42, share: int = 10) -> Column:
    """True for about one row in ``share``: the first 8 hex digits of md5("{seed}:{_id}")
    modulo ``share`` are 0. Rows sharing an id fall on the same side, on any partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(share)) == 0


def assign_folds(train: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Stratified folds: within each language and label, rows are ordered by a seeded hash and
    dealt round-robin, so fold sizes per class differ by at most one."""
    h = F.xxhash64(F.lit(seed), F.col("_id"), F.col("file_name"), *[F.col(k) for k in KEY])
    df = train.withColumns({"_h": h, "_bucket": F.pmod(h, F.lit(FOLD_CHUNKS))})
    df = ordinal(df, ["lang", "label"], ["_bucket"], ["_h", *KEY], out="_ord")
    return df.withColumn("fold", F.pmod(F.col("_ord") - 1, F.lit(folds)).cast("int")).drop("_h", "_bucket", "_ord")


def candidate_index(max_n: Column, use_idf: Column, alpha_idx: Column) -> Column:
    """Position of a candidate in grid order: max_n, then use_idf (off first), then alpha."""
    return (max_n - 1) * 8 + use_idf.cast("int") * 4 + alpha_idx


def _idf(posts: Column, df: Column) -> Column:
    return F.ln((posts + 1).cast("double") / (df + 1).cast("double")) + 1


class ModelSearch:
    """Grid search over labelled training posts ``train`` with columns
    ``pf, pr, _id, file_name, lang, label, terms`` (terms of the cleaned text)."""

    def __init__(self, train: DataFrame, folds: int = FOLDS, seed: int = 42):
        self.folds = folds
        # Models that leave out each fold in turn, and last the one that leaves out none.
        self.outs = [*range(folds), REFIT]
        # Few posts make many n-grams, so the posts are spread over all tasks however small their table is.
        self.tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.train = cut_lineage(assign_folds(train, folds, seed).repartition(self.tasks, *KEY))

    # ---- training side -------------------------------------------------------------------
    @cached_property
    def post_counts(self) -> DataFrame:
        """Training posts per ``lang, fold_out, label`` (fold ``-1``: all of them)."""
        per = self.train.groupBy("lang", "label").agg(*[F.count_if(F.col("fold") != k).alias(f"_{k}") for k in self.outs])
        parts = [F.struct(F.lit(k).alias("fold_out"), F.col(f"_{k}").alias("n_c")) for k in self.outs]
        return cut_lineage(per.select("lang", "label", F.inline(F.array(*parts))))

    def _posts_per_model(self) -> DataFrame:
        """``lang`` and the training posts of each model in the order of ``outs``, as an array ``posts``."""
        return self.post_counts.groupBy("lang").agg(F.array(*[
            F.sum(F.when(F.col("fold_out") == k, F.col("n_c"))) for k in self.outs]).alias("posts"))

    @cached_property
    def measured(self) -> DataFrame:
        """``train`` with ``lengths``: for each ``max_n`` the lengths of a post's vector of ``tf * idf`` in the models it
        trains, in the order of ``outs``, and after them the length of its vector of ``tf``."""
        grams = gram_frequencies(self.train, ["lang", "fold"], max(MAX_NS))
        df = F.array(*[F.count_if(F.col("fold") != k) for k in self.outs])
        # most n-grams occur in one post only; those need no table
        shared = grams.groupBy("lang", "n", "gram").agg(df.alias("df"), F.count("*").alias("_posts")).where("_posts > 1")
        rows = join_terms(grams, shared, ["lang", "n", "gram"], F.col("_posts"), "left").join(
            F.broadcast(self._posts_per_model()), "lang")
        values = [F.when(F.col("fold") != k, F.col("tf") * _idf(F.get("posts", F.lit(i)), F.coalesce(F.get("df", F.lit(i)), F.lit(1))))
                  for i, k in enumerate(self.outs)] + [F.col("tf").cast("double")]
        squares = [f"_{i}" for i in range(len(values))]
        sums = rows.select(*KEY, "n", *[(v * v).alias(c) for v, c in zip(values, squares)]).groupBy(*KEY).agg(F.array(*[
            F.array(*[F.sqrt(F.sum(F.when(F.col("n") <= m, F.col(c)))) for c in squares]) for m in MAX_NS]).alias("lengths"))
        return self.train.join(sums, KEY).repartition(self.tasks, *KEY)

    @cached_property
    def term_sums(self) -> DataFrame:
        """``lang, max_n, n, gram, posts, models``: summed weights of an n-gram that ``posts`` training posts hold.

        ``models`` follows ``outs``. Each has the n-gram's ``idf``, null if no post of the model holds it, and the sums per
        label with idf (``idf_POSITIVE``, ``idf_NEGATIVE``) and without (``tf_POSITIVE``, ``tf_NEGATIVE``)."""
        rows = gram_frequencies(self.measured, ["lang", "label", "fold", "lengths"], max(MAX_NS), key=())
        rows = rows.withColumn("max_n", F.explode(F.sequence("n", F.lit(max(MAX_NS))))).withColumn(
            "_lengths", F.get("lengths", F.col("max_n") - 1))
        plain = F.col("tf") / F.get("_lengths", F.lit(len(self.outs)))
        sums = [F.count("*").alias("posts")]
        for i, k in enumerate(self.outs):
            sums.append(F.count_if(F.col("fold") != k).alias(f"df_{i}"))
            for x in LABELS:
                trains = (F.col("fold") != k) & (F.col("label") == x)
                sums += [F.sum(F.when(trains, w)).alias(f"{name}_{x}_{i}")
                         for name, w in (("idf", F.col("tf") / F.get("_lengths", F.lit(i))), ("tf", plain))]
        summed = rows.groupBy("lang", "max_n", "n", "gram").agg(*sums).join(
            F.broadcast(self._posts_per_model().withColumnRenamed("posts", "_all")), "lang")

        def model(i: int) -> Column:
            idf = F.when(F.col(f"df_{i}") > 0, _idf(F.get("_all", F.lit(i)), F.col(f"df_{i}")))
            factor = {"idf": idf, "tf": F.lit(1.0)}
            return F.struct(idf.alias("idf"), *[F.coalesce(factor[name] * F.col(f"{name}_{x}_{i}"), F.lit(0.0)).alias(f"{name}_{x}")
                                                for name in factor for x in LABELS])
        return store_table(summed.select("lang", "max_n", "n", "gram", "posts", F.array(*[
            model(i) for i in range(len(self.outs))]).alias("models")), "term-sums")

    @cached_property
    def class_stats(self) -> DataFrame:
        """Per setting: class weight totals, vocabulary size and log-priors of both labels."""
        def of(i: int, field: str) -> Column:
            return F.get("models", F.lit(i))[field]
        parts = range(len(self.outs))
        sums = self.term_sums.groupBy("lang", "max_n").agg(
            *[F.count(of(i, "idf")).alias(f"V_{i}") for i in parts],
            *[F.sum(of(i, f"{name}_{x}")).alias(f"{name}_{x}_{i}") for i in parts for name in ("idf", "tf") for x in LABELS])
        m = sums.select("lang", "max_n", F.inline(F.array(*[
            F.struct(F.lit(k).alias("fold_out"), F.lit(name == "idf").alias("use_idf"), F.col(f"V_{i}").alias("V"),
                     *[F.col(f"{name}_{x}_{i}").alias(f"Sc_{x}") for x in LABELS])
            for i, k in enumerate(self.outs) for name in ("idf", "tf")])))
        pc = self.post_counts.groupBy("lang", "fold_out").agg(
            *[F.sum(F.when(F.col("label") == x, F.col("n_c"))).alias(f"n_{x}") for x in LABELS])
        pc = pc.withColumn("_N", sum(F.coalesce(f"n_{x}", F.lit(0)) for x in LABELS))
        for x in LABELS:
            pc = pc.withColumn(f"prior_{x}", F.coalesce(
                F.when(F.col(f"n_{x}") > 0, F.ln(F.col(f"n_{x}") / F.col("_N"))), F.lit(NO_PRIOR)))
        grid = pc.select("lang", "fold_out", *[f"prior_{x}" for x in LABELS],
                         F.inline(F.array(*[F.struct(F.lit(m).alias("max_n"), F.lit(i).alias("use_idf"))
                                            for m in MAX_NS for i in USE_IDF])))
        out = grid.join(m, SETTING, "left").fillna(0, subset=["V"]).fillna(0.0, subset=[f"Sc_{x}" for x in LABELS])
        return cut_lineage(out)

    # ---- scoring ---------------------------------------------------------------------------
    @cached_property
    def margins(self) -> DataFrame:
        """Score margins (POSITIVE minus NEGATIVE) of each training post in the models that leave out its fold: one row per
        post and setting, with ``margin_0..3`` in the order of ``ALPHAS``."""
        post = [*KEY, "lang", "label", "fold", "max_n"]
        rows = gram_frequencies(self.train, ["lang", "label", "fold"], max(MAX_NS), outer=True).withColumn(
            "max_n", F.explode(F.sequence(F.coalesce("n", F.lit(1)), F.lit(max(MAX_NS)))))
        # an n-gram that one post holds is unknown to the models without that post
        shared = self.term_sums.where("posts > 1")
        rows = join_terms(rows, shared, ["lang", "max_n", "n", "gram"], F.col("posts"), "left").withColumn(
            "model", F.get("models", F.col("fold")))
        raw = {"idf": F.col("tf") * F.col("model.idf"), "tf": F.when(F.col("model.idf").isNotNull(), F.col("tf").cast("double"))}
        sums = []
        for name, value in raw.items():
            sums += [F.sqrt(F.sum(value * value)).alias(f"{name}_length"), F.sum(value).alias(f"{name}_sum")]
            sums += [F.sum(value * (F.ln(F.col(f"model.{name}_POSITIVE") + a) - F.ln(F.col(f"model.{name}_NEGATIVE") + a)))
                     .alias(f"{name}_{i}") for i, a in enumerate(ALPHAS)]
        scored = rows.groupBy(*post).agg(*sums).select(*post[:-2], F.col("fold").alias("fold_out"), "max_n", F.inline(F.array(*[
            F.struct(F.lit(name == "idf").alias("use_idf"), *[
                F.coalesce(F.col(f"{name}_{part}") / F.col(f"{name}_length"), F.lit(0.0)).alias(f"_{part}")
                for part in ("sum", *range(len(ALPHAS)))]) for name in raw])))
        scored = scored.join(F.broadcast(self.class_stats), SETTING)
        totals = [F.ln(F.col("Sc_POSITIVE") + a * F.col("V")) - F.ln(F.col("Sc_NEGATIVE") + a * F.col("V")) for a in ALPHAS]
        return scored.select(*KEY, *SETTING, "label", *[
            (F.col("prior_POSITIVE") - F.col("prior_NEGATIVE") + F.col(f"_{i}") - F.col("_sum") * total).alias(f"margin_{i}")
            for i, total in enumerate(totals)])

    @cached_property
    def fold_scores(self) -> DataFrame:
        """Accuracy per language, held-out fold and candidate."""
        right = [F.avg((decide(F.col(f"margin_{i}"), F.lit(0.0)) == F.col("label")).cast("double")).alias(f"_{i}")
                 for i in range(len(ALPHAS))]
        return self.margins.groupBy(*SETTING).agg(*right).select(*SETTING, F.inline(F.array(*[
            F.struct(F.lit(i).alias("alpha_idx"), F.lit(a).alias("alpha"), F.col(f"_{i}").alias("accuracy"))
            for i, a in enumerate(ALPHAS)])))

    @cached_property
    def grid_scores(self) -> DataFrame:
        """``lang, max_n, use_idf, alpha, cv_accuracy, fold_min, fold_max, rank`` (32 per language)."""
        cv = self.fold_scores.groupBy("lang", "max_n", "use_idf", "alpha_idx", "alpha").agg(
            F.avg("accuracy").alias("cv_accuracy"), F.min("accuracy").alias("fold_min"),
            F.max("accuracy").alias("fold_max"))
        order = Window.partitionBy("lang").orderBy(
            F.desc(F.round("cv_accuracy", 12)), candidate_index(F.col("max_n"), F.col("use_idf"), F.col("alpha_idx")))
        ranked = cv.withColumn("rank", F.row_number().over(order).cast("int"))
        return cut_lineage(ranked.select("lang", F.col("max_n").cast("int"), "use_idf", "alpha", "alpha_idx",
                                         "cv_accuracy", "fold_min", "fold_max", "rank"))

    @cached_property
    def best(self) -> DataFrame:
        """The chosen candidate per language, with the number of training rows."""
        rows = self.train.groupBy("lang").agg(F.count("*").alias("train_rows"))
        b = self.grid_scores.where(F.col("rank") == 1).join(rows, "lang")
        return b.select("lang", "max_n", "use_idf", "alpha", "alpha_idx", "cv_accuracy", "train_rows")

    @cached_property
    def model(self) -> Model:
        """The chosen candidate of each language, refitted on all training rows."""
        stats = cut_lineage(self.class_stats.where(F.col("fold_out") == REFIT).drop("fold_out").join(
            self.best, ["lang", "max_n", "use_idf"]))
        chosen = F.broadcast(stats.select("lang", "max_n", "use_idf", "alpha", "V", *[f"Sc_{x}" for x in LABELS]))
        grams = self.term_sums.join(chosen, ["lang", "max_n"]).withColumn("model", F.get("models", F.lit(len(self.outs) - 1)))
        grams = grams.withColumns({"idf": F.col("model.idf")} | {
            f"S_{x}": F.when(F.col("use_idf"), F.col(f"model.idf_{x}")).otherwise(F.col(f"model.tf_{x}")) for x in LABELS})
        log_prob = {x: F.ln((F.col(f"S_{x}") + F.col("alpha")) / (F.col(f"Sc_{x}") + F.col("alpha") * F.col("V")))
                    for x in LABELS}
        weight = F.when(F.col("use_idf"), F.col("idf")).otherwise(F.lit(1.0))
        return Model(
            stats.select(*self.best.columns, *[f"prior_{x}" for x in LABELS]),
            cut_lineage(grams.select("lang", "n", "gram", weight.alias("weight"),
                                     *[log_prob[x].alias(f"log_prob_{x}") for x in LABELS])))


class Model(NamedTuple):
    """A tuned model as two tables: ``settings``, one row per language with the chosen candidate and the log-priors, and
    ``grams``, the weight and the log-probabilities of each n-gram."""

    settings: DataFrame
    grams: DataFrame

    def store(self, path: str) -> None:
        for name, table in self._asdict().items():
            table.write.mode("errorifexists").partitionBy("lang").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        logs = ", ".join(f"log_prob_{x} double" for x in LABELS)
        priors = ", ".join(f"prior_{x} double" for x in LABELS)
        return cls(
            spark.read.schema("max_n int, use_idf boolean, alpha double, alpha_idx int, cv_accuracy double, train_rows long, "
                              f"{priors}, lang string").parquet(f"{path}/settings"),
            spark.read.schema(f"n int, gram string, weight double, {logs}, lang string").parquet(f"{path}/grams"))

    def predict(self, posts: DataFrame) -> DataFrame:
        """``posts``: a key, ``lang``, ``terms`` (cleaned text terms) and any columns to carry along.

        Adds ``predicted`` (POSITIVE or NEGATIVE) and ``known`` (a unigram of the post occurs in
        the training rows). Each post's n-grams meet the model in one join and are summed by post.
        """
        max_n = self.settings.agg(F.max("max_n")).first()[0] or 1
        keep = [c for c in posts.columns if c != "terms"]
        often = F.greatest(*[f"log_prob_{x}" for x in LABELS])
        rows = join_terms(gram_frequencies(posts, keep, max_n, key=(), outer=True), self.grams, ["lang", "n", "gram"], often,
                          "left")
        raw = F.col("tf") * F.col("weight")
        agg = rows.withColumn("raw", raw).groupBy(*keep).agg(
            F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"),
            F.max((F.col("n") == 1) & F.col("raw").isNotNull()).alias("known"),
            *[F.sum(F.col("raw") * F.col(f"log_prob_{x}")).alias(f"lp_{x}") for x in LABELS])
        scored = agg.join(F.broadcast(self.settings.select("lang", *[f"prior_{x}" for x in LABELS])), "lang")
        score = {x: F.col(f"prior_{x}") + F.coalesce(F.col(f"lp_{x}") / F.col("norm"), F.lit(0.0)) for x in LABELS}
        return scored.select(*keep, decide(score["POSITIVE"], score["NEGATIVE"]).alias("predicted"),
                             F.coalesce("known", F.lit(False)).alias("known"))
