"""Naive Bayes as grouped aggregates, trained for every language in one pass.

Models are tables keyed by ``lang``, or by more columns where one model per group is wanted: per-term
log-probabilities and per-class log-priors. The event models are those of McCallum and Nigam (1998):

* multinomial -- ``log_prob = ln((S_ct + a) / (S_c + a V))`` over summed feature weights,
  ``log_prior = ln(n_c / N)``;
* Bernoulli -- ``p = (df_ct + 0.5) / (n_c + 1)``, ``log_prior = ln((n_c + 0.5) / (N + 1))``.

Scoring joins a post's terms to the model once and sums per post; partial sums shrink to one row per post
before the shuffle. A tie (a margin of at most 1e-9) goes to NEGATIVE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.functions.text import counted
from stimmung.operators.term_joins import join_terms

LABELS = ("NEGATIVE", "POSITIVE")
TIE_MARGIN = 1e-9
# The log-prior of a label without training posts: the other label always wins.
NO_PRIOR = -1e300


def _labels_col():
    return F.explode(F.array(*[F.lit(x) for x in LABELS])).alias("label")


def class_sizes(posts: DataFrame, by: Sequence[str] = ("lang",)) -> DataFrame:
    """``by, label, n_c, N`` for both labels, zero when a label has no posts."""
    n = posts.groupBy(*by).agg(*[F.count_if(F.col("label") == x).alias(x) for x in LABELS])
    return n.select(*by, (F.col("NEGATIVE") + F.col("POSITIVE")).alias("N"),
                    F.explode(F.array(*[F.struct(F.lit(x).alias("label"), F.col(x).alias("n_c")) for x in LABELS]))
                    .alias("c")).select(*by, "c.label", "c.n_c", "N")


def _safe_ln(c):
    return F.when(c > 0, F.ln(c))


def fit_multinomial(weights: DataFrame, posts: DataFrame, alpha: float = 1.0,
                    by: Sequence[str] = ("lang",)) -> DataFrame:
    """Multinomial model from weighted term rows ``(by, label, term, w)``.

    ``posts`` holds one row per training post (``by, label``) for the priors. One output
    row per group, label and vocabulary term, including terms absent from that label.
    """
    return multinomial_of(weights, class_sizes(posts, by), alpha, by)


def multinomial_of(weights: DataFrame, sizes: DataFrame, alpha: float = 1.0, by: Sequence[str] = ("lang",)) -> DataFrame:
    """The same from ``sizes (by, label, n_c, N)``, as :func:`class_sizes` gives them; posts may count in parts."""
    by = list(by)
    s_ct = weights.groupBy(*by, "term").agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == x, F.col("w"))), F.lit(0.0)).alias(x) for x in LABELS])
    totals = s_ct.groupBy(*by).agg(F.count("*").alias("V"), *[F.sum(x).alias(f"all_{x}") for x in LABELS])
    stats = sizes.join(totals, by)
    s_c = F.when(F.col("label") == LABELS[0], F.col(f"all_{LABELS[0]}")).otherwise(F.col(f"all_{LABELS[1]}"))
    stats = stats.select(*by, "label", "V", s_c.alias("S_c"), _safe_ln(F.col("n_c") / F.col("N")).alias("log_prior"))
    sums = s_ct.select(*by, "term", F.explode(F.array(*[
        F.struct(F.lit(x).alias("label"), F.col(x).alias("S_ct")) for x in LABELS])).alias("s"))
    m = sums.select(*by, "term", "s.label", "s.S_ct").join(stats, [*by, "label"])
    a = F.lit(float(alpha))
    return m.select(*by, "label", "term",
                    F.ln((F.col("S_ct") + a) / (F.col("S_c") + a * F.col("V"))).alias("log_prob"), "log_prior")


def _per_label(model: DataFrame, group: Sequence[str], value: Column, prefix: str) -> DataFrame:
    return model.groupBy(*group).agg(
        *[F.max(F.when(F.col("label") == x, value)).alias(f"{prefix}_{x}") for x in LABELS])


def score_multinomial(posts: DataFrame, model: DataFrame, keep: Sequence[str],
                      by: Sequence[str] = ("lang",)) -> DataFrame:
    """Score posts with a multinomial model.

    ``posts`` has one row per post with ``terms``; ``keep`` names the columns to return, which must tell the
    posts apart and include ``by``. Terms outside the model's vocabulary are dropped before a post's weights
    are normalised. Adds ``known`` (a term was kept), ``score_POSITIVE``, ``score_NEGATIVE`` and
    ``predicted``. Posts without known terms are scored by the priors alone.
    """
    by = list(by)
    logs = _per_label(model, [*by, "term"], F.col("log_prob"), "lp")
    priors = _per_label(model, by, F.col("log_prior"), "prior")
    often = F.greatest(*[f"lp_{x}" for x in LABELS])
    rows = join_terms(posts.select(*keep, F.inline_outer(counted("terms"))), logs, [*by, "term"], often, "left")
    squares = F.sum(F.when(F.col("lp_POSITIVE").isNotNull(), F.col("tf") * F.col("tf")))
    sums = rows.groupBy(*keep).agg(squares.alias("_squares"),
                                   *[F.sum(F.col("tf") * F.col(f"lp_{x}")).alias(f"_s_{x}") for x in LABELS])
    scored = sums.join(priors, by, "left")
    scores = {x: (F.coalesce(f"prior_{x}", F.lit(NO_PRIOR))
                  + F.coalesce(F.col(f"_s_{x}") / F.sqrt("_squares"), F.lit(0.0))).alias(f"score_{x}") for x in LABELS}
    out = scored.select(*keep, F.col("_squares").isNotNull().alias("known"), *scores.values())
    return out.withColumn("predicted", decide(F.col("score_POSITIVE"), F.col("score_NEGATIVE")))


def decide(score_pos, score_neg):
    """POSITIVE when its score exceeds NEGATIVE's by more than the tie margin."""
    return F.when(score_pos - score_neg > TIE_MARGIN, "POSITIVE").otherwise("NEGATIVE")


def fit_bernoulli(presence: DataFrame, posts: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Presence/absence model from ``(lang, label, term)`` rows, one per post and distinct present term."""
    df_ct = presence.groupBy("lang", "label", "term").agg(F.count("*").alias("df_ct"))
    vocab = presence.select("lang", "term").distinct()
    sizes = class_sizes(posts)
    grid = vocab.select("lang", "term", _labels_col())
    m = grid.join(df_ct, ["lang", "label", "term"], "left").join(sizes, ["lang", "label"])
    s = F.lit(float(smoothing))
    p = (F.coalesce("df_ct", F.lit(0)) + s) / (F.col("n_c") + 2 * s)
    return m.select(
        "lang", "label", "term", F.ln(p).alias("log_p"), F.ln(1 - p).alias("log_not_p"),
        F.ln((F.col("n_c") + s) / (F.col("N") + 2 * s)).alias("log_prior"),
    )


def predict_bernoulli(posts: DataFrame, model: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score posts with a Bernoulli model.

    ``posts`` has one row per post with ``terms``; ``keep`` names the columns to return, which must tell the
    posts apart and include ``lang``. Adds ``predicted``, null for posts without a vocabulary term.
    """
    present = _per_label(model, ["lang", "term"], F.col("log_p") - F.col("log_not_p"), "d")
    base = model.groupBy("lang").agg(
        *[(F.max(F.when(F.col("label") == x, F.col("log_prior")))
           + F.sum(F.when(F.col("label") == x, F.col("log_not_p")))).alias(f"b_{x}") for x in LABELS])
    rows = posts.select(*keep, F.explode_outer(F.array_distinct("terms")).alias("term"))
    often = F.greatest(*[f"d_{x}" for x in LABELS])
    sums = join_terms(rows, present, ["lang", "term"], often, "left").groupBy(*keep).agg(
        *[F.sum(f"d_{x}").alias(f"_s_{x}") for x in LABELS])
    winner = decide(F.col("b_POSITIVE") + F.col("_s_POSITIVE"), F.col("b_NEGATIVE") + F.col("_s_NEGATIVE"))
    return sums.join(base, "lang", "left").select(
        *keep, F.when(F.col("_s_POSITIVE").isNotNull(), winner).alias("predicted"))
