"""Training on unlabelled posts, against plain Python, and Instagram posts on the map. All posts and places are made up."""

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from stimmung.plans import self_training

WORDS = {"POSITIVE": ["bon joli soleil", "joli le vent", "bon bon jour"], "NEGATIVE": ["mal triste pluie", "triste le vent", "mal nuit"],
         "NEUTRAL": ["soleil chaud joli", "pluie froid mal", "soleil jour", "pluie nuit le", "inconnu", "soleil soleil mal"]}


def logs(posts):
    """Scores of each label from ``(terms, {label: share})``, as functions of a post's terms."""
    vocab = {t for words, _ in posts for t in words}
    sums, sizes = {x: Counter() for x in ("POSITIVE", "NEGATIVE")}, Counter()
    for words, shares in posts:
        tf = Counter(words)
        norm = math.sqrt(sum(v * v for v in tf.values()))
        for x, share in shares.items():
            sizes[x] += share
            for t, v in tf.items():
                sums[x][t] += share * v / norm

    def score(words, x):
        tf = Counter(w for w in words if w in vocab)
        norm = math.sqrt(sum(v * v for v in tf.values())) or 1
        total = sum(sums[x].values()) + len(vocab)
        return math.log(sizes[x] / sum(sizes.values())) + sum(v / norm * math.log((sums[x][t] + 1) / total) for t, v in tf.items())
    return score


def test_posts_stay_in_place_while_they_are_scored(spark):
    words = [("fr", "bon bon joli".split()), ("fr", "mal nuit".split()), ("de", "gut bon".split()), ("de", ["inconnu"])]
    posts = spark.createDataFrame([(1, n, lang, w) for n, (lang, w) in enumerate(words)], "pf long, pr long, lang string, terms array<string>")
    chances = {"fr": {"bon": 0.9, "joli": 0.7, "mal": 0.1, "nuit": 0.4}, "de": {"gut": 0.8, "bon": 0.3}}
    model = spark.createDataFrame([
        (lang, label, term, math.log(p if label == "POSITIVE" else 1 - p), math.log(0.6 if label == "POSITIVE" else 0.4))
        for lang, of in chances.items() for term, p in of.items() for label in ("POSITIVE", "NEGATIVE")],
        "lang string, label string, term string, log_prob double, log_prior double")
    vocab = self_training.numbered_terms(model.groupBy("lang", "term").agg(F.count("*").alias("posts"))).localCheckpoint()
    known = self_training.in_vocabulary(posts, vocab).localCheckpoint()

    def expected(lang, terms):
        tf = Counter(t for t in terms if t in chances[lang])
        lead = sum(v * math.log(chances[lang][t] / (1 - chances[lang][t])) for t, v in tf.items())
        return 1 / (1 + math.exp(-math.log(1.5) - lead / math.sqrt(sum(v * v for v in tf.values()))))
    wanted = {n: pytest.approx(expected(*words[n]), abs=1e-12) for n in range(3)}
    scored = self_training.positive_chances(known, model, vocab)
    assert {r.pr: r.q for r in scored.collect()} == wanted
    assert "hashpartitioning(pr" not in (plan := scored._jdf.queryExecution().toString()) and "hashpartitioning(pf" not in plan
    for most in (1, 3):
        assert {r.pr: r.q for r in self_training.positive_chances(known, model, vocab, most).collect()} == wanted
