"""Joins that keep the commonest terms apart. All posts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stimmung.operators import features as FT
from stimmung.operators import naive_bayes as NB
from stimmung.operators import term_joins

ROWS = [(i, "fr", t) for i in range(40) for t in ("le", "le", "la", f"mot{i % 7}")] + [
    (50, "fr", None), (51, None, "le"), (52, "de", "le"), (53, "fr", "inconnu")]
TERMS = [("fr", "le", 80), ("fr", "la", 40), ("de", "und", 30)] + [("fr", f"mot{k}", 6) for k in range(7)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_common_terms_are_broadcast_and_others_shuffled(spark, how):
    posts = spark.createDataFrame(ROWS, "id int, lang string, term string")
    table = spark.createDataFrame(TERMS, "lang string, term string, n int")
    plain = rows(posts.join(table, ["lang", "term"], how))
    for most in (1, 3, 9, 10):
        got = term_joins.join_terms(posts, table, ["lang", "term"], F.col("n"), how, most)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and ("SortMergeJoin" in plan) == (most < len(TERMS))
        assert rows(got.select("lang", "term", "id", "n")) == plain


def test_terms_of_equal_frequency_and_empty_tables(spark):
    posts = spark.createDataFrame(ROWS, "id int, lang string, term string")
    table = spark.createDataFrame([(a, b, 1) for a, b, _ in TERMS], "lang string, term string, n int")
    for t in (table, table.limit(0)):
        got = term_joins.join_terms(posts, t, ["lang", "term"], F.col("n"), "left", 2)
        assert rows(got) == rows(posts.join(t, ["lang", "term"], "left"))


def test_large_models_score_posts_alike(spark, monkeypatch):
    words = [["bon", "le", "pain"], ["mal", "le", "vent"], ["bon", "bon", "vent"], [], ["rien"], ["le"]]
    posts = spark.createDataFrame([(i, str(i), "f", "fr", ("POSITIVE", "NEGATIVE")[i % 2], w) for i, w in enumerate(words * 3)],
                                  "pr int, _id string, file_name string, lang string, label string, terms array<string>")
    posts = posts.withColumn("pf", F.lit(0))
    train = posts.where(F.size("terms") > 0)
    multinomial = NB.fit_multinomial(FT.unit_weights(train, ["lang", "label"]), train)
    bernoulli = NB.fit_bernoulli(train.select("lang", "label", F.explode(F.array_distinct("terms")).alias("term")), train)

    def results():
        vocab = FT.vocabulary(train.where(F.col("pr") < 3))
        scored = NB.score_multinomial(posts, multinomial, ["pr", "lang"])
        return [rows(df) for df in (
            scored.select("pr", "known", "predicted", F.round("score_POSITIVE", 9), F.round("score_NEGATIVE", 9)),
            NB.predict_bernoulli(posts, bernoulli, ["pr", "lang"]), FT.presence_features(posts, vocab),
            FT.known_term_flags(posts, vocab), FT.tfidf_weights(train).withColumn("weight", F.round("weight", 9)))]

    whole = results()
    monkeypatch.setattr(term_joins, "COMMON_TERMS", 2)
    assert results() == whole


def test_terms_that_the_table_lacks_are_not_shuffled(spark):
    posts = spark.range(20_000).selectExpr("'fr' lang", "concat('mot', id) term")
    table = spark.range(5_000).selectExpr("'fr' lang", "concat('mot', id * 3) term")
    possible = term_joins.mark_possible(posts, table, ["lang", "term"]).where("_possible")
    assert possible.join(table, ["lang", "term"]).count() == 5_000 and possible.count() < 5_200
