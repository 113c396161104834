"""Laws the jobs promise on the project tables, and the shape of their physical plans."""

import pytest
from pyspark.sql import functions as F

from stimmung.operators.profiling import duplicate_ids
from stimmung.plans import classifier, harvest, places, stored_model


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_broadcasts_coordinates(spark, tables_dir):
    df = places.city_month_sentiment_frame(spark, tables_dir)
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_tweet_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(harvest.given_counts_frame(spark, tables_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "main" not in read_schema and "source_location" in read_schema
    assert "PushedFilters" in plan


def test_given_counts_add_up_to_rows(spark, tables_dir):
    counts = harvest.daily_location_counts(spark, tables_dir).groupBy("lang", "month_num").agg(F.sum("count").alias("c"))
    tweets = spark.read.parquet(f"{tables_dir}/tweet_harvest.parquet").where(F.col("_source.lang").isin("en", "fr", "de"))
    assert counts.agg(F.sum("c")).first()[0] == tweets.count()


def test_relabelling_conserves_posts(spark, tables_dir):
    r = classifier.relabel_report(spark, tables_dir).collect()
    assert r
    for x in r:
        assert x.positive_after + x.negative_after + x.neutral_after == \
            x.positive_before + x.negative_before + x.neutral_before
        assert x.positive_after >= x.positive_before and x.negative_after >= x.negative_before


def test_grid_search_rank_one_is_the_chosen_model(spark, tables_dir):
    relabeller = classifier.Relabeller(spark, tables_dir)
    grid = relabeller.search.grid_scores.collect()
    best = {r.lang: r for r in relabeller.search.best.collect()}
    for r in grid:
        assert 0 <= r.fold_min <= r.cv_accuracy + 1e-12 and r.cv_accuracy <= r.fold_max + 1e-12
        if r.rank == 1:
            assert (r.max_n, r.use_idf, r.alpha) == (best[r.lang].max_n, best[r.lang].use_idf, best[r.lang].alpha)
    cells = relabeller.confusion().collect()
    assert len(cells) == 4 * len(best)


def test_a_stored_model_labels_posts_like_the_trained_one(spark, tables_dir, tmp_dir):
    trained = classifier.Relabeller(spark, tables_dir)
    stored = classifier.Relabeller(spark, tables_dir, stored=trained.persist_model(f"{tmp_dir}/model"))
    for results in (lambda r: r.neutral_predictions, lambda r: r.confusion()):
        assert sorted(results(stored).collect(), key=repr) == sorted(results(trained).collect(), key=repr)
    assert "search" not in vars(stored)
    report = stored_model.evaluate_stored_model(spark, tables_dir, stored.stored).collect()
    held_out = {x.lang: x for x in report if x.source == "twitter"}
    cells = trained.confusion().collect()
    assert {x.source for x in report} == {"twitter", "instagram", "news"} and set(held_out) == {c.lang for c in cells}
    for x in report:
        right = x.positive_right + x.negative_right
        assert x.accuracy == pytest.approx(right / (x.positive_posts + x.negative_posts))
        assert x.positive_right <= x.positive_posts and x.negative_right <= x.negative_posts
    for c in cells:  # the held-out tweets of the training set are among those judged, with the same labels
        if c.actual == c.predicted:
            assert c["count"] <= held_out[c.lang][f"{c.actual.lower()}_right"]


def test_cleaning_reads_and_splits_posts_once(spark, tables_dir):
    plan = plan_text(classifier.clean_posts(spark, tables_dir))
    assert "_source" not in plan and "regexp" not in plan and "split(" not in plan


def test_held_out_accuracy_on_the_largest_scale(spark):
    import os
    relabeller = classifier.Relabeller(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    cells = relabeller.confusion().collect()
    for lang in {c.lang for c in cells}:
        mine = [c for c in cells if c.lang == lang]
        total = sum(c["count"] for c in mine)
        right = sum(c["count"] for c in mine if c.actual == c.predicted)
        if total >= 30:
            assert right >= 0.75 * total
    for b in relabeller.search.best.collect():
        if b.train_rows >= 200:
            assert b.cv_accuracy >= 0.75


def test_model_search_plans_stay_in_the_jvm(spark):
    from tests.test_models import SCHEMA, made_up_posts
    from stimmung.operators.model_search import ModelSearch
    search = ModelSearch(spark.createDataFrame(made_up_posts(), SCHEMA))
    for df in (search.term_sums, search.fold_scores, search.grid_scores):
        plan = plan_text(df)
        for node in ("EvalPython", "PythonUDF", "CartesianProduct", "NestedLoopJoin"):
            assert node not in plan


def test_ngram_counts_shuffle_once(spark, tables_dir):
    plan = plan_text(classifier.ngram_counts(spark, tables_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange RoundRobin" not in plan


def test_the_winners_are_aggregated_before_the_single_writer(spark, tables_dir):
    plan = plan_text(places.city_month_sentiment_frame(spark, tables_dir).repartition(1))
    assert plan.index("Exchange SinglePartition") < plan.index("HashAggregate")
    assert "Coalesce" not in plan


def test_versions_of_repeated_ids_are_told_apart_without_shuffling_texts(spark):
    # made-up deliveries: a repeats itself, b comes with a null, the text "null" and no content at all, c comes once
    rows = [("a", ("x", "fr"), "f1"), ("a", ("x", "fr"), "f2"), ("b", ("x", None), "f1"), ("b", ("x", "null"), "f1"),
            ("b", None, "f1"), ("b", (None, "x"), "f2"), ("b", (None, None), "f2"), ("c", ("x", "fr"), "f1")]
    df = spark.createDataFrame([("news", *r) for r in rows], "source string, _id string, _source struct<main string, lang string>, file_name string")
    got = duplicate_ids(df)
    assert {tuple(r) for r in got.collect()} == {("news", "a", 2, 2, 1), ("news", "b", 5, 2, 5)}
    assert not any("_source" in line for line in plan_text(got).splitlines() if "hashpartitioning" in line)


def test_the_model_search_keeps_one_row_per_ngram_for_all_folds(spark):
    from tests.test_models import SCHEMA, grams, made_up_posts
    from stimmung.operators.model_search import ModelSearch
    rows = made_up_posts()
    search = ModelSearch(spark.createDataFrame(rows, SCHEMA))
    assert search.term_sums.count() == sum(len({(r[4], g) for r in rows for g in grams(r[6], n)}) for n in range(1, 5))
    assert "Window" not in plan_text(search.term_sums) + plan_text(search.measured) + plan_text(search.margins)


def test_only_keys_of_neutral_posts_travel_with_their_words(spark, tables_dir):
    relabeller = classifier.Relabeller(spark, tables_dir)
    assert relabeller.neutral_predictions.columns == ["pf", "pr", "known", "sentiment"]
    report = {(r.lang, r.known): r["count"] for r in relabeller.neutral_predictions.join(
        relabeller.cleaned.select("pf", "pr", "lang"), ["pf", "pr"]).groupBy("lang", "known").count().collect()}
    assert sum(report.values()) == relabeller.cleaned.where("sentiment = 'NEUTRAL'").count()
