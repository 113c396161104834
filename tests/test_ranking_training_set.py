import random

from pyspark.sql import functions as F

from stimmung.operators.ranking import ordinal
from stimmung.plans.classifier import balanced_rows


def test_ordinal_matches_a_global_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.randint(1, 4), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, chunk int, v int, id int")
    got = {r.id: r.ordinal for r in ordinal(df, ["g"], ["chunk"], ["v", "id"]).collect()}
    for g in "ab":
        mine = sorted((c, v, i) for gg, c, v, i in rows if gg == g)
        for pos, (_, _, i) in enumerate(mine, 1):
            assert got[i] == pos


def _posts(spark, rows):
    return spark.createDataFrame(
        [(i, i, f"{i:03d}", "april/harvest_twitter_data_%02d-04_0.json" % day, lang, sent, "mot texte", 4, day, 0)
         for i, (lang, sent, day) in enumerate(rows)],
        "pf long, pr long, _id string, file_name string, lang string, sentiment string, main string, "
        "month_num int, day int, file_part int")


def test_balanced_keeps_earliest_positives_and_all_negatives(spark):
    rows = ([("fr", "POSITIVE", d) for d in (5, 1, 4, 2, 3)] + [("fr", "NEGATIVE", 9)] * 2
            + [("de", "POSITIVE", 1)] + [("de", "NEGATIVE", 2)] * 3)
    kept = balanced_rows(_posts(spark, rows)).collect()
    fr_pos = sorted(r.day for r in kept if r.lang == "fr" and r.sentiment == "POSITIVE")
    assert fr_pos == [1, 2]
    assert sum(1 for r in kept if r.lang == "fr" and r.sentiment == "NEGATIVE") == 2
    assert sum(1 for r in kept if r.lang == "de") == 4


def test_balanced_drops_posts_without_terms_after_the_cut(spark):
    df = _posts(spark, [("fr", "POSITIVE", 1), ("fr", "POSITIVE", 2), ("fr", "NEGATIVE", 3)])
    df = df.withColumn("main", F.when(F.col("day") == 1, F.lit(":) !")).otherwise(F.col("main")))
    kept = balanced_rows(df).collect()
    assert sorted((r.sentiment, r.day) for r in kept) == [("NEGATIVE", 3)]
