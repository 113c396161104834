import json
import os
import time

from pyspark.sql import functions as F

from stimmung.operators import places as P
from stimmung.streaming import jobs as S


def write_jsonl(root, name, records):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")


def tweet(i, loc="Bern", lang="fr", sentiment="NEUTRAL", main="texte"):
    return {"_id": f"7{i:017d}", "_source": {"source_location": loc, "lang": lang, "main": main, "sentiment": sentiment}}


def test_ingest_resumes_without_duplicates(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ckpt"))
    write_jsonl(landing, "april/harvest_twitter_data_01-04_0.json", [tweet(1), tweet(1)])
    S.ingest_new_files(spark, landing, out, ckpt)
    S.ingest_new_files(spark, landing, out, ckpt)
    assert spark.read.parquet(out).count() == 2
    write_jsonl(landing, "may/harvest_twitter_data_30-04_0.json", [tweet(2)])
    write_jsonl(landing, "may/harvest_twitter_data_01-05_0.json", [tweet(3)])
    S.ingest_new_files(spark, landing, out, ckpt)
    back = spark.read.parquet(out)
    assert back.count() == 4
    assert sorted(r.month_num for r in back.select("month_num").collect()) == [4, 4, 4, 5]


def test_streaming_counts_equal_batch_counts_across_restarts(spark, tmp_dir):
    landing, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "ckpt"))
    write_jsonl(landing, "april/harvest_twitter_data_01-04_0.json",
                [tweet(1, "Bern", "fr", "POSITIVE"), tweet(2, None, "de", None), tweet(3, "Bern", "it")])
    S.streaming_given_counts(spark, landing, ckpt)
    write_jsonl(landing, "may/harvest_twitter_data_30-04_0.json", [tweet(4, "Bern", "fr", "POSITIVE")])
    S.streaming_given_counts(spark, landing, ckpt)
    S.streaming_given_counts(spark, landing, ckpt)
    got = {(r.lang, r.month_num, r.source_location, r.sentiment): r["count"] for r in S.read_given_counts(spark, ckpt).collect()}
    assert got == {("fr", 4, "Bern", "POSITIVE"): 2, ("de", 4, None, None): 1}


def test_streaming_winners_change_when_later_files_add_counts(spark, tmp_dir):
    landing, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "ckpt"))
    aliases = spark.createDataFrame([("schweiz", True)], "name string, in_dotted boolean")
    coords = spark.createDataFrame([("bern", 46.9, 7.4)], "city string, latitude double, longitude double")
    f1 = "counts/b000/tweets_sentiments_bayes_fr_april.csv"
    f2 = "counts/b001/tweets_sentiments_bayes_fr_april.csv"
    write_jsonl(landing, f1, [{"file_name": f1, "line_no": 1, "line": "source_location,sentiment,0"},
                              {"file_name": f1, "line_no": 2, "line": "Bern,POSITIVE,5"},
                              {"file_name": f1, "line_no": 3, "line": "Bern,NEGATIVE,3"}])
    S.streaming_city_month_sentiment(spark, landing, aliases, ckpt)
    first = S.read_city_month_sentiment(spark, ckpt, coords).collect()
    assert [(r.city, r.sentiment, r["count"]) for r in first] == [("bern", "POSITIVE", 5)]
    write_jsonl(landing, f2, [{"file_name": f2, "line_no": 1, "line": "source_location,sentiment,0"},
                              {"file_name": f2, "line_no": 2, "line": '"Bern, BE",NEGATIVE,4'}])
    S.streaming_city_month_sentiment(spark, landing, aliases, ckpt)
    now = S.read_city_month_sentiment(spark, ckpt, coords).collect()
    assert [(r.city, r.month_num, r.lang, r.sentiment, r["count"]) for r in now] == [("bern", 4, "fr", "NEGATIVE", 7)]


def test_country_names_reach_a_stream_without_a_broadcast(spark):
    aliases = spark.createDataFrame([("schweiz", True), ("suisse", False), ("suisse", True), (None, True)],
                                    "name string, in_dotted boolean")
    counts = spark.createDataFrame([("Bern, BE", "POSITIVE", 1), ("Schweiz", "POSITIVE", 2), ("Suisse", "NEGATIVE", 3),
                                    (None, "NEGATIVE", 4)], "source_location string, sentiment string, count long")
    cleaned = P.clean_city_counts(counts, P.alias_list(aliases))
    assert [(r.city, r["count"]) for r in cleaned.collect()] == [("bern", 1)]
    assert P.clean_city_counts(counts, P.alias_list(aliases.limit(0))).count() == 3
    assert "Join" not in cleaned._jdf.queryExecution().optimizedPlan().toString()


def test_live_map_counts_a_post_once_in_its_earliest_month(spark, tmp_dir):
    """Made-up posts, some delivered again: in the same file, in a later one, and in one of an earlier month."""
    landing, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "ckpt"))
    aliases = spark.createDataFrame([("schweiz", True)], "name string, in_dotted boolean")
    coords = spark.createDataFrame([("bern", 46.9, 7.4)], "city string, latitude double, longitude double")

    def now():
        S.track_posts(spark, landing, ckpt)
        return {(r.month_num, r.city): (r.positive, r.negative, r.positive_share)
                for r in S.live_city_map(spark, ckpt, aliases, coords).collect()}
    good, bad = tweet(1, "Bern, BE", "fr", "POSITIVE"), tweet(2, "Bern", "de", "NEGATIVE")
    unused = [tweet(3, "Schweiz", "de", "POSITIVE"), tweet(4, None, "de", "POSITIVE"), tweet(5, "Paris", "fr", "POSITIVE"),
              tweet(6, "Bern", "it", "POSITIVE"), tweet(7, "Bern"), {"_id": "8", "_source": None}]
    write_jsonl(landing, "may/harvest_twitter_data_02-05_0.json", [good, good, bad, *unused])
    assert now() == {(5, "bern"): (1, 1, 0.5)}
    write_jsonl(landing, "june/harvest_twitter_data_01-06_0.json", [good, tweet(1, "Bern", "fr", "POSITIVE", main="autre")])
    assert now() == {(5, "bern"): (1, 1, 0.5), (6, "bern"): (1, 0, 1.0)}
    write_jsonl(landing, "may/harvest_twitter_data_30-04_0.json", [bad])
    expected = {(4, "bern"): (0, 1, 0.0), (5, "bern"): (1, 0, 1.0), (6, "bern"): (1, 0, 1.0)}
    assert now() == expected
    assert now() == expected


def test_streams_read_late_files_with_old_time_stamps(spark, tmp_dir):
    """A made-up file that arrives after the first run but was stamped ten days before it."""
    landing, place = f"{tmp_dir}/landing", "march/harvest_twitter_data_01-03_{}.json"
    out, checkpoint = f"{tmp_dir}/out", f"{tmp_dir}/checkpoint"
    write_jsonl(landing, place.format(1), [tweet(1)])
    S.ingest_new_files(spark, landing, out, checkpoint)
    write_jsonl(landing, place.format(2), [tweet(2)])
    old = time.time() - 10 * 86_400
    os.utime(f"{landing}/{place.format(2)}", (old, old))
    S.ingest_new_files(spark, landing, out, checkpoint)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == sorted(r["_id"] for r in (tweet(1), tweet(2)))
