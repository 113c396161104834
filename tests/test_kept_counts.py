"""City counts kept between runs. All posts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from stimmung.plans import kept_counts as K
from stimmung.sources.tables import country_aliases, tweets

POST = "file_name string, month_num int, lang string, source_location string, sentiment string"


def april(part):
    return f"april/harvest_twitter_data_01-04_{part}.json"


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("switzerland", True)], "name string, in_dotted boolean")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_new_files_change_their_months_only(spark, tmp_dir, aliases):
    first = [(april(0), 4, "fr", "Bern", "NEGATIVE"), (april(0), 4, "fr", "bern, CH", "NEGATIVE"),
             (april(0), 4, "fr", "Switzerland", "POSITIVE"), (april(0), 4, "it", "Bern", "POSITIVE"),
             ("may/x_05.json", 5, "de", "Thun", "POSITIVE"), ("odd", None, "de", "Thun", "POSITIVE"),
             (april(0), 4, "fr", None, "POSITIVE"), (april(0), 4, None, "Bern", None)]
    late = [(april(1), 4, "fr", "Bern", "POSITIVE")] * 2 + [(april(1), 4, "de", "Chur", "NEGATIVE")]
    K.add_posts(spark, tmp_dir, spark.createDataFrame(first, POST), aliases)
    changed = K.add_posts(spark, tmp_dir, spark.createDataFrame(first + late, POST), aliases)
    assert rows(changed) == [(4, "de", "chur", 0, 0, 0, 1, None, "NEGATIVE"),
                             (4, "fr", "bern", 0, 2, 2, 2, "NEGATIVE", "NEGATIVE")]
    assert rows(K.kept_counts(spark, tmp_dir)) == [(4, "de", "chur", 0, 1), (4, "fr", "bern", 2, 2), (5, "de", "thun", 1, 0)]
    runs = sorted(d for d in os.listdir(f"{tmp_dir}/counts") if d.startswith("run="))
    assert [sorted(os.listdir(f"{tmp_dir}/counts/{r}")) for r in runs] == [["month_num=4", "month_num=5"], ["month_num=4"]]


def test_a_run_without_new_files_changes_nothing(spark, tmp_dir, aliases):
    posts = spark.createDataFrame([(april(0), 4, "fr", "Bern", "NEGATIVE")], POST)
    K.add_posts(spark, tmp_dir, posts, aliases)
    before = sorted(os.listdir(f"{tmp_dir}/counts")), sorted(os.listdir(f"{tmp_dir}/files"))
    assert K.add_posts(spark, tmp_dir, posts, aliases).count() == 0
    assert K.add_posts(spark, tmp_dir, posts.limit(0), aliases).count() == 0
    assert before == (sorted(os.listdir(f"{tmp_dir}/counts")), sorted(os.listdir(f"{tmp_dir}/files")))


def test_a_run_that_broke_off_leaves_no_trace(spark, tmp_dir, aliases):
    posts = spark.createDataFrame([(april(0), 4, "fr", "Bern", "NEGATIVE")], POST)
    K.files_read(spark, tmp_dir)
    spark.createDataFrame([("fr", "bern", 9, 9, 0, 0, "00000001-broken", 4)], K.COUNTS).write.partitionBy(
        "run", "month_num").parquet(f"{tmp_dir}/counts")
    K.add_posts(spark, tmp_dir, posts, aliases)
    assert rows(K.kept_counts(spark, tmp_dir)) == [(4, "fr", "bern", 0, 1)]


def test_late_files_end_up_as_if_read_at_once(spark, tmp_dir, tables_dir):
    changed = K.late_delivery_update(spark, tables_dir, f"{tmp_dir}/two")
    K.add_posts(spark, f"{tmp_dir}/one", tweets(spark, tables_dir), country_aliases(spark, tables_dir))
    assert rows(K.kept_counts(spark, f"{tmp_dir}/two")) == rows(K.kept_counts(spark, f"{tmp_dir}/one"))
    grown = F.col("positive_after") + F.col("negative_after") > F.col("positive_before") + F.col("negative_before")
    assert changed.where(~grown).count() == 0
