"""City, calendar and stored-model jobs on small tables with results worked out by hand. All posts, places and
counts are made up for the tests."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stimmung.plans import city_reports, classifier, harvest, places
from stimmung.sources.tables import HARVEST_TABLES

SWISS = "X, Region, Schweiz, Suisse, Svizzera, Svizra"
PLACES = [(1, "bern", 46.9, 7.4, "Bern, Schweiz, Suisse, Svizzera, Svizra", 1),
          (2, "thun", 46.7, 7.6, "Thun, Schweiz, Suisse, Svizzera, Svizra", 1),
          (3, "paris", 48.8, 2.3, "Paris, Frankreich, France, Europe, Terre", 1)]


def file(day, month, part=0, source="twitter", folder="april"):
    return f"{folder}/harvest_{source}_data_{day:02d}-{month:02d}_{part}.json"


def tweet(i, where, lang, text, label, name):
    return (f"t{i}", (where, lang, text, label), name)


def model_tweets():
    good, bad = ["super soleil", "super fête"], ["triste pluie", "triste jour"]
    rows = []
    for month in (4, 5, 6):
        for i in range(4):
            rows.append(tweet(f"{month}{i}", "Bern", "fr", good[i % 2], "POSITIVE", file(i + 1, month)))
            rows.append(tweet(f"{month}n{i}", "Thun", "fr", bad[i % 2], "NEGATIVE", file(i + 1, month)))
    rows += [tweet("u1", "Thun", "fr", "super super", "NEUTRAL", file(1, 4)),
             tweet("u2", "Thun", "fr", "inconnu", "NEUTRAL", file(1, 4)),
             tweet("u3", "Thun", "de", "super", "NEUTRAL", file(1, 4))]
    return rows


def test_methods_compared_equal_the_single_jobs(spark, tables_dir):
    """On the project tables: the same figures from the jobs that label posts one by one."""
    posts = classifier.posts(spark, tables_dir).where(F.col("sentiment").isin("POSITIVE", "NEGATIVE"))
    supplied = defaultdict(Counter)
    for r in city_reports.in_swiss_cities(spark, tables_dir, posts).select("lang", "city", "sentiment").collect():
        supplied[r.lang, r.city][r.sentiment] += 1
    got = city_reports.compare_methods(spark, tables_dir).collect()
    assert got and len({(r.lang, r.city) for r in got}) == len(got)
    for r in got:
        c = supplied.get((r.lang, r.city), Counter())
        assert r.supplied == (None if not c else "POSITIVE" if c["POSITIVE"] > c["NEGATIVE"] else "NEGATIVE")
        assert 0 <= r.same <= r.relabelled


def test_preview_shows_the_first_records_of_each_source(spark, tables_dir):
    got = harvest.harvest_preview(spark, tables_dir, n=3).collect()
    for source, table in HARVEST_TABLES.items():
        ids = sorted((r.file_name, r["_id"]) for r in spark.read.parquet(f"{tables_dir}/{table}.parquet").collect())
        assert sorted((r.file_name, r["_id"]) for r in got if r.source == source) == ids[:3]
