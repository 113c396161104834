"""Nested exports read back against the flat tables they are built from."""

import json

import pytest
from pyspark.sql import functions as F

from stimmung.plans import maps, places


def test_map_payload_holds_every_marker_once(spark, tables_dir):
    markers = {(r.month_num, r.city, r.sentiment): (r["count"], r.latitude, r.longitude)
               for r in maps.map_markers(spark, tables_dir).collect()}
    seen = {}
    for r in maps.map_payload(spark, tables_dir).collect():
        for city, by_sentiment in json.loads(r.payload).items():
            for sentiment, v in by_sentiment.items():
                assert (r.month_num, city, sentiment) not in seen
                seen[(r.month_num, city, sentiment)] = (v["count"], v["latitude"], v["longitude"])
    assert seen == markers


def test_city_keyed_json_matches_the_supplied_summary(spark, tables_dir):
    summary = {r.city: r for r in places.city_summary(spark, tables_dir).where(F.col("method") == "given").collect()}
    rows = maps.city_keyed_json(spark, tables_dir).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].payload)
    assert set(doc) == set(summary)
    for city, v in doc.items():
        s = summary[city]
        assert (v["sentiment"], v["count"], v["country"]) == (s.sentiment, s["count"], s.country)
        assert v["latitude"] == pytest.approx(s.latitude) and v["longitude"] == pytest.approx(s.longitude)


def test_city_markers_scale_radius_and_caption(spark, tables_dir):
    summary = {(r.method, r.city): r for r in places.city_summary(spark, tables_dir).collect()}
    for r in maps.city_markers(spark, tables_dir, divisor=5).collect():
        s = summary[(r.method, r.city)]
        assert r.radius == pytest.approx(s["count"] / 5)
        assert r.colour == s.colour and r.display_name in r.caption and str(s["count"]) in r.caption
        assert s.sentiment.lower() in r.caption
