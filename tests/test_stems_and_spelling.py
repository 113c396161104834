"""Snowball stems against words with known stems, and misspelt cities against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from stimmung.operators import places as P
from stimmung.operators.snowball import snowball_stems
from stimmung.operators.text import clean_posts
from stimmung.plans import classifier, places

# Words and their published stems; only those that differ from the word are spelt out.
FRENCH = """continuait continu continuation continu continuellement continuel continuité continu continuons continuon
    contractions contract contradictoirement contradictoir contraria contrari maintenaient mainten maintenue maintenu
    maires mair maîtresses maîtress majesté majest majestueusement majestu majorités major maladies malad évidemment évident
    constamment const maisons maison main main yeux yeux maïs maï"""
GERMAN = """aufeinanderfolgenden aufeinanderfolg auferlegen auferleg auferstehung aufersteh auferstünde auferstund
    kategorischen kategor katholik kathol käthchen kathch kattunhalstücher kattunhalstuch ergebnisses ergebnis
    katzensprung katzenspr häuser haus bauen bau straße strass aufenthaltes aufenthalt auffa auffa"""


def test_stems_of_known_words(spark):
    rows = []
    for lang, text in (("fr", FRENCH), ("de", GERMAN)):
        words = text.split()
        rows += [(lang, *pair) for pair in zip(words[::2], words[1::2], strict=True)]
    rows += [("fr", ":)", ":)"), ("de", "", ""), ("de", None, None), ("en", "houses", "houses"), (None, "x", "x")]
    got = snowball_stems(spark.createDataFrame(rows, "lang string, word string, want string"))
    assert got.where(F.col("stem").isNull() != F.col("want").isNull()).count() == 0
    assert [tuple(r) for r in got.where("stem <> want").collect()] == []
    assert got.count() == len(rows)


def test_cleaning_takes_the_stem_table(spark, tables_dir, tmp_dir):
    stems = classifier.snowball_stem_table(spark, tables_dir, f"{tmp_dir}/stems")
    assert stems.columns == ["lang", "word", "stem", "occurrences"]
    posts = spark.createDataFrame([(1, "fr", "Les #Maisons continuellement :)"), (2, "de", "alte Häuser")], "id int, lang string, main string")
    words = spark.createDataFrame([("alte",)], "token string")
    table = snowball_stems(spark.createDataFrame([("fr", "maisons"), ("fr", "continuellement"), ("de", "häuser")], "lang string, word string"))
    got = {r["id"]: r["text"] for r in clean_posts(posts, words, table, ["id", "lang"]).collect()}
    assert got == {1: "les maison continuel :)", 2: "haus"}
    cleaned = classifier.clean_posts(spark, tables_dir, stems)
    total = cleaned.select(F.sum(F.size("stems"))).first()[0]
    assert total == stems.agg(F.sum("occurrences")).first()[0] - stems.where("stem = ''").agg(
        F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_keys_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = lambda n: sorted({"".join(draw.choice("aéb") for _ in range(draw.randint(0, 6))) for _ in range(n)})
    left, right = words(90), words(90)
    got = P.near_keys(*[spark.createDataFrame([(w,) for w in side], "city string") for side in (left, right)])
    want = [(a, b) for a in left if len(a) >= 4 for b in right if _one_edit(a, b)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_misspelt_cities_take_the_commonest_neighbour(spark, tables_dir):
    cols = "place_id long, city string, latitude double, longitude double, address string, priority int"
    known = spark.createDataFrame([(1, "bernau", 1.0, 2.0, "a,Schweiz,Suisse,Svizzera,Svizra", 1), (2, "bernas", 3.0, 4.0, None, 1)], cols)
    weights = spark.createDataFrame([("bernas", 9), ("bernax", 3), ("xyz", 2)], "city string, count long")
    got = P.match_misspelt(weights.where("city <> 'bernas'"), known, weights).orderBy("city").collect()
    assert [(r["city"], r["candidates"], r["matched_city"], r["place_id"]) for r in got] == [("bernax", 2, "bernas", 2), ("xyz", 0, None, None)]
    lacking = places.geocode_cities(spark, tables_dir).where("place_id is null").select("city")
    found = places.place_misspelt_cities(spark, tables_dir)
    assert sorted(lacking.collect()) == sorted(found.select("city").collect())
