import pytest
from pyspark.sql import functions as F

from stimmung.functions import calendar as C
from stimmung.functions import places as PL
from stimmung.functions import text as TXT

CITY_KEYS = [
    # input, city key, dotted key
    ("Zürich", "zürich", "zürich"),
    ("Berne, Switzerland", "berne", "berne"),
    ("Biel/Bienne", "biel", "biel"),
    ("St. Gallen", "st", "st"),
    ("St.Moritz", "st", "st.moritz"),
    ("Le Locle", "le", "le"),
    ("Aarau.", "aarau", "aarau."),
    ("Suíça", "su", "su"),
    ("Thuy Si", "thuy", "thuy"),
    ("CH-St.Gallen", "ch", "ch"),
    (".ch", "", ".ch"),
    ("5200 Brugg AG", "", ""),
    ("Échallens", "", ""),
    ("スイス", "", ""),
    ("  Zürich", "", ""),
]


def test_city_keys(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in CITY_KEYS], "loc string")
    rows = df.select("loc", PL.city_key("loc").alias("k"), PL.city_key_dotted("loc").alias("d")).collect()
    got = {r.loc: (r.k, r.d) for r in rows}
    for loc, key, dotted in CITY_KEYS:
        assert got[loc] == (key, dotted), loc


def test_city_key_is_idempotent_and_null_safe(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in CITY_KEYS] + [(None,)], "loc string")
    rows = df.select(PL.city_key("loc").alias("k")).select("k", PL.city_key("k").alias("kk")).collect()
    assert all(r.k == r.kk for r in rows)
    assert any(r.k is None for r in rows)


def test_display_name_and_styles(spark):
    df = spark.createDataFrame([("st.moritz", 0.33, "POSITIVE"), ("zürich", 1 / 3, "NEGATIVE"),
                                ("aarau.", 0.66, "NEUTRAL"), ("x", 2 / 3, "MIXED"), (None, None, None)],
                               "k string, r double, s string")
    rows = df.select(PL.display_name("k").alias("d"), PL.ratio_band("r").alias("b"),
                     PL.sentiment_colour("s").alias("c")).collect()
    assert [r.d for r in rows] == ["St.Moritz", "Zürich", "Aarau.", "X", None]
    assert [r.b for r in rows] == ["red", "orange", "orange", "green", None]
    assert [r.c for r in rows] == ["green", "red", "blue", "black", "black"]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(0.125,), (0.005,), (1.0,)], "r double")
    assert [r.p for r in df.select(PL.percent_positive("r").alias("p")).collect()] == [13, 1, 100]


def test_address_country(spark):
    df = spark.createDataFrame([("Zürich, Bezirk Zürich, Kanton Zürich, Schweiz, Suisse, Svizzera, Svizra",),
                                ("Paris, France",), (None,), ("a,\tSuisse ,b,c",)], "a string")
    got = [r.c for r in df.select(PL.address_country("a").alias("c")).collect()]
    assert got == ["Suisse", None, None, "Suisse"]


def test_harvest_file_fields(spark):
    df = spark.createDataFrame([("april/harvest_twitter_data_01-04_0.json",),
                                ("may/harvest_news_data_30-04_12.json",)], "f string")
    f = C.harvest_file_fields("f")
    rows = df.select(*[v.alias(k) for k, v in f.items()], C.is_late_delivery("f").alias("late")).collect()
    assert rows[0].asDict() == {"source": "twitter", "folder": "april", "month_num": 4, "month": "april",
                                "day": 1, "file_part": 0, "late": False}
    assert (rows[1].source, rows[1].month_num, rows[1].day, rows[1].file_part, rows[1].late) == ("news", 4, 30, 12, True)


def test_terms_and_ngrams(spark):
    df = spark.createDataFrame([("été a :) l'eau",), (None,), ("Zürich ZÜRICH x_1",)], "t string")
    rows = df.select(TXT.terms("t").alias("terms")).select(
        "terms", TXT.ngrams("terms", 2).alias("bi"), TXT.ngrams("terms", 4).alias("four")).collect()
    assert rows[0].terms == ["été", "eau"] and rows[0].bi == ["été eau"] and rows[0].four == []
    assert rows[1].terms == [] and rows[1].bi == []
    assert rows[2].terms == ["zürich", "zürich", "x_1"]


@pytest.mark.parametrize("token,dropped", [
    ("https://t.co/abc", True), ("example.org/x", True), ("http://example.org", False),
    ("http://example.org/", False), ("word", False),
])
def test_url_with_path(spark, token, dropped):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(TXT.is_url_with_path(F.col("t")).alias("u")).first().u is dropped


def test_tweet_tokens_keep_urls_hashtags_emoticons(spark):
    # made-up post text for the test
    df = spark.createDataFrame([("@anna Super #Zürich :) http://x.org/a &amp; l'eau...",)], "t string")
    toks = df.select(TXT.tweet_tokens("t").alias("k")).first().k
    assert "@anna" not in toks and "#Zürich" in toks and ":)" in toks and "http://x.org/a" in toks
    assert "&" in toks and "l'eau" in toks and "..." in toks


def test_month_names(spark):
    df = spark.createDataFrame([(1,), (10,), (13,)], "m int")
    rows = df.select(C.month_name("m").alias("n"), C.month_number(C.month_name("m")).alias("b")).collect()
    assert [(r.n, r.b) for r in rows] == [("january", 1), ("october", 10), (None, None)]


@pytest.mark.parametrize(("text", "tokens"), [
    ("see https://medium.com/@user/x @you", ["see", "https://medium.com/@user/x"]),
    ("ask foo@bar.com.", ["ask", "foo@bar.com", "."]),
    ("costs 3.50 at 8:30", ["costs", "3.50", "at", "8:30"]),
    ("do: it :) ;-( (: x=p", ["do", ":", "it", ":)", ";-(", "(:", "x", "=", "p"]),
    ("#tag l'été... 2nd", ["#tag", "l'été", "...", "2nd"]),
])
def test_tweet_tokens_exactly(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(TXT.tweet_tokens("t").alias("k")).first().k == tokens
