from pyspark.sql import functions as F

from stimmung.operators import maps as M
from stimmung.operators import places as P

SWISS = "X, Bezirk X, Kanton Y, Schweiz, Suisse, Svizzera, Svizra"


def test_polar_winner_ties_go_negative(spark):
    rows = [("bern", "POSITIVE", 3), ("bern", "NEGATIVE", 3), ("bern", "NEUTRAL", 100),
            ("basel", "POSITIVE", 2), ("basel", "POSITIVE", 2), ("basel", "NEGATIVE", 3),
            ("genève", "POSITIVE", 1)]
    df = spark.createDataFrame(rows, "city string, sentiment string, count long")
    got = {r.city: (r.sentiment, r["count"]) for r in P.polar_winner(P.keep_polar(df), ["city"]).collect()}
    assert got == {"bern": ("NEGATIVE", 3), "basel": ("POSITIVE", 4), "genève": ("POSITIVE", 1)}


def test_chosen_gazetteer_row_and_swiss_filter(spark):
    # made-up gazetteer rows for the test
    rows = [(1, "rövè", 46.7, 8.0, SWISS, 1), (2, "rövè", 51.1, 6.4, "Rövè, Region, Land", 2),
            (3, "ozsch", 45.8, 10.1, SWISS, 1), (4, "ozsch", 47.4, 0.2, "Ozsch, Region, Land", 0),
            (5, "tie", 1.0, 1.0, SWISS, 1), (6, "tie", 2.0, 2.0, "Tie, Region, Land", 1),
            (7, "nul", 3.0, 3.0, None, 1)]
    g = spark.createDataFrame(rows, "place_id long, city string, latitude double, longitude double, "
                                    "address string, priority int")
    swiss = {r.city: r.place_id for r in P.swiss_coordinates(g).collect()}
    assert swiss == {"rövè": 1, "tie": 5}


def test_country_names_and_blank_keys(spark):
    df = spark.createDataFrame([("Schweiz",), ("Schwyz",), ("Zürich",), ("5200 Brugg",), (None,)], "source_location string")
    aliases = spark.createDataFrame([("schweiz", True), ("schwyz", False)], "name string, in_dotted boolean")
    plain = P.clean_city_counts(df.withColumn("sentiment", F.lit("POSITIVE")), P.alias_table(aliases))
    dotted = P.clean_city_counts(df.withColumn("sentiment", F.lit("POSITIVE")), P.alias_table(aliases, True), True)
    assert sorted(r.city for r in plain.collect()) == ["zürich"]
    assert sorted(r.city for r in dotted.collect()) == ["", "schwyz", "zürich"]


def test_markers_sum_winners_across_languages(spark):
    # fr 8 negative 5 positive, de 2 negative 3 positive, en 4 positive
    rows = [("bern", 1, "fr", "NEGATIVE", 8), ("bern", 1, "fr", "POSITIVE", 5), ("bern", 1, "de", "NEGATIVE", 2),
            ("bern", 1, "de", "POSITIVE", 3), ("bern", 1, "en", "POSITIVE", 4)]
    df = spark.createDataFrame(rows, "city string, month_num int, lang string, sentiment string, count long")
    winners = P.polar_winner(df, ["city", "month_num", "lang"]).withColumns(
        {"latitude": F.lit(46.95), "longitude": F.lit(7.45)})
    markers = {r.sentiment: r["count"] for r in M.monthly_markers(winners).collect()}
    assert markers == {"NEGATIVE": 8, "POSITIVE": 7}
    cells = M.grid_clusters(M.monthly_markers(winners)).collect()
    assert {round(r.ratio, 9) for r in cells} == {round(7 / 15, 9)}
    assert {r.total for r in cells} == {15} and len(cells) == len(M.ZOOMS)


def test_grid_and_greedy_totals_equal_at_every_zoom(spark):
    rows = [(m, f"c{i}", s, i + 1, 46.0 + (i % 7) * 0.05, 7.0 + (i % 5) * 0.07)
            for m in (1, 2) for i in range(40) for s in ("POSITIVE", "NEGATIVE") if (i + m) % 3 or s == "POSITIVE"]
    markers = spark.createDataFrame(rows, "month_num int, city string, sentiment string, count long, "
                                          "latitude double, longitude double")
    expected = {m: sum(r[3] for r in rows if r[0] == m) for m in (1, 2)}
    for clusters in (M.grid_clusters(markers), M.greedy_clusters(markers)):
        per = clusters.groupBy("month_num", "zoom").agg(F.sum("total").alias("t"), F.sum("markers").alias("k")).collect()
        assert len(per) == 2 * len(M.ZOOMS)
        for r in per:
            assert r.t == expected[r.month_num]
            assert r.k == sum(1 for x in rows if x[0] == r.month_num)


def test_greedy_members_lie_within_radius_of_seed(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(7)
    n = 200
    pdf = pd.DataFrame({"month_num": 1, "zoom": 10, "city": [f"c{i}" for i in range(n)],
                        "sentiment": "POSITIVE", "count": rng.integers(1, 50, n),
                        "latitude": rng.uniform(45.8, 47.8, n), "longitude": rng.uniform(6.0, 10.5, n)})
    out = M._greedy_group(pdf, 80.0)
    assert out["markers"].sum() == n and out["total"].sum() == pdf["count"].sum()
    sx, sy = M._pixel_xy(out["latitude"].to_numpy(), out["longitude"].to_numpy(), 10)
    # seeds are pairwise farther apart than the radius: no seed would have joined another
    d2 = (sx[:, None] - sx[None, :]) ** 2 + (sy[:, None] - sy[None, :]) ** 2
    np.fill_diagonal(d2, np.inf)
    assert (d2 > 80.0 ** 2).all()
