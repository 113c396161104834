import random
from collections import Counter

from stimmung.operators.sketches import approx_distinct, heavy_hitters


def test_heavy_hitters_guarantees(spark):
    # made-up user locations for the test, one of them holding a third of a language's rows
    rnd = random.Random(1)
    rows = []
    for lang, hot in (("fr", 0.33), ("de", 0.05)):
        for i in range(6000):
            r = rnd.random()
            if r < hot:
                loc = "Switzerland"
            elif r < hot + 0.02:
                loc = "Bern"
            elif r < hot + 0.026:
                loc = "Basel"
            else:
                loc = f"place {rnd.randint(0, 3000)}"
            rows.append((lang, loc))
    df = spark.createDataFrame(rows, "lang string, source_location string").repartition(6)
    got = {(r.lang, r.source_location): r.estimated_count for r in heavy_hitters(df, "lang", "source_location").collect()}
    for lang in ("fr", "de"):
        exact = Counter(loc for l, loc in rows if l == lang)
        n = sum(exact.values())
        for loc, c in exact.items():
            if c >= 0.01 * n:
                assert (lang, loc) in got
            if c < 0.005 * n:
                assert (lang, loc) not in got
        for (l, loc), est in got.items():
            if l == lang:
                assert abs(est - exact[loc]) <= 0.005 * n


def test_approx_distinct_within_tolerance(spark):
    rows = [("fr", f"loc {i % 900}") for i in range(5000)] + [("de", f"x{i % 37}") for i in range(500)]
    df = spark.createDataFrame(rows, "lang string, source_location string")
    got = {r.lang: r.distinct_source_location for r in approx_distinct(df, ["lang"], "source_location").collect()}
    assert abs(got["fr"] - 900) <= max(0.05 * 900, 2)
    assert abs(got["de"] - 37) <= 2
