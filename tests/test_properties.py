"""Property tests: column expressions against plain-Python statements of the same rules, and
round trips on generated text."""

import os
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stimmung.functions import places as PL
from stimmung.operators import places as P
from stimmung.sources import sinks

LETTERS = "áâçàéèa-zA-ZÖöÜüÄä"
ALPHABET = st.sampled_from(list("aZé Ö.,-/1 ü\tçXs'") + ["St.", " Gallen", "スイス", "🏔"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_city_key(s):
    return re.sub(f"[^{LETTERS}]+", " ", s).split(" ")[0].lower()


def python_dotted_key(s):
    return re.sub(f"[^.{LETTERS}]+", " ", s).replace(". ", " ").split(" ")[0].lower()


@FAST
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_city_keys_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "loc string")
    rows = df.select("loc", PL.city_key("loc").alias("k"), PL.city_key_dotted("loc").alias("d")).collect()
    for r in rows:
        assert r.k == python_city_key(r.loc)
        assert r.d == python_dotted_key(r.loc)


@FAST
@given(st.lists(st.tuples(st.sampled_from(["bern", "basel", "thun"]), st.sampled_from(["POSITIVE", "NEGATIVE"]),
                          st.integers(1, 9)), min_size=1, max_size=30), st.integers(1, 6))
def test_winner_matches_python_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "city string, sentiment string, count long").repartition(parts)
    got = {r.city: (r.sentiment, r["count"]) for r in P.polar_winner(df, ["city"]).collect()}
    for city in {c for c, _, _ in rows}:
        sums = {s: sum(n for c, ss, n in rows if c == city and ss == s) for s in ("POSITIVE", "NEGATIVE")}
        present = {s for c, s, _ in rows if c == city}
        best = max(sorted(present), key=lambda s: sums[s])  # sorted: NEGATIVE first, so ties go to it
        assert got[city] == (best, sums[best])


MESSY = st.lists(st.sampled_from(list('ab "\\,\n\t') + ["None", "é", "  "]), max_size=10).map("".join)


@FAST
@given(st.lists(st.tuples(st.one_of(st.none(), MESSY), MESSY), min_size=1, max_size=10))
def test_quoted_csv_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="stimmung-prop-"), "q")
    sinks.write_quoted_csv(df, path)
    back = sorted((tuple(r) for r in sinks.read_quoted_csv(spark, path, df.schema).collect()), key=repr)
    expected = sorted(rows, key=repr)
    assert back == expected


FIELD = st.one_of(st.none(), st.lists(st.sampled_from(list('aé ,"\\Z') + ["  "]), max_size=8).map("".join))


def given_line(loc, sent, n):
    def q(v):
        v = "None" if v is None else v
        return '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return f'{q(loc)},{q(sent)},"{n}"'


def bayes_line(loc, sent, n):
    def q(v):
        if v is None:
            return "None"
        return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v
    return f"{q(loc)},{q(sent)},{n}"


@FAST
@given(st.lists(st.tuples(FIELD, FIELD, st.integers(1, 10 ** 6)), min_size=1, max_size=12))
def test_count_lines_round_trip_in_both_dialects(spark, rows):
    from stimmung.sources.count_files import parse_count_lines
    g = "counts/b000/tweets_sentiments_given_fr_may.csv"
    b = "counts/b000/tweets_sentiments_bayes_de_may.csv"
    lines = [(g, i + 1, given_line(*r)) for i, r in enumerate(rows)]
    lines += [(b, 1, "source_location,sentiment,0")] + [(b, i + 2, bayes_line(*r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {(r.method, r.line_no): (r.source_location, r.sentiment, r["count"]) for r in parse_count_lines(df).collect()}

    def expect(v):
        return None if v == "None" else v
    for i, (loc, sent, n) in enumerate(rows):
        assert got[("given", i + 1)] == (expect(loc), expect(sent), n)
        assert got[("bayes", i + 2)] == (expect(loc), expect(sent), n)
    assert ("bayes", 1) not in got
