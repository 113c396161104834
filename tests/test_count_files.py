import os

from stimmung.sources.count_files import parse_count_lines, scan_count_files
from stimmung.sources import sinks

GIVEN = "counts/b000/tweets_sentiments_given_fr_january.csv"
BAYES = "counts/b001/tweets_sentiments_bayes_de_march.csv"

# made-up count-file lines, including odd ones
LINES = [
    (GIVEN, 1, '"Zürich","POSITIVE","12"'),
    (GIVEN, 2, '"a \\"quoted\\", name","NEGATIVE","3"'),
    (GIVEN, 3, '"back\\\\slash","None","4"'),
    (GIVEN, 4, '"None","NEUTRAL","5"'),
    (GIVEN, 5, '"","POSITIVE","6"'),
    (GIVEN, 6, '"  edge  ","NEGATIVE","7"'),
    (BAYES, 1, "source_location,sentiment,0"),
    (BAYES, 2, "   ,NEGATIVE,13"),
    (BAYES, 3, '"Chäwil, VS, Suisse",POSITIVE,1721'),
    (BAYES, 4, '"say ""hi""",NEGATIVE,2'),
    (BAYES, 5, "None,None,3"),
    (BAYES, 6, ",POSITIVE,4"),
    (BAYES, 7, "not a count line"),
]


def test_parse_both_dialects(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = {(r.file_name, r.line_no): r for r in parse_count_lines(df).collect()}
    assert (BAYES, 1) not in rows
    assert len(rows) == len(LINES) - 1
    g = rows[(GIVEN, 1)]
    assert (g.method, g.lang, g.month, g.month_num, g.source_location, g.sentiment, g["count"]) == \
        ("given", "fr", "january", 1, "Zürich", "POSITIVE", 12)
    assert rows[(GIVEN, 2)].source_location == 'a "quoted", name'
    assert (rows[(GIVEN, 3)].source_location, rows[(GIVEN, 3)].sentiment) == ("back\\slash", None)
    assert rows[(GIVEN, 4)].source_location is None
    assert rows[(GIVEN, 5)].source_location == ""
    assert rows[(GIVEN, 6)].source_location == "  edge  "
    assert rows[(BAYES, 2)].source_location == "   " and rows[(BAYES, 2)]["count"] == 13
    assert rows[(BAYES, 3)].source_location == "Chäwil, VS, Suisse"
    assert rows[(BAYES, 4)].source_location == 'say "hi"'
    assert (rows[(BAYES, 5)].source_location, rows[(BAYES, 5)].sentiment) == (None, None)
    assert rows[(BAYES, 6)].source_location == "" and rows[(BAYES, 6)]["count"] == 4
    bad = rows[(BAYES, 7)]
    assert (bad.source_location, bad.sentiment, bad["count"]) == (None, None, None)
    assert (rows[(BAYES, 2)].method, rows[(BAYES, 2)].lang, rows[(BAYES, 2)].month_num) == ("bayes", "de", 3)


def test_scan_count_files_reads_real_files(spark, tmp_dir):
    by_file = {}
    for name, _, line in LINES[:-1]:
        by_file.setdefault(name, []).append(line)
    for name, lines in by_file.items():
        path = os.path.join(tmp_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = scan_count_files(spark, tmp_dir).collect()
    assert len(rows) == len(LINES) - 2
    assert not any(r.source_location == "source_location" for r in rows)
    assert {r.source_location for r in rows if r.method == "bayes"} >= {"Chäwil, VS, Suisse", 'say "hi"'}


def test_quoted_csv_round_trip(spark, tmp_dir):
    # made-up messages with quotes, backslashes, newlines, edge spaces and nulls
    rows = [("Zürich", "fr", 'il a dit "oui"\net \\ puis', "POSITIVE"),
            (None, "de", "  edge  ", None),
            ("", "fr", "", "NEUTRAL"),
            ("a\\", "fr", "\\\"", "NEGATIVE")]
    df = spark.createDataFrame(rows, "source_location string, lang string, main string, sentiment string")
    path = os.path.join(tmp_dir, "messages")
    sinks.write_quoted_csv(df, path)
    back = sinks.read_quoted_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_very_long_count_lines_parse(spark):
    place = "y" * 50_000
    lines = [("tweets_sentiments_given_en_may.csv", 1, f'"{place}","POSITIVE","3"'),
             ("tweets_sentiments_bayes_fr_may.csv", 2, f'"{place},",NEGATIVE,4')]
    found = parse_count_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert sorted((r.source_location, r["count"]) for r in found) == [(place, 3), (place + ",", 4)]
