"""Raw lines with faults, all made up for the test."""

from stimmung.plans.intake import take_in_lines

APRIL, LATE, NEWS = ("april/harvest_twitter_data_01-04_0.json", "may/harvest_twitter_data_30-04_0.json",
                     "april/harvest_news_data_02-04_0.json")


def test_broken_lines_are_set_aside_and_undeclared_fields_kept(spark, tmp_dir):
    rows = [
        ("twitter", APRIL, '{"_id":"1","_source":{"lang":"fr","main":"a"}}'),
        ("twitter", APRIL, '{"_id":"2","_source":{"lang":"fr","main":"a'),
        ("twitter", APRIL, ""), ("twitter", LATE, None), ("twitter", LATE, "17"),
        ("twitter", LATE, '{"_id":"3","_source":{"lang":"de","place":{"code":8000,"near":{"lake":true}}},"seen":[1]}'),
        ("twitter", APRIL, '{"_id":"4","_source":{"place":{"code":"8000"},"tags":["x"]}}'),
        ("news", NEWS, '{"_id":"n","_source":{"tags":["x"],"main":"b"}}'),
        ("news", NEWS, '{"_id":"m"}'),
    ]
    lines = spark.createDataFrame(rows, "source string, file_name string, line string")
    got = {tuple(r) for r in take_in_lines(lines, f"{tmp_dir}/in").collect()}
    assert got == {
        ("twitter", "broken", None, None, 4, 2),
        ("twitter", "undeclared", "_source.place.code", "number", 1, 1),
        ("twitter", "undeclared", "_source.place.code", "string", 1, 1),
        ("twitter", "undeclared", "_source.place.near.lake", "boolean", 1, 1),
        ("twitter", "undeclared", "_source.tags", "array", 1, 1),
        ("twitter", "undeclared", "seen", "array", 1, 1),
        ("news", "undeclared", "_source.main", "string", 1, 1),
    }
    posts = spark.read.parquet(f"{tmp_dir}/in/posts")
    assert {(r["source"], r["month_num"], r["id"], r["lang"]) for r in posts.collect()} == {
        ("twitter", 4, "1", "fr"), ("twitter", 4, "3", "de"), ("twitter", 4, "4", None), ("news", 4, "n", None), ("news", 4, "m", None)}
    assert spark.read.parquet(f"{tmp_dir}/in/quarantine").count() == 4


def test_no_lines_give_an_empty_report(spark, tmp_dir):
    lines = spark.createDataFrame([], "source string, file_name string, line string")
    assert take_in_lines(lines, f"{tmp_dir}/in").count() == 0
