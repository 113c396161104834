"""Post cleaning against plain Python, with word lists of any size. All posts and words are made up for the tests."""

from stimmung.operators import text as TX

KEEP = ["post", "lang"]
POSTS = [(1, "fr", "Le lac le #Lac @moi x http://a.ch/b chantons"), (2, "de", "der ## Häuser Häuser"), (3, "fr", None),
         (4, "fr", "le der"), (5, "fr", "  "), (6, "de", "ab " * 3000 + "z" * 5000)]
RULES = [("fr", "ons", "er", 3), ("fr", "s", "", 2), ("de", "er", "", 3), ("de", "user", "us", 2), ("de", "r", None, 9)]


def frames(spark):
    posts = spark.createDataFrame(POSTS, "post int, lang string, main string")
    words = spark.createDataFrame([("fr", "le"), ("de", "der"), ("en", "lac")], "lang string, word string")
    rules = spark.createDataFrame(RULES, "lang string, suffix string, replacement string, min_stem int")
    return posts, TX.stop_words(words), rules


def test_cleaning_keeps_every_post_and_its_order(spark):
    posts, words, rules = frames(spark)
    stems = TX.rule_stems(TX.word_counts(posts, words).select("lang", "word"), rules)
    got = {r.post: (r.tokens, r.stems, r.text) for r in TX.clean_posts(posts, words, stems, KEEP).collect()}
    assert got[1] == (["Le", "lac", "#Lac", "chantons"], ["le", "lac", "lac", "chanter"], "le lac lac chanter")
    assert got[2] == (["##", "Häuser", "Häuser"], ["häus", "häus"], "häus häus")
    assert got[3] == got[4] == got[5] == ([], [], "")
    assert got[6][1] == ["ab"] * 3000 + ["z" * 5000]
    assert {r.post: r.tokens for r in TX.filter_tokens(posts, words, KEEP).collect()} == {k: v[0] for k, v in got.items()}


def test_a_stem_table_takes_the_place_of_rules(spark):
    posts, words, _ = frames(spark)
    stems = spark.createDataFrame([("fr", "lac", "l"), ("de", "lac", "no"), ("fr", "le", "")], "lang string, word string, stem string")
    got = {r.post: r.stems for r in TX.clean_posts(posts, words, stems, KEEP).collect()}
    assert got[1] == ["l", "l", "chantons"] and got[2] == ["häuser", "häuser"]


def test_word_lists_of_any_size(spark):
    posts, _, _ = frames(spark)
    many = spark.range(150_000).selectExpr("concat('mot', id) token").unionByName(spark.createDataFrame([("lac",)], "token string"))
    got = {r.post: r.tokens for r in TX.filter_tokens(posts, many, KEEP).collect()}
    assert got[1] == ["Le", "le", "#Lac", "chantons"]


def test_cleaning_by_rules_shuffles_no_words(spark):
    posts, words, rules = frames(spark)
    stems = TX.rule_stems(TX.word_counts(posts, words).select("lang", "word"), rules)
    by_rules = TX.clean_by_rules(posts, words, rules, KEEP)
    assert sorted(by_rules.collect()) == sorted(TX.clean_posts(posts, words, stems, KEEP).collect())
    assert by_rules._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1  # the posts, joined with nothing
