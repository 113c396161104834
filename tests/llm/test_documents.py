"""Operators that judge one document at a time, against plain Python versions. All texts, addresses and
numbers are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stimmung.llm.decontamination import BenchmarkIndex, find_leaks
from stimmung.llm.languages import identify_languages, learn_languages
from stimmung.llm.personal_data import find_personal_data, redact_personal_data
from stimmung.llm.quality_classifier import learn_quality, score_quality
from stimmung.llm.quality_rules import apply_quality_rules, learn_rules, text_statistics
from stimmung.llm.token_counts import count_tokens, default_vocabulary
from stimmung.llm.toxicity import learn_toxicity, score_toxicity
from stimmung.llm.training_rows import held_out, training_rows, training_rows_per_label

ODD = [
    None, "", " \n\t", "one", "Ünïcode — «wörds» 日本語 😀 é", "a b c a b c\nx\n\nx\n  x", "##$ %% | <a> &&", "z" * 30_000,
    "to be or not to be " * 400, "\x0b\x0cword\x1f   end", "ok\r\nok\r\n", "don't WE'LL <|endoftext|>x ΑΣ",
    "mail a.b@c-d.org, a@b.c_d@e.f and x@y; 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255",
    "4111 1111 1111 1111, 4111111111111112, +1 (017) 555-7713 +1 2", "GB82 WEST 1234 5698 7654 32 call 017 555 7713",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", "row") for i, t in enumerate(ODD)] + [(3, "one", "clash", "row"), (None, "null id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def spans_by_hand(text):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data_equals_plain_patterns(odd_docs, no_docs):
    for row in find_personal_data(odd_docs).filter("doc_id is not null").collect():
        expected = spans_by_hand(ODD[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k) for s in expected) for k in ("email", "ip", "card", "phone")]
        assert row.spans.startswith(",".join(expected))
    assert find_personal_data(no_docs).count() == 0


def test_redaction_replaces_confirmed_spans_only(odd_docs):
    texts = {r.doc_id: r.text for r in redact_personal_data(odd_docs).collect()}
    assert texts[0] is None and texts[1] == "" and texts[5] == ODD[5]
    assert texts[12] == "mail [EMAIL], [EMAIL][EMAIL] and x@y; [IP].[IP] 256.1.1.1 [IP]"
    assert texts[13] == "[CARD], 4111111111111112, [PHONE] +1 2"
    assert texts[14] == "[IBAN] call [LOCAL]"


def test_account_numbers_before_capitals_and_each_other(spark):
    first, second = "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"
    texts = {f"{first} BIC: X": "[IBAN] BIC: X", f"{first} BANK OF X.": "[IBAN] BANK OF X.", f"{first}.": "[IBAN].",
             f"{first.replace(' ', '')} 100 EUR": "[IBAN] 100 EUR", f"{first} {second} {first} OK": "[IBAN] [IBAN] [IBAN] OK",
             "AT61 1904 3002 3457 3202 BIC": "AT61 1904 3002 3457 3202 BIC",
             "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_personal_data(docs).orderBy("doc_id").collect()] == list(texts.values())
    spans = [r.spans for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert spans[0] == spans[1] == spans[2] == "iban:0:24" and spans[3] == "iban:0:20"
    assert spans[4] == "iban:0:24,iban:25:52,iban:53:77" and spans[5] == ""


def test_context_reaches_over_earlier_matches(spark):
    far = "x" * 40
    texts = {"call 017 555 7713 or 017 555 7714": "call [LOCAL] or [LOCAL]", "call 017 555 7713, 017 555 7714, 017 555 7715": "call [LOCAL], [LOCAL], [LOCAL]",
             f"call 017 555 7713 {far} 017 555 7714": f"call [LOCAL] {far} 017 555 7714", "017 555 7713 or 017 555 7714": "017 555 7713 or 017 555 7714"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_personal_data(docs).orderBy("doc_id").collect()] == list(texts.values())
    spans = [r.spans for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert spans == ["local:5:17,local:21:33", "local:5:17,local:19:31,local:33:45", "local:5:17", ""]


def test_many_spans_in_one_text(spark):
    text = "é a@b.co " * 2_000
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.spans == ",".join(spans_by_hand(text)) and row.n_email == 2_000


def test_token_counts_equal_the_library(odd_docs, no_docs):
    path = default_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(odd_docs, path).filter("doc_id is not null").collect():
        text = ODD[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 2048)
    assert count_tokens(no_docs, path).count() == 0


def test_statistics_equal_plain_counting(odd_docs, no_docs):
    for row in text_statistics(odd_docs).filter("doc_id is not null").collect():
        text = ODD[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert text_statistics(no_docs).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: bad ones are full of symbols, toxic ones hold an insult, languages differ in words."""
    rows = []
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        words = [f"{('mor', 'lun')[i % 2]}{chr(97 + (i * k) % 26)}{('ta', 'vik')[i % 2]}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
        bad, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            words[i % 50] = "blockhead"
        rows.append((i, " ".join(w + "%%" * bad for w in words), lang, int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def held_out_share_right(scored, labelled, label, value):
    rows = scored.filter("held_out").join(labelled.select("doc_id", F.col(label).alias("truth")), "doc_id")
    return rows.agg(F.avg((F.col(value) == F.col("truth")).cast("double"))).first()[0]


def test_hold_out_and_training_rows(labelled):
    drawn = training_rows(labelled, labelled, "toxic", 100, values=(0, 1))
    ids = sorted(r.doc_id for r in drawn.collect())
    assert len(ids) == 100 and all(zlib.crc32(str(i).encode()) % 3 != 1 for i in ids)
    assert ids == sorted(r.doc_id for r in training_rows(labelled.repartition(5), labelled, "toxic", 100).collect())
    flagged = {r.doc_id for r in labelled.filter(held_out()).collect()}
    assert flagged == {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}


def test_quality_classifier(labelled, odd_docs, no_docs):
    model = learn_quality(training_rows(labelled, labelled, "quality", 500))
    assert held_out_share_right(score_quality(labelled, model), labelled, "quality", "predicted") > 0.97
    assert score_quality(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    nothing = learn_quality(no_docs.select("doc_id", "text", F.lit(1).alias("label")))
    assert {r.score for r in score_quality(odd_docs, nothing).collect()} == {0.5}


def test_toxicity_adds_up_the_weights_of_distinct_ngrams(spark, labelled):
    """Words without common n-grams add their parts to the intercept, each once however often it stands in the text."""
    model = learn_toxicity(training_rows(labelled, labelled, "toxic", 500))
    insult, other = "blockhead", labelled.filter("toxic = 0 and quality = 1").first().text.split()[0]
    texts = ["", insult, other, f"{insult} {other}", f"{other} {insult.upper()} {other} {insult}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    margin = [math.log(score[i] / (1 - score[i])) for i in range(len(texts))]
    assert margin[0] == pytest.approx(model.intercept) and margin[1] != pytest.approx(margin[0])
    assert margin[3] == pytest.approx(margin[1] + margin[2] - margin[0]) == margin[4]


def test_toxicity_classifier(labelled, odd_docs, no_docs):
    model = learn_toxicity(training_rows(labelled, labelled, "toxic", 500))
    assert held_out_share_right(score_toxicity(labelled, model), labelled, "toxic", "predicted") > 0.97
    assert score_toxicity(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    nothing = learn_toxicity(no_docs.select("doc_id", "text", F.lit(1).alias("label")))
    assert score_toxicity(odd_docs, nothing).count() == odd_docs.count()


def test_quality_rules(labelled, odd_docs):
    rules = learn_rules(text_statistics(training_rows(labelled, labelled, "quality", 500), carry=("label",)))
    assert rules
    judged = apply_quality_rules(labelled, rules).withColumn("held_out", held_out()).withColumn("kept", F.col("kept").cast("int"))
    assert held_out_share_right(judged, labelled, "quality", "kept") == 1.0
    found = {r.doc_id: (r.base_failed, r.kept) for r in apply_quality_rules(odd_docs, []).collect()}
    assert found[0] == found[1] == found[8] == (True, False)


def test_languages(labelled, odd_docs, no_docs):
    model = learn_languages(training_rows(labelled, labelled, "lang", 500))
    assert held_out_share_right(identify_languages(labelled, model), labelled, "lang", "lang_pred") == 1.0
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd_docs, model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0)
    assert found[4][0] in ("aa", "bb") and 0 <= found[4][1] <= 1
    nothing = learn_languages(no_docs.select("doc_id", "text", F.lit("aa").alias("label")))
    assert {r.lang_pred for r in identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark, labelled):
    rare = spark.createDataFrame([(i, " ".join(f"zyq{chr(97 + (i + k) % 26)}esh" for k in range(60)), "cc") for i in range(1_000, 1_012)],
                                 "doc_id long, text string, lang string")
    docs = labelled.select("doc_id", "text", "lang").union(rare)
    drawn = training_rows_per_label(docs, "lang", 50).cache()
    teaching = {r.lang: r["count"] for r in docs.filter(~held_out()).groupBy("lang").count().collect()}
    assert {(r.label, r.label_rows) for r in drawn.collect()} == set(teaching.items())
    counts = {r.label: r["count"] for r in drawn.groupBy("label").count().collect()}
    assert counts["cc"] == teaching["cc"] and 25 < counts["aa"] < 80 and 25 < counts["bb"] < 80
    model = learn_languages(drawn)
    assert [round(float(p), 6) for p in model.prior] == [
        round(math.log(teaching[lang] / sum(teaching.values())), 6) for lang in ("aa", "bb", "cc")]
    assert held_out_share_right(identify_languages(docs, model), docs, "lang", "lang_pred") == 1.0


def test_benchmark_search_equals_scoring_every_item():
    texts = [" ".join(f"w{chr(97 + (i * k * k + k) % 26)}" for k in range(3 + i % 9)) for i in range(300)]
    index = BenchmarkIndex(list(range(300)), texts, [""] * 300)
    for first in range(len(index.terms)):
        terms = [t for t in range(first, len(index.terms), 2)]
        scores = Counter()
        for t in terms:
            scores.update(dict(zip(*index.postings[t], strict=True)))
        assert {i for i, _ in index.search(terms, 0.5)} == {i for i, s in scores.items() if s >= 0.5}


def test_leaks_need_question_and_answer(spark, odd_docs):
    item = "which river runs past the old mill town the quiet water of the lower brenn valley"
    filler = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(500))
    docs = spark.createDataFrame([
        (1, f"{filler} {item.upper()}! {filler}"), (2, filler), (3, f"{filler} {' '.join(item.split()[:8])} {filler}"),
        (4, item), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in find_leaks(docs, benchmark).collect()}
    assert found == {1: [7], 2: [], 3: [], 4: [7], 5: []}
    assert find_leaks(odd_docs, benchmark.limit(0), carry=("score",)).filter("size(leaks) = 0").count() == odd_docs.count()


def test_leaks_are_found_in_any_case(spark):
    items = ["où l'été éclaire la forêt gelée près du château abîmé", "größe straße fuß gruß müßig süße soße ägypten",
             "ένας μικρός ποταμός περνά δίπλα στους παλιούς μύλους"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i + 10 * k, t) for i, item in enumerate(items) for k, t in enumerate((item, item.upper(), item.title()))],
                                 "doc_id long, text string")
    for asked, given in ((docs, benchmark), (docs, benchmark.withColumn("text", F.upper("text")))):
        assert {r.doc_id: [m.item_id for m in r.leaks] for r in find_leaks(asked, given).collect()} == {
            i + 10 * k: [i] for i in range(3) for k in range(3)}


def test_leaks_of_short_questions_and_answers(spark):
    docs = spark.createDataFrame([
        (1, "so what is the capital of france? it is paris, of course"), (2, "so what is the capital of france? nobody knows"),
        (3, "name the longest river: the brenn valley stream"), (4, "why? because"), (5, "stream of the brenn"), (6, "brenn")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of France?", "Paris"), (2, "Name the longest river", "Brenn valley"),
                                       (3, "Why?", "Because")], "item_id long, text string, answer string")
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in find_leaks(docs, benchmark, answer_col="answer").collect()}
    assert found == {1: [1], 2: [], 3: [2], 4: [3], 5: [], 6: []}
    halves = spark.createDataFrame([(1, "the brenn valley stream"), (2, "why because")], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in find_leaks(docs, halves).collect()}
    assert found == {1: [], 2: [], 3: [1], 4: [2], 5: [], 6: []}


def test_typographic_marks_hide_no_leak(spark):
    texts = ["the capital of france is “Paris”", "the capital of france is —Paris—", "the capital of france is „Lyon“"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "«The capital of France is…»", "‘Paris’")], "item_id long, text string, answer string")
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in find_leaks(docs, benchmark, answer_col="answer").collect()}
    assert found == {0: [1], 1: [1], 2: []}


def test_leaks_do_not_depend_on_the_number_of_indexes_and_none_is_missed(spark):
    def word(k):
        return "".join(chr(97 + k // 26 ** i % 26) for i in range(3)) + "o"

    items = [[word((i * 37 + k * k * 11) % 700) for k in range(12 + i % 9)] for i in range(120)]
    texts = []
    for i in range(90):
        leaked = [w if (i + k) % 11 else "changed" for k, w in enumerate(items[i])]
        texts.append(" ".join([*(word(900 + (i + k) % 300) for k in range(40)), *leaked, *items[(i + 50) % 120][:i % 12]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")

    def leaks(items_per_index):
        rows = find_leaks(docs, benchmark, items_per_index=items_per_index).collect()
        return {(r.doc_id, m[0]): [round(x, 9) for x in m[1:]] for r in rows for m in r.leaks}

    assert leaks(1_000) == leaks(15)

    def runs(words):
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)}

    def repeated(text, item):
        half, held = -(-len(item) // 2), runs(text.split())
        return all(len(runs(side) & held) >= 0.5 * len(runs(side)) for side in (item[:half], item[half:]))

    found = set(leaks(1_000))
    wanted = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if repeated(text, item)}
    assert wanted and wanted <= found


def test_languages_learn_each_row_once_and_score_the_words_they_learned(spark):
    docs = spark.createDataFrame([(2, "l’eau «haus» —mot—", "fr")] * 30, "doc_id long, text string, lang string")
    rows = training_rows_per_label(docs, "lang", 1_000)
    assert rows.count() == (0 if zlib.crc32(b"2") % 3 == 1 else 30)
    both = docs.union(spark.createDataFrame([(2, "das boot", "de")] * 30, docs.schema))
    model = learn_languages(both.select("doc_id", "text", F.col("lang").alias("label")))
    plain = spark.createDataFrame([(1, "l eau haus mot"), (2, "l’eau «haus» —mot—"), (3, "’—»")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(plain, model).collect()}
    assert found[1] == found[2] and found[1][0] == "fr" and found[3] == ("und", 0.0)


def test_vocabularies_are_found_by_environment():
    assert os.path.dirname(default_vocabulary("x.json")) == os.environ["TOKENIZER_DIR"].rstrip("/")
