import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stimmung.operators import features as FT
from stimmung.operators import naive_bayes as NB
from stimmung.operators.model_search import ALPHAS, MAX_NS, ModelSearch, held_out_flag

FILLER = ["alpa", "bero", "cimu", "dova", "enko", "fari", "golu", "hemi"]


def made_up_posts(seed=11, per_lang=34):
    """Invented training posts: a cue word per class plus random filler; a few are empty."""
    rnd = random.Random(seed)
    rows = []
    key = 0
    for lang in ("fr", "de"):
        for i in range(per_lang):
            label = "POSITIVE" if i % 3 else "NEGATIVE"
            cue = {"POSITIVE": "super", "NEGATIVE": "mauvais"}[label]
            words = [rnd.choice(FILLER) for _ in range(rnd.randint(0, 6))]
            if i % 11 != 5:
                words.insert(rnd.randint(0, len(words)), cue if rnd.random() < 0.85 else rnd.choice(["super", "mauvais"]))
            if i % 17 == 3:
                words = []
            rows.append((key, 0, f"id{key}", f"f{key % 4}", lang, label, words))
            key += 1
    return rows


SCHEMA = "pf long, pr long, _id string, file_name string, lang string, label string, terms array<string>"


def grams(terms, max_n):
    return [" ".join(terms[i:i + n]) for n in range(1, max_n + 1) for i in range(len(terms) - n + 1)]


def brute_fit(train, max_n, use_idf, alpha):
    docs = [(Counter(grams(t, max_n)), label) for t, label in train]
    n_docs = len(docs)
    df = Counter(g for d, _ in docs for g in d)
    idf = {g: (math.log((1 + n_docs) / (1 + df[g])) + 1) if use_idf else 1.0 for g in df}
    s = {"POSITIVE": Counter(), "NEGATIVE": Counter()}
    for d, label in docs:
        w = {g: tf * idf[g] for g, tf in d.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for g, v in w.items():
            s[label][g] += v / norm
    sizes = Counter(label for _, label in docs)
    prior = {c: math.log(sizes[c] / n_docs) if sizes[c] else -1e300 for c in s}
    return {"idf": idf, "s": s, "sc": {c: sum(s[c].values()) for c in s}, "v": len(df), "prior": prior,
            "alpha": alpha, "max_n": max_n}


def brute_predict(m, terms):
    d = Counter(g for g in grams(terms, m["max_n"]) if g in m["idf"])
    w = {g: tf * m["idf"][g] for g, tf in d.items()}
    norm = math.sqrt(sum(v * v for v in w.values())) or 1.0
    score = {}
    for c in ("POSITIVE", "NEGATIVE"):
        score[c] = m["prior"][c] + sum(
            (v / norm) * math.log((m["s"][c][g] + m["alpha"]) / (m["sc"][c] + m["alpha"] * m["v"])) for g, v in w.items())
    return "POSITIVE" if score["POSITIVE"] - score["NEGATIVE"] > 1e-9 else "NEGATIVE"


def test_held_out_flag_matches_md5(spark):
    ids = [f"7000000000000{i:05d}" for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "_id string")
    got = {r._id: r.t for r in df.select("_id", held_out_flag(F.col("_id")).alias("t")).collect()}
    for i in ids:
        assert got[i] == (int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10 == 0)


def test_multinomial_matches_brute_force(spark):
    rows = [r for r in made_up_posts() if r[6]]
    df = spark.createDataFrame(rows, SCHEMA)
    model = NB.fit_multinomial(FT.unit_weights(df, ["lang", "label"]), df, alpha=1.0)
    got = {(r.lang, r.label, r.term): (r.log_prob, r.log_prior) for r in model.collect()}
    for lang in ("fr", "de"):
        m = brute_fit([(r[6], r[5]) for r in rows if r[4] == lang], 1, False, 1.0)
        for c in ("POSITIVE", "NEGATIVE"):
            for g in m["idf"]:
                lp = math.log((m["s"][c][g] + 1) / (m["sc"][c] + m["v"]))
                assert got[(lang, c, g)][0] == pytest.approx(lp, abs=1e-9)
                assert got[(lang, c, g)][1] == pytest.approx(m["prior"][c], abs=1e-12)
    assert len(got) == 2 * sum(len(brute_fit([(r[6], r[5]) for r in rows if r[4] == lang], 1, False, 1)["idf"])
                               for lang in ("fr", "de"))


def test_bernoulli_matches_brute_force(spark):
    rows = [r for r in made_up_posts(5) if r[6]]
    df = spark.createDataFrame(rows, SCHEMA)
    pres = df.select("pf", "pr", "lang", "label", F.explode(F.array_distinct("terms")).alias("term"))
    model = NB.fit_bernoulli(pres, df)
    new = spark.createDataFrame([(1000, 0, "fr", ["super", "alpa"]), (1001, 0, "de", ["mauvais"]),
                                 (1002, 0, "fr", ["inconnu"])], "pf long, pr long, lang string, terms array<string>")
    pred = {r.pf: r.predicted for r in NB.predict_bernoulli(new, model, ["pf", "pr", "lang"]).collect()}
    assert set(pred) == {1000, 1001, 1002} and pred[1002] is None
    for pf, lang, terms in [(1000, "fr", ["super", "alpa"]), (1001, "de", ["mauvais"])]:
        lab = [(set(r[6]), r[5]) for r in rows if r[4] == lang]
        vocab = set().union(*[t for t, _ in lab])
        n = Counter(c for _, c in lab)
        score = {}
        for c in ("POSITIVE", "NEGATIVE"):
            s = math.log((n[c] + 0.5) / (len(lab) + 1))
            for t in vocab:
                p = (sum(1 for ts, cc in lab if cc == c and t in ts) + 0.5) / (n[c] + 1)
                s += math.log(p) if t in terms else math.log(1 - p)
            score[c] = s
        assert pred[pf] == ("POSITIVE" if score["POSITIVE"] - score["NEGATIVE"] > 1e-9 else "NEGATIVE")


def test_grid_search_matches_brute_force(spark):
    rows = made_up_posts()
    search = ModelSearch(spark.createDataFrame(rows, SCHEMA))
    folds = {(r.pf, r.pr): r.fold for r in search.train.select("pf", "pr", "fold").collect()}
    # stratified: fold sizes per class differ by at most one
    for lang in ("fr", "de"):
        for c in ("POSITIVE", "NEGATIVE"):
            sizes = Counter(folds[(r[0], r[1])] for r in rows if r[4] == lang and r[5] == c)
            assert max(sizes.values()) - min(sizes.values()) <= 1
    scores = {(r.lang, r.max_n, r.use_idf, r.alpha): r for r in search.grid_scores.collect()}
    assert len(scores) == 2 * len(MAX_NS) * 2 * len(ALPHAS)
    for lang in ("fr", "de"):
        posts = [(r[6], r[5], folds[(r[0], r[1])]) for r in rows if r[4] == lang]
        best = None
        for max_n in MAX_NS:
            for use_idf in (False, True):
                for alpha in ALPHAS:
                    accs = []
                    for f in range(5):
                        m = brute_fit([(t, c) for t, c, k in posts if k != f], max_n, use_idf, alpha)
                        held = [(t, c) for t, c, k in posts if k == f]
                        accs.append(sum(brute_predict(m, t) == c for t, c in held) / len(held))
                    cv = sum(accs) / len(accs)
                    r = scores[(lang, max_n, use_idf, alpha)]
                    assert r.cv_accuracy == pytest.approx(cv, abs=1e-9)
                    assert r.fold_min == pytest.approx(min(accs)) and r.fold_max == pytest.approx(max(accs))
                    if best is None or round(cv, 12) > round(best[0], 12):
                        best = (cv, max_n, use_idf, alpha)
        top = [r for r in scores.values() if r.lang == lang and r.rank == 1][0]
        assert (top.max_n, top.use_idf, top.alpha) == best[1:]
        # the refitted model predicts new posts as a brute-force refit does
        m = brute_fit([(t, c) for t, c, _ in posts], best[1], best[2], best[3])
        new_terms = [["super"], ["mauvais", "alpa"], ["alpa", "bero", "super"], [], ["inconnu"]]
        new = spark.createDataFrame([(5000 + i, 0, lang, t) for i, t in enumerate(new_terms)],
                                    "pf long, pr long, lang string, terms array<string>")
        got = {r.pf: (r.predicted, r.known) for r in search.model.predict(new).collect()}
        for i, t in enumerate(new_terms):
            assert got[5000 + i][0] == brute_predict(m, t)
            assert got[5000 + i][1] == any(w in m["idf"] for w in t)
