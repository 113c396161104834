"""Repeated passages, phrases and whitening against plain Python versions, on small and odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stimmung.llm.collocations import mine_phrases
from stimmung.llm.repeated_passages import cut_repeats, lcp_intervals
from stimmung.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten_embeddings


def _texts():
    """Made-up texts: shared passages, copies, periodic and very short ones, null and empty."""
    draw = random.Random(5)
    words = ["lau", "weg", "été", "nuit", "ofen", "bahn", "ciel", "ort", "zug"]

    def some(n):
        return " ".join(draw.choice(words) for _ in range(n))

    notice, copy = some(25), some(120)
    texts = [f"{some(20)} {notice} {some(30)}" for _ in range(12)]
    return [*texts, copy, copy, copy[7:300], "ha " * 300, notice[:60], None, "", "x"]


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


@pytest.mark.parametrize("crowd", [100_000, 1])
@pytest.mark.parametrize("length", [50, 100])
def test_repeats_are_cut_as_in_a_plain_count_of_all_strings(spark, length, crowd):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in cut_repeats(docs, length=length, crowd=crowd).collect()}
    assert got == dict(enumerate(_without_repeats(texts, length)))


def test_repeated_rows_and_missing_ids_are_texts_of_their_own(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(250))
    rows = [(1, text), (1, text), (None, "q" + text[:90]), (None, None)]
    got = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=80).collect()
    assert sorted(len(r["kept"]) for r in got) == [0, 0, 0, 1]
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_interval_tree_lists_inner_intervals_first():
    assert list(lcp_intervals([3, 5, 3, 0, 2])) == [(1, 2, 5), (0, 3, 3), (4, 5, 2)]


def _phrases(rows, least, covered, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    found[lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, counts in found.items():
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in common.items():
            longer = [b for q, b in common.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= covered * a for b in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["le", "La", "bahn", "hof", "été", "«", "of"]
    rows = [(draw.choice(["fr", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "\t ", ", ", ".\n"])
                                                    for _ in range(draw.randint(1, 60)))) for _ in range(60)]
    rows += [("fr", None), ("fr", ""), ("de", " \t .")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = mine_phrases(docs, least_count=5, top=40)
    assert sorted(map(tuple, got.collect())) == _phrases(rows, 5, 80, 40)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_whitening_equals_an_eigenvalue_solver(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(80, 5)) * [3, 2, 1, 0.5, 0.2]
    rows = [(i, [float(np.float32(x)) for x in v], 7) for i, v in enumerate(vectors)]
    odd = [(100, None, 7), (101, [1.0, None, 1.0, 1.0, 1.0], 7), (102, [float("nan")] * 5, 7), (103, [float("inf")] * 5, 7),
           (104, [1.0], 7), (105, [], 7)]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<float>, component int")
    got = whiten_embeddings(table).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 81 * 4 and set(got["n"]) == {80} and got["identity_error"].max() < 1e-9
    x = np.floor(256 * np.array([r[1] for r in rows]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    mine = got.drop_duplicates(["vec_id", "component"])
    for k in range(4):
        column = mine[mine["component"] == k + 1]["whitened"].to_numpy()
        assert np.allclose(column * np.sign(column[0] * want[0, k]), want[:, k], atol=1e-9)
    whole = x.astype(int)
    exact = ((80 * whole - whole.sum(0)) ** 2).sum(1)
    assert [int(d) for d in mine[mine["component"] == 1]["deviation"]] == exact.tolist()


def test_whitening_without_variance_is_empty(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(table).count() == 0
    assert whiten_embeddings(table.limit(0)).count() == 0


def test_jacobi_on_the_factor_of_a_matrix_of_lower_rank():
    half = np.random.default_rng(1).normal(size=(9, 4))
    turned = orthogonal_columns(pivoted_cholesky(half @ half.T))
    assert turned.shape == (9, 4) and np.allclose(turned @ turned.T, half @ half.T)
    assert np.allclose(turned.T @ turned, np.diag((turned * turned).sum(0)), atol=1e-10)
