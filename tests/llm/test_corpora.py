"""Operators that compare documents, conversations and sources. All texts and chat turns are made up."""

import random

import pytest

import corpus_pipeline
from stimmung.llm import near_duplicates
from stimmung.llm.chat_logs import collapse_snapshots, render_conversations
from stimmung.llm.components import connected_components
from stimmung.llm.near_duplicates import near_duplicate_groups
from stimmung.llm.source_mixing import mix_sources, repeat_documents


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
    return " ".join(words)


def groups_by_hand(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (find(i), len(s)) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = {900: None, 901: "", 902: " \n", 903: "Short", 904: "short", 905: "a b"}
    for family in range(6):
        base = [f"w{rng.randrange(3_000)}" for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(40):
            texts[rng.randrange(100_000) * 10 + family] = edited(rng, base, rng.choice([0, 0, 1, 2, 3, 5, 9]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "Short", "x"), (903, "Short", "x")],
                                 "doc_id long, text string, component_id string")
    expected = groups_by_hand(texts, words, percent)
    rows = near_duplicate_groups(docs, words=words, percent=percent).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == expected[row.doc_id]
            assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_of_one_id_share_a_group(spark):
    docs = spark.createDataFrame([(5, "one text of five words"), (5, "quite another text than that"), (1, "one text of five words"),
                                  (9, "quite another text than that"), (7, "nothing like the other texts")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(1, 1), (5, 1), (9, 1), (7, 7)}


def test_excerpts_of_one_text_are_not_all_compared(spark, monkeypatch):
    """Excerpts that overlap by a third share a hub, the whole text, but are not verified pair by pair."""
    compared = []
    pairs_of = near_duplicates._remaining_pairs

    def counting(*args):
        found = pairs_of(*args)
        compared.append(found.count())
        return found
    monkeypatch.setattr(near_duplicates, "_remaining_pairs", counting)
    words = [f"w{i}" for i in range(6_000)]
    for parts in (60, 120):
        size = 6_000 * 3 // (2 * parts)
        rows = [(k + 1, " ".join(words[k * 6_000 // parts:][:size])) for k in range(parts)] + [(0, " ".join(words))]
        got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), bands=200, band_rows=1)
        assert got.filter("kept").count() == parts + 1
    assert compared[1] <= 2.5 * max(compared[0], 60)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7), (1, None), (3, 2), (2, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 300 for i in [*range(300, 340), 500]}, 2: 2, 3: 2}


def test_snapshots_collapse_into_the_longest(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (2, 2, "user", "c"),
             (3, 0, "user", "a"), (4, 0, "user", "z"), (5, 0, "user", "z"), (6, None, None, None), (None, 1, "user", "lost"),
             (2, 0, "user", "a"), (7, 0, "user", "b"), (7, 1, "user", "a <|user|>")]
    long = [(8, k, "user", str(k)) for k in range(700)] + [(9, k, "user", str(k)) for k in range(300)]
    table = spark.createDataFrame(turns + long, "conv_id long, turn long, role string, text string")
    kept = collapse_snapshots(table)
    rows = render_conversations(kept).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.n_turns) for r in rows] == [(2, 3), (4, 1), (6, 1), (7, 2), (8, 700)]
    parts = render_conversations(kept, part_turns=256).filter("conv_id = 8").orderBy("part").collect()
    assert [r.n_turns for r in parts] == [256, 256, 188] and "".join(r.text for r in parts) == rows[4].text
    assert rows[0].text == "<|user|>\na\n<|assistant|>\nb\n<|user|>\nc\n"
    assert rows[3].text.endswith("a < |user|>\n")
    assert render_conversations(collapse_snapshots(table.limit(0))).count() == 0


def test_mixture_targets(spark):
    rows = [(i, "w " * (1 + i % 50), ("big", "mid", "tiny", None)[(i % 100 > 60) + (i % 100 > 90) + (i % 100 > 97)]) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    weights = dict(zip(("big", "mid", "tiny", None), (5, 2, 1, 5), strict=True))
    total, targets, left = 1.5 * sum(sizes.values()), {}, dict(weights)
    while True:  # hand out shares, fix the sources that are full, and share the rest again
        share = (total - sum(targets.values())) / sum(left.values())
        full = [s for s, w in left.items() if share * w > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        left = {s: w for s, w in left.items() if s not in full}
    targets |= {s: share * w for s, w in left.items()}
    found = mix_sources(docs).collect()
    by_id = {r.doc_id: r for r in found}
    taken = {s: 0 for s in sizes}
    for i, text, source in rows:
        row = by_id[i]
        assert row.size == len(text.split()) and row.taken <= 2 * row.size
        assert (row.source_size, round(row.target, 4)) == (sizes[source], round(targets[source], 4))
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] for s in sizes)
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())
    assert repeat_documents(docs).count() == sum(r.taken // r.size for r in found)
    assert mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (None, "", None)], "doc_id long, text string, source string")
    assert {r.taken for r in mix_sources(blank).collect()} == {0}


def test_pipeline_keeps_clean_documents_and_columns(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("leaks", corpus_pipeline.F.lit("clash"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, tables_dir).cache()
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables_dir).count() == 0
