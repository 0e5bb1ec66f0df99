"""Mixing sources, against plain Python on small made-up tables."""

import pytest

import brute_force as plain
from marginscope.llm import mixing

WEIGHTS = (3, 1, 2)


def _taken_by_source(rows, docs):
    source_of = {r.doc_id: r.source for r in docs.collect()}
    taken: dict = {}
    for r in rows:
        taken.setdefault(source_of[r.doc_id], []).append(r)
    return taken


def test_targets_are_met_to_the_word(spark):
    sizes = {"a": [500] * 3, "b": [40] * 50, "C": [9, 0, 1], "é": [7000], None: [3, 200, 60], "z": [None, 0]}
    rows = [(s, None if n is None else "w " * n) for s, of_source in sizes.items() for n in of_source]
    docs = spark.createDataFrame([(k, s, t, 0.5) for k, (s, t) in enumerate(rows)], "doc_id long, source string, text string, target double").repartition(3)
    got = mixing.allot(docs, WEIGHTS, share=1.5).collect()
    assert len(got) == len(rows)
    total = {s: sum(n or 0 for n in of_source) for s, of_source in sizes.items()}
    want = plain.targets(total, WEIGHTS, 1.5, 2)
    for source, found in _taken_by_source(got, docs).items():
        assert {r.source_size for r in found} == {total[source]}
        assert all(r.target == pytest.approx(want[source]) for r in found)
        assert sum(r.taken for r in found) == round(want[source])
        assert all(r.size * (want[source] // max(total[source], 1)) <= r.taken <= 2 * r.size for r in found)
        partial = [r for r in found if r.size and r.taken % r.size]
        assert len(partial) <= 1
    assert sorted(got) == sorted(mixing.allot(docs.repartition(5), WEIGHTS, share=1.5).collect())


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    docs = spark.createDataFrame([(k, "s", "w " * (k % 70)) for k in range(3000)], "doc_id long, source string, text string")
    taken = [{r.doc_id: r.taken for r in mixing.allot(docs, share=s).collect()} for s in (0.1, 0.35, 0.6, 1.0)]
    for less, more in zip(taken, taken[1:]):
        assert all(more[k] >= n for k, n in less.items())
    assert taken[-1] == {k: k % 70 for k in range(3000)}


def test_identical_rows_share_what_is_left(spark):
    docs = spark.createDataFrame([(None, None, "one two three four")] * 90 + [(1, "x", "a b")], "doc_id long, source string, text string")
    got = [r.taken for r in mixing.allot(docs, share=0.51).collect() if r.size == 4]
    assert set(got) == {2}  # 2.006 words each


def test_the_mix_repeats_and_cuts_texts(spark, docs, no_docs):
    counted = {r.doc_id: r.taken for r in mixing.allot(docs, WEIGHTS, share=1.5).collect()}
    mixed = mixing.mix(docs, WEIGHTS, share=1.5)
    assert mixed.columns == docs.columns
    words: dict = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(plain.WORD.findall(r.text))
    assert words == {k: n for k, n in counted.items() if n}
    assert mixing.allot(no_docs, WEIGHTS).collect() == [] and mixing.mix(no_docs, WEIGHTS).collect() == []
