"""Ranked search, against scores worked out one by one."""

import numpy as np

import brute_force as plain
from marginscope.llm import search


def _pairs(found):
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()}


def test_ranks_equal_all_scores(spark, texts, docs, no_docs):
    queries = [(1, "one two TEXT a"), (2, "w1 v2 w3 shared5 shared6 b"), (3, None), (4, "..."), (5, "nowhere"), (6, "漢字 ß a"), (7, "x" * 5000)]
    table = spark.createDataFrame([(k, t, 1) for k, t in queries + queries[:1]], "item_id int, text string, score int")
    for top in (3, 50):
        assert _pairs(search.search(docs, table, top)) == plain.ranked(list(texts.items()), queries, top)
    assert search.search(no_docs, table).collect() == []
    assert search.search(docs, table.limit(0)).collect() == []
    assert search.search(docs, table.filter("item_id in (3, 4)")).columns == ["item_id", "rank", "doc_id", "score"]


def test_skipping_loses_nothing(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vocabulary = [f"t{k}" for k in range(400)]
    often = 1 / np.arange(1, 401) ** 1.1
    often /= often.sum()
    made = lambda n: " ".join(rng.choice(vocabulary, n, p=often))
    texts = [(k * 7 % 3001, made(int(rng.integers(1, 120)))) for k in range(3000)]
    texts += [(5000 + k, texts[9][1]) for k in range(900)]  # ties beyond the last rank
    queries = [(k, made(12)) for k in range(30)]
    # short Arrow batches, so that later ones are searched against known scores
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 13)  # several blocks
    try:
        found = search.search(
            spark.createDataFrame(texts, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"), 20
        )
        assert _pairs(found) == plain.ranked(texts, queries, 20)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
