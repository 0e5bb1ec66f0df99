"""The whole pipeline on small made-up documents."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

WORDS = {
    "en": "the quick brown fox jumps over lazy dog while seven children are watching from their house near river".split(),
    "de": "der schnelle braune fuchs springt faulen hund während sieben kinder aus dem haus schauen fluss nahe".split(),
}


def _text(seed: int, lang: str, length: int = 120) -> str:
    words, state, out = WORDS[lang], seed * 7919 + 1, []
    for k in range(length):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(words[state // 65536 % len(words)] + "aeiou"[state // 4096 % 5] * (k % 2))
    return " ".join(out)


def test_each_stage_takes_its_share(spark, workdir):
    texts = {k: _text(k, "en" if k % 2 else "de") for k in range(60)}
    passage = _text(999, "en", 60)
    texts |= {
        100: texts[0],  # an exact copy
        101: "too short",
        102: None,
        103: " ".join(f"{k} {k + 1}" for k in range(200)),  # no letters
        104: f"{_text(104, 'en')} {passage}",
        105: f"{_text(105, 'en')} {passage} {_text(106, 'en', 20)}",
    }
    rows = [(k, t, "en" if k % 2 else "de", "s", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, workdir)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == texts.keys() - {100, 101, 102, 103}
    assert left[104] == texts[104] and passage not in left[105] and left[105].startswith(_text(105, "en"))
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left.keys()
