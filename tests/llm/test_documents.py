"""Operators over documents, against plain Python on odd texts."""

import math
import os
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import brute_force as plain
from marginscope.llm import bpe, language, minhash, packing, quality, simhash, substrings


def test_tokens_equal_the_tokenizers_library_and_are_packed_once(docs, no_docs, texts, ranks):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    pieces = packing.pack(docs, ranks, end_id=1, capacity=256).collect()
    assert plain.check_pieces(ids, pieces, 256) < 0.05 * sum(map(len, ids.values()))
    assert packing.pack(no_docs, ranks, 1).collect() == []


def test_long_lengths_are_spread_over_few_packs():
    histogram = {1500: 1000, 700: 300, 9: 50, 1: 5}
    placements, packs = packing.place_lengths(histogram, 2048)
    placed = sum((end - first) * piece for _, first, end, _, piece, _, _ in placements)
    total = sum(k * n for k, n in histogram.items())
    assert placed == total and packs * 2048 < 1.02 * total


def test_round_trip_equals_tiktoken(docs, no_docs, texts, ranks):
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.round_trip(docs, ranks).collect():
        want = encoding.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and r.n_tokens == len(want)
        assert r.ids_sha256 == plain.sha256(plain.packed_ids(want))
        assert r.decoded_sha256 == plain.sha256((texts[r.doc_id] or "").encode())
    assert bpe.round_trip(no_docs, ranks).collect() == []


def test_every_character_splits_as_in_tiktoken(ranks):
    own = bpe.BytePairEncoding(ranks)
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assigned = [chr(c) for c in range(sys.maxunicode) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    assert len(assigned) > 140_000
    for at in range(0, len(assigned), 5000):
        text = "".join(f"a{c} {c}1" for c in assigned[at : at + 5000])
        assert own.encode(text) == encoding.encode_ordinary(text)


def test_merges_equal_tiktoken_on_random_bytes(ranks):
    own, rng = bpe.BytePairEncoding(ranks), np.random.default_rng(5)
    encoding = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    for _ in range(300):
        text = "".join(rng.choice(list("aeinst hroé\n")) for _ in range(int(rng.integers(1, 60))))
        assert own.encode_piece(text.encode()) == encoding.encode_ordinary(text)


def test_measures_equal_plain_counts(docs, texts):
    for r in docs.select("doc_id", quality.measures(F.col("text")).alias("m")).collect():
        assert r.m.asDict() == plain.measures(texts[r.doc_id])


def test_binomial_test_is_exact(spark):
    cases = [(0, 100), (3, 100), (10, 1000), (60, 1000), (400, 20_000)]
    rows = spark.createDataFrame(cases, "failures long, trials long")
    chance = quality._at_most(F.col("failures"), F.col("trials"), 0.05)
    for r in rows.select("failures", "trials", chance.alias("p")).collect():
        log_term = lambda k: math.lgamma(r.trials + 1) - math.lgamma(k + 1) - math.lgamma(r.trials - k + 1) + k * math.log(0.05) + (r.trials - k) * math.log(0.95)
        assert r.p == pytest.approx(sum(math.exp(log_term(k)) for k in range(r.failures + 1)), rel=1e-6)


def test_rules_reject_junk_and_keep_the_promise(spark, docs, no_docs):
    prose = "the cat sat on a mat and looked at birds outside while rain fell softly on old roofs "
    good = [(i, " ".join(f"{w}{i * 7 + k}" for k, w in enumerate((prose * 5).split())), "en") for i in range(300)]
    junk = [(1000 + i, " ".join(f"w{i}{k}###" for k in range(80)), "en") for i in range(20)]
    rare = [(2000, " ".join(f"w{k}###" for k in range(80)), None)]  # a stratum without labels
    all_docs = spark.createDataFrame(good + junk + rare, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good] + [(i, 0) for i, _, _ in junk], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(all_docs, labels).collect()}
    assert kept == {i for i, _, _ in good + rare}
    without = {r.doc_id: r.kept for r in quality.judge(all_docs, labels.limit(0)).collect()}
    assert all(without.values())
    assert quality.judge(no_docs, labels).collect() == []
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_rules_judge_texts_and_not_ids(spark):
    good = lambda k: " ".join(f"w{k}x{i}" for i in range(80))
    poor = "too short"
    rows = [(1, good(1)), (1, poor), (None, good(2)), (None, poor), (None, None), (2, poor), (2, good(3)), (2, good(3))]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = [(r.doc_id, r.text) for r in quality.keep_good(docs, labels).collect()]
    assert sorted(kept, key=str) == sorted(((i, t) for i, t in rows if t not in (poor, None)), key=str)


def test_near_duplicates_equal_all_comparisons(docs, no_docs, texts):
    prints = {i: plain.simhash(t) for i, t in texts.items()}
    groups = plain.components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(groups.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(no_docs).collect() == []


def test_documents_with_null_and_repeated_ids_stay(spark, ranks):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(80))
    shared = " ".join(f"s{i}" for i in range(30))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (None, text(3)), (7, text(3)), (7, text(4)), (7, text(5)), (9, text(5)), (9, text(6)), (9, text(6))]
    rows += [(None, f"{text(7)} {shared}"), (None, f"{text(8)} {shared}")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    want = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(5)), (9, text(6)), *rows[-2:]]
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in spark.createDataFrame(want, kept.schema).collect())
    cut = substrings.cut_repeats(kept)
    texts = [r.text for r in cut.collect()]
    assert len(texts) == len(want) and sum(shared in t for t in texts) == 1
    assert cut.filter("doc_id is null").count() == 4
    assert packing.pack(cut, ranks, end_id=1).filter("doc_id is null").count() >= 4


@pytest.mark.parametrize("limit", [simhash.MAX_BUCKET, 20])
def test_links_equal_all_comparisons_on_correlated_bits(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "MAX_BUCKET", limit)  # the small one divides files more than once
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 62, 60)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(20, int(rng.integers(0, 7)), replace=False)) for c in centres for _ in range(25)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = simhash.connected_components(simhash.near_links(table))
    groups: dict = {}
    for r in found.collect():
        groups.setdefault(r.component, set()).add(r.node)
    want: dict = {}
    for p, c in plain.components({p: p for p in prints}).items():
        want.setdefault(c, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_repeated_passages_are_removed(docs, no_docs, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.remove_repeats(docs).collect()}
    assert got == plain.removed_words(list(texts.items()))
    cut = substrings.cut_repeats(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        if got[r.doc_id][1] == 0:
            assert r.text == texts[r.doc_id]
        else:
            assert r.n_chars == len(r.text) and plain.sha256(" ".join(plain.WORD.findall(r.text)).encode()) == got[r.doc_id][2]
    assert substrings.remove_repeats(no_docs).collect() == []


@pytest.mark.parametrize("window", [1, 5, 12])
def test_matches_that_break_off_go_on_in_other_documents(spark, window):
    random = np.random.default_rng(window)
    passages = [" ".join(random.choice(["a", "b", "c", "d"], 9)) for _ in range(12)]
    texts = [(i, " ".join(random.choice(passages, random.integers(0, 9)))) for i in range(0, 600, 2)]
    cut = substrings.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), window)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in cut.collect()}
    assert got == plain.removed_words(texts, window)


def test_fingerprints_estimate_shared_shingles(spark):
    words = [f"word{i}" for i in range(1200)]
    rows = [(k, " ".join(words[:600]), " ".join(words[k * 60 : k * 60 + 600])) for k in range(10)] + [(99, None, "")]
    table = minhash.fingerprint(spark.createDataFrame(rows, "doc_id long, text string, other string"))
    table = minhash.fingerprint(table, "other", "other_signature")
    for r in table.withColumn("near", minhash.likeness(F.col("signature"), F.col("other_signature"))).collect():
        shared = 1.0 if r.doc_id == 99 else max(0, 596 - 60 * r.doc_id) / (596 + 60 * r.doc_id)
        assert r.near == pytest.approx(shared, abs=0.16)
        assert (r.signature == r.other_signature) == (r.text == r.other or r.doc_id == 99)


def test_a_large_filter_lets_few_foreign_grams_through():
    rng = np.random.default_rng(7)
    own, foreign = (rng.integers(0, 1 << 63, 150_000, dtype=np.uint64) for _ in range(2))
    model = language.LanguageFilter.build(["a", "b"], {"a": own})
    assert len(model.table) > 1 << 20
    found = lambda grams: np.logical_and.reduce([model.table[s, 0] & 1 == 1 for s in language._slots(grams, len(model.table))])
    assert found(own).all() and found(foreign).mean() < 0.001 and model.chance()[0] < 0.001


def test_languages_of_unseen_texts(spark, docs, no_docs):
    spoken = {
        "en": "the quick brown fox jumps over the lazy dog while seven children are watching from their house".split(),
        "de": "der schnelle braune fuchs springt über den faulen hund während sieben kinder aus dem haus schauen".split(),
    }
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(spoken[k], 30)), k) for i, k in enumerate(["en", "de"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table.filter("doc_id < 80"))
    found = language.identify(table.filter("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert odd[1].lang_pred == "und" and odd[4].lang_pred == "und" and odd[1].score == 0
    assert language.identify(no_docs, model).collect() == []
    kept = language.keep_known(docs, model)
    assert kept.columns == docs.columns and kept.filter("text is null").count() == 0
    nothing = language.learn(table.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
