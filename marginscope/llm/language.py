"""Language identification with one Bloom filter for all languages.

The filter's slots hold a bit for each language instead of a single bit, so one
lookup of a character n-gram returns the set of languages it is common in.  A
text's language is the one most of its n-grams belong to, after the share that
the filter would report by chance is taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginscope.llm.wordhash import mix

GRAM = 4
PROBES = 3
SLOTS_PER_ENTRY = 32
# Texts are looked up in parts of this many characters, to bound temporary arrays.
PART = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text's words, in parts.  Words are
    runs of letters and count with a space on each side."""
    for begin in range(0, max(len(text), 1), PART):
        part = text[max(0, begin - GRAM + 1) : begin + PART]
        chars = _folded()[np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4")]
        chars = np.concatenate([[32], chars, [32] * (GRAM - 2)]).astype(np.uint64)
        keep = np.ones(len(chars), dtype=bool)
        keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
        chars = np.append(chars[keep], [np.uint64(32)] * (GRAM - 1))
        h = np.zeros(len(chars) - GRAM + 1, dtype=np.uint64)
        for k in range(GRAM):
            h = (h << np.uint64(16)) * np.uint64(3) + h + chars[k : k + len(h)] if k else chars[: len(h)].copy()
        inner = chars[1 : 1 + len(h)] != 32  # leaves out n-grams that start between words
        yield mix(h[inner])


def _slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Slots of each hash, from its lower and its upper half, for up to 2**32 slots."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (hashes + np.uint64(k) * step) & np.uint64(size - 1)


@dataclass
class LanguageFilter:
    """``table[slot]`` holds a bit for each language, eight languages to a byte."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, languages: list[str], entries: dict[str, np.ndarray]) -> LanguageFilter:
        most = max((len(e) for e in entries.values()), default=1)
        size = 1 << int(SLOTS_PER_ENTRY * max(most, 1) - 1).bit_length()
        table = np.zeros((size, -(-max(len(languages), 1) // 8)), dtype=np.uint8)
        for n, language in enumerate(languages):
            for slots in _slots(entries.get(language, np.zeros(0, np.uint64)), size):
                table[slots, n // 8] |= np.uint8(1 << n % 8)
        return cls(languages, table)

    def chance(self) -> np.ndarray:
        """Share of foreign n-grams that each language's filter lets through."""
        bits = np.unpackbits(self.table, axis=1, bitorder="little")[:, : len(self.languages)]
        return bits.mean(axis=0) ** PROBES

    def shares(self, text: str, chance: np.ndarray) -> np.ndarray:
        """Share of the text's n-grams that belong to each language."""
        hits, total = np.zeros(8 * self.table.shape[1]), 0
        for hashes in _grams(text):
            found = None
            for slots in _slots(hashes, len(self.table)):
                found = self.table[slots] if found is None else found & self.table[slots]
            total += len(hashes)
            for byte in range(found.shape[1]):
                by_mask = np.bincount(found[:, byte], minlength=256)
                hits[8 * byte : 8 * byte + 8] += by_mask @ _BITS
        seen = hits[: len(self.languages)] / max(total, 1)
        return np.clip((seen - chance) / (1 - chance), 0, 1)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for text, language in zip(batch.column(0), batch.column(1)):
            parts = list(_grams(text.as_py() or ""))
            by_language.setdefault(language.as_py(), []).append(np.unique(np.concatenate(parts)))
        for language, grams in by_language.items():
            grams, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "docs"],
            )


def learn(labelled: DataFrame, sample: int = 2000, min_share: float = 0.03, most: int = 200_000) -> LanguageFilter:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` documents of each language are used, chosen by a hash of
    their id.  An n-gram belongs to a language if at least ``min_share`` of these
    documents have it, and ``most`` others are not more frequent, which bounds the
    filter's size.  Rows without a language or text are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The most common language comes first, and so wins ties.
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter.build([], {})
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, sample / totals[k]))])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    chosen = chosen.select("text", "lang")
    sizes = {r.lang: r.n for r in chosen.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    least = F.create_map(*[F.lit(v) for k in languages for v in (k, max(1.0, min_share * sizes.get(k, 0)))])
    common = (
        chosen.mapInArrow(_document_grams, "lang string, gram long, docs long")
        .groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= least[F.col("lang")])
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.col("docs").desc(), "gram")))
        .filter(F.col("rank") <= most)
        .select("lang", "gram").toPandas()
    )
    return LanguageFilter.build(languages, {k: g.to_numpy().view(np.uint64) for k, g in common.groupby("lang").gram})


def _predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``text``, the other columns of ``docs`` as the struct ``rest``, ``lang_pred``
    and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).cast("string").alias("none")]
    rows = docs.select("text", F.struct(*others).alias("rest"))

    def has_letters(text: str) -> bool:
        parts = (text[i : i + PART].encode("utf-32-le", "replace") for i in range(0, len(text), PART))
        return any((_folded()[np.frombuffer(part, "<u4")] != 32).any() for part in parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chance = model.chance()
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                best, score = UNKNOWN, 0.0
                if model.languages and has_letters(text):
                    shares = model.shares(text, chance)
                    best, score = model.languages[int(shares.argmax())], float(shares.max())
                languages.append(best)
                scores.append(score)
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["text", "rest", "lang_pred", "score"])

    schema = StructType(list(rows.schema.fields)).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def _columns_back(docs: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (in place of columns so named).

    ``score`` is the share of the text's character n-grams that are common in the
    language.  A null text, or one without letters, gets ``und`` and 0, as does
    every text if the model has no language.  Of equally likely languages the one with
    the most documents learned from wins.  Only ``text`` is looked at, whole, so repeated
    rows are predicted alike; an empty table gives no rows.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score")])
    return _predict(docs, model).select(*_columns_back(docs), "lang_pred", "score")


def keep_known(docs: DataFrame, model: LanguageFilter, least_score: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model, with all their
    columns.  Texts without letters, and those with fewer than ``least_score`` of their
    n-grams common in the best language, are left out; without any language all stay."""
    if not model.languages:
        return docs
    known = _predict(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return known.select(*_columns_back(docs))


def held_out(doc_id: Column) -> Column:
    """The third of the documents that is kept from learning, to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
