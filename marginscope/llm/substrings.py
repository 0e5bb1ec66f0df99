"""Remove passages that also stand earlier in the corpus, by seed and extension.

A passage is a run of words of at least the window length.  Each window of words
has an anchor, the smallest hash among the short word runs within it, so equal
windows have equal anchors and neighbouring windows mostly share one
(winnowing).  Documents are joined on the anchors they share: each one is given the
words around the anchor in the first document that holds it, and extends the match
word by word both ways.  Windows within the match are repeated, and together they
cover the maximal repeats over the window length.

A match may break off although another document goes on in the same way.  The
windows beyond the break are seeds themselves, at their full length: each looks for
the first document with the same one.

Every occurrence meets one first document, never all others, and firsts are found by
sums before the shuffle: a passage that a third of all documents share costs no more
than any other, and no pairs are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginscope.llm.wordhash import Words, text_slices

ANCHOR_WORDS = 10


def _first_min(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the first smallest of every ``size`` consecutive values."""

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    have, best = 1, np.arange(len(values))
    while 2 * have <= size:
        best = lower(best[:-have], best[have:])
        have *= 2
    rest = size - have
    return lower(best[: len(best) - rest], best[rest:]) if rest else best


class Anchored(NamedTuple):
    """The windows of some texts and the anchors they are found by."""

    at: np.ndarray  # first word of each window
    hashes: np.ndarray  # of each window
    which: np.ndarray  # place of each window's anchor in the two lists below
    spots: np.ndarray  # first word of each anchor, as it stands in the texts
    anchors: np.ndarray  # hash of each anchor


def _anchor_words(size: int) -> int:
    return max(1, min(ANCHOR_WORDS, size // 2))


def _anchored(words: Words, size: int) -> Anchored:
    at, hashes = words.windows(size)
    if not len(at):
        return Anchored(at, hashes.view(np.int64), at, at, hashes.view(np.int64))
    k = _anchor_words(size)
    short_at, short = words.windows(k)
    by_word = np.full(len(words), np.iinfo(np.uint64).max, dtype=np.uint64)
    by_word[short_at] = short
    spots = _first_min(by_word, size - k + 1)[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = spots[1:] != spots[:-1]
    spots, which = spots[new], np.cumsum(new) - 1
    return Anchored(at, hashes.view(np.int64), which, spots, by_word[spots].view(np.int64))


def _around(words: Words, spots: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the words before each anchor, nearest first, then of those after it, as
    far as a window can reach; 0 beyond the text."""
    k = _anchor_words(size)
    steps = np.arange(max(size - k, 1))
    where = spots[:, None] + np.concatenate([-1 - steps, k + steps])
    rows = words.row[spots]
    inside = (where >= words.first[rows][:, None]) & (where < words.first[rows + 1][:, None])
    hashes = np.maximum(words.hashes.astype(np.uint32), 1)
    return np.where(inside, hashes[np.clip(where, 0, len(words) - 1)], np.uint32(0))


def _used(found: Anchored, chosen: np.ndarray, size: int) -> np.ndarray:
    """Which of the words around the chosen anchors are in a window with that anchor.  An
    equal window has the same anchor, so no match needs the other words."""
    k = _anchor_words(size)
    steps = np.arange(max(size - k, 1))
    begins = np.searchsorted(found.which, np.arange(len(found.spots) + 1))
    before = (found.spots - found.at[begins[:-1]])[chosen, None]
    after = (found.at[begins[1:] - 1] + size - k - found.spots)[chosen, None]
    return np.concatenate([steps < before, steps < after], axis=1)


def _distinct(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the distinct (row, value) pairs, the first of each."""
    order = np.lexsort((values, rows))  # stable
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (values[order][1:] != values[order][:-1])
    return order[new]


def _within(rows: np.ndarray, values: np.ndarray, lists: pa.Array, first_row: int, n_rows: int) -> np.ndarray:
    """Whether each value is in the list of its row; a null list is empty."""
    found = np.zeros(len(rows), dtype=bool)
    begins = np.searchsorted(rows, np.arange(n_rows + 1))
    for r in range(n_rows):
        listed = lists[first_row + r].values
        if begins[r] < begins[r + 1] and listed is not None and len(listed):
            part = slice(begins[r], begins[r + 1])
            found[part] = np.isin(values[part], listed.to_numpy())
    return found


class Firsts:
    """For each row of a batch, its shared anchors as they stand in their first documents."""

    def __init__(self, lists: pa.ListArray, size: int):
        self.size = size
        self.offsets = lists.offsets.to_numpy()
        entries = lists.values
        self.anchors = entries.field("anchor").to_numpy()
        self.own = entries.field("own").to_numpy(zero_copy_only=False)
        width = 2 * max(size - _anchor_words(size), 1)
        words = entries.field("around").cast(pa.binary(4 * width))
        self.around = np.frombuffer(words.buffers()[1] or b"", dtype=np.uint32).reshape(-1, width)[words.offset :]

    def extend(self, words: Words, found: Anchored, first_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Extend each anchor's match with its first document both ways.  Returns which
        windows repeat that document, and which lie beyond the end of a match."""
        entry = np.full(len(found.spots), -1)
        begins = np.searchsorted(words.row[found.spots], np.arange(len(words.first)))
        for r in range(len(words.first) - 1):
            low, high = self.offsets[first_row + r], self.offsets[first_row + r + 1]
            if low < high and begins[r] < begins[r + 1]:
                order = np.argsort(self.anchors[low:high])
                known, mine = self.anchors[low:high][order], found.anchors[begins[r] : begins[r + 1]]
                place = np.minimum(np.searchsorted(known, mine), high - low - 1)
                entry[begins[r] : begins[r + 1]] = np.where(known[place] == mine, low + order[place], -1)
        shared = np.flatnonzero(entry >= 0)
        same = _around(words, found.spots[shared], self.size) == self.around[entry[shared]]
        half = same.shape[1] // 2
        before, after = np.full((2, len(entry)), -1)
        before[shared] = np.logical_and.accumulate(same[:, :half], axis=1).sum(axis=1)
        after[shared] = np.logical_and.accumulate(same[:, half:], axis=1).sum(axis=1)
        own = np.zeros(len(entry), dtype=bool)
        own[shared] = self.own[entry[shared]]
        needed = found.spots[found.which] - found.at
        rest = self.size - _anchor_words(self.size) - needed
        matched = (before[found.which] >= needed) & (after[found.which] >= rest)
        return matched & ~own[found.which], ~matched & (entry[found.which] >= 0)


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first_row, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                found = _anchored(words, size)
                rows = words.row[found.spots]
                new = _distinct(rows, found.anchors)
                columns = [pa.array(found.anchors[new]), pa.array(ids[first_row + rows[new]])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id"])

    return run


def _words_around(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy()
            for first_row, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                found = _anchored(words, size)
                rows = words.row[found.spots]
                first = np.flatnonzero(_within(rows, found.anchors, batch.column(2), first_row, len(offsets) - 1))
                first = first[_distinct(rows[first], found.anchors[first])]
                around = _around(words, found.spots[first], size) * _used(found, first, size)
                cells = pa.binary(4 * around.shape[1])
                around = pa.Array.from_buffers(cells, len(around), [None, pa.py_buffer(around.tobytes())])
                columns = [pa.array(found.anchors[first]), pa.array(ids[first_row + rows[first]]), around.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "first_id", "around"])

    return run


def _windows_beyond(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, firsts = batch.column(0).to_numpy(), Firsts(batch.column(2), size)
            for first_row, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                found = _anchored(words, size)
                _, beyond = firsts.extend(words, found, first_row)
                rows, hashes = words.row[found.at[beyond]], found.hashes[beyond]
                new = _distinct(rows, hashes)
                columns = [pa.array(hashes[new]), pa.array(ids[first_row + rows[new]])]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id"])

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = Firsts(batch.column(2), size)
            n_words, n_removed, kept_hashes, texts = [], [], [], []
            for first_row, data, offsets in text_slices(batch.column(1)):
                words, n_rows = Words(data, offsets), len(offsets) - 1
                found = _anchored(words, size)
                at, hashes, rows = found.at, found.hashes, words.row[found.at]
                repeated, beyond = firsts.extend(words, found, first_row)
                repeated[beyond] = ~_within(rows[beyond], hashes[beyond], batch.column(3), first_row, n_rows)
                order = np.lexsort((hashes, rows))  # stable: equal windows stay in text order
                again = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
                repeated[order[1:][again]] = True
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(cover, at[repeated], 1)
                np.add.at(cover, at[repeated] + size, -1)
                kept = np.cumsum(cover[:-1]) == 0
                for r in range(n_rows):
                    first, end = words.first[r], words.first[r + 1]
                    text, keep = data[offsets[r] : offsets[r + 1]].tobytes(), kept[first:end]
                    gone = int((~keep).sum())
                    n_words.append(int(end - first))
                    n_removed.append(gone)
                    kept_hashes.append(hashlib.sha256(b" ".join(compress(text.split(), keep.tolist()))).hexdigest())
                    if gone:
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
                        spans = zip(words.starts[first + edges[::2]], words.ends[first + edges[1::2] - 1])
                        text = b" ".join(data[a:b].tobytes() for a, b in spans)
                    texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(4),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept_hashes, pa.string()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "rest", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def _cut_all(docs: DataFrame, window: int, others: list[str]) -> DataFrame:
    """Outcome for every row, with its columns ``others`` as the struct ``rest``."""
    rest = F.struct("doc_id", *[F.col(f"`{c}`") for c in others])
    # Documents without an id come after most others, in the order of their texts' hashes.
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce("doc_id", by_text).alias("doc_id"), "text", rest.alias("rest"))
    anchors = rows.select("doc_id", "text").mapInArrow(_anchors(window), "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).filter("n > 1")
    seeds = anchors.join(shared.drop("n"), "anchor").checkpoint()
    # The texts meet their anchors here and below with the same join and the same columns,
    # so that Spark moves them once for all.
    leading = seeds.filter("doc_id = first_id").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    around = (
        rows.join(leading, "doc_id", "left")
        .select("doc_id", "text", "anchors", "rest")
        .mapInArrow(_words_around(window), "anchor long, first_id long, around binary")
        .groupBy("anchor")  # rows may repeat an id
        .agg(F.min(F.struct("first_id", "around")).alias("first"))
        .select("anchor", "first.*")
    )
    firsts = (
        seeds.select("anchor", "doc_id")
        .join(around, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "around", (F.col("doc_id") == F.col("first_id")).alias("own"))).alias("firsts"))
    )
    known = rows.join(firsts, "doc_id", "left")
    first_windows = (
        known.select("doc_id", "text", "firsts", "rest")
        .mapInArrow(_windows_beyond(window), "window long, doc_id long")
        .groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("first_windows"))
    )
    rows = known.join(first_windows, "doc_id", "left").select("doc_id", "text", "firsts", "first_windows", "rest")
    schema = StructType([f for f in rows.schema.fields if f.name in ("doc_id", "rest")])
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string"), ("kept_text", "string")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(_cut(window), schema).withColumn("doc_id", F.col("rest.doc_id"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a ``window``-word run that also starts earlier:
    in a document with a smaller ``doc_id``, or earlier in the same one.

    Windows are judged on the texts as given.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``kept_text``: the text as it was if nothing is removed, and otherwise its
    kept passages, with their own white space, joined by one space.

    A null or empty text has no words; its ``kept_text`` is empty.  ``doc_id``
    should be unique: rows that repeat an id and its text are judged as one
    document, so none removes the other.  Documents whose ``doc_id`` is null are told
    apart by their texts and come last.  An empty table gives no rows.  Other
    columns of ``docs`` are ignored.
    """
    return _cut_all(docs, window, []).drop("rest")


def cut_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with the ``kept_text`` of :func:`remove_repeats` as ``text``, and its
    length as ``n_chars`` if there is such a column.  No row is left out: a document
    that only repeats others keeps an empty text.  A null text stays null."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = _cut_all(docs.withColumn("_null", F.col("text").isNull()), window, [*others, "_null"])
    text = F.when(~F.col("rest._null"), F.col("kept_text"))
    new = {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in others:
        changed = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n_removed") > 0, changed).otherwise(F.col("rest.n_chars"))
    return cut.select(*[new[c].alias(c) if c in new else F.col(f"rest.`{c}`") for c in docs.columns])
