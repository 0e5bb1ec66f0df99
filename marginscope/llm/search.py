"""Ranked lexical search: the best documents for many queries at once.

One pass over the texts notes, for each document, how often it holds each term of the
queries, and the statistics that weigh the terms.  The search then reads these notes
document by document, in runs of one Arrow batch.  For each query and run it first adds up
the scores from short posting lists (rare terms) into accumulators.  The accumulators then
act as one more list, bounded by their highest value, next to the long lists of frequent
terms.  Documents are scored from the lists that a result must be in, and looked up in the
others only while the bounds of those still allow a place among the best.  Tasks report
their best documents, and Spark merges them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marginscope.session import scratch_folder

# Queries searched in one pass; their terms are sent to all tasks.
QUERIES_AT_ONCE = 5000

# A term is rare in a run if at most one in this many of its documents holds it.
RARE = 16

# Terms are runs of ASCII letters and digits and of anything beyond ASCII.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, with A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _note_terms(numbers: dict[bytes, int]):
    """For ``mapInArrow``: the length of each document with a term, and its terms' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, found, counts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                of_text = terms(text.as_py())
                if of_text:
                    here = Counter(of_text)
                    known = [t for t in here if t in numbers]
                    rows.append(row)
                    lengths.append(len(of_text))
                    found.append([numbers[t] for t in known])
                    counts.append([here[t] for t in known])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(counts, ints)],
                ["doc_id", "length", "terms", "counts"],
            )

    return run


def _add_up(n_terms: int):
    """For ``mapInArrow``: documents, their terms and the documents of each known term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, length, holding = 0, 0, np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            docs += batch.num_rows
            length += int(batch.column("length").to_numpy().sum())
            holding += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *at.tolist()], pa.int32()), pa.array([docs, length, *holding[at].tolist()], pa.int64())], ["term", "n"]
        )

    return run


class _Run:
    """Posting lists of one run of documents, with the score that each posting adds."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, all_docs: int, all_terms: int):
        self.size = batch.num_rows
        damping = [100 - 50 + 50 * n * all_docs // all_terms for n in batch.column("length").to_pylist()]
        column = batch.column("terms")
        per_doc = np.diff(column.offsets.to_numpy())
        docs = np.repeat(np.arange(self.size), per_doc)
        term, count = column.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        damping = np.array(damping, dtype=np.int64)[docs]
        score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * damping))
        order = np.argsort(term, kind="stable")
        self.docs, self.scores = docs[order], score[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.bounds = np.zeros(len(weights), dtype=np.int64)
        present = np.flatnonzero(np.diff(self.ends))
        if len(present):
            self.bounds[present] = np.maximum.reduceat(self.scores, self.ends[present])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.ends[term], self.ends[term + 1])
        return self.docs[span], self.scores[span]

    def best(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score for the terms of ``query`` is ``least`` or more (and
        possibly others), with their scores."""
        lengths = self.ends[query + 1] - self.ends[query]
        rare = lengths * RARE <= self.size
        summed = np.zeros(self.size, dtype=np.int64)
        for term in query[rare & (lengths > 0)]:
            docs, scores = self.postings(term)
            summed[docs] += scores
        # The lists by falling bound; -1 stands for the accumulators.
        lists = [(int(summed.max(initial=0)), -1), *((int(self.bounds[t]), int(t)) for t in query[~rare])]
        lists.sort(reverse=True)
        after = np.cumsum([0, *(bound for bound, _ in reversed(lists))])[::-1]  # bounds from each list on
        total = np.zeros(self.size, dtype=np.int64)
        needed = next(k for k in range(len(lists) + 1) if k == len(lists) or after[k] < least)
        for _, name in lists[:needed]:  # a result is in one of these
            if name < 0:
                total += summed
            else:
                docs, scores = self.postings(name)
                total[docs] += scores
        left = np.flatnonzero(total)
        found = total[left]
        for k in range(needed, len(lists)):
            possible = found + after[k] >= least
            left, found = left[possible], found[possible]
            if lists[k][1] < 0:
                found = found + summed[left]
            else:
                docs, scores = self.postings(lists[k][1])
                at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                found = found + np.where(docs[at] == left, scores[at], 0)
        return left, found


def _search(queries: list[np.ndarray], weights: np.ndarray, all_docs: int, all_terms: int, top: int):
    """For ``mapInArrow``: the task's ``top`` best documents of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list = [None] * len(queries)  # doc ids and scores of each query
        for batch in batches:
            if not batch.num_rows:
                continue
            part, ids = _Run(batch, weights, all_docs, all_terms), batch.column("doc_id")
            for q, query in enumerate(queries):
                known = best[q]
                least = int(known[1][-1]) if known and len(known[1]) >= top else 1
                docs, scores = part.best(query, max(least, 1))
                good = scores >= max(least, 1)
                if good.any():
                    best[q] = _merge(known, ids.take(pa.array(docs[good])), scores[good], top)
        for q, known in enumerate(best):
            if known:
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(known[1]), pa.int32()), known[0], pa.array(known[1])], ["query", "doc_id", "score"])

    return run


def _merge(known: tuple | None, ids: pa.Array, scores: np.ndarray, top: int) -> tuple[pa.Array, np.ndarray]:
    """The ``top`` best of both, highest score first, then smallest id."""
    if known:
        ids, scores = pa.concat_arrays([known[0], ids]), np.concatenate([known[1], scores])
    table = pa.table({"doc_id": ids, "score": scores})
    order = pc.sort_indices(table, [("score", "descending"), ("doc_id", "ascending")])[:top]
    return ids.take(order), scores[order.to_numpy()]


def _ranked(found: DataFrame, keys: list, top: int) -> DataFrame:
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: DataFrame, top: int) -> DataFrame | None:
    """Results of at most about QUERIES_AT_ONCE queries; None if none of them has a term."""
    spark, queries = docs.sparkSession, block.collect()
    of_query = [sorted(set(terms(q.text))) for q in queries]
    numbers = {term: k for k, term in enumerate(sorted(set().union(*of_query)))}
    if not numbers:
        return None
    id_type = docs.schema["doc_id"].dataType.simpleString()
    folder = os.path.join(scratch_folder(spark, "search"), "notes")
    noted = docs.select("doc_id", "text").mapInArrow(_note_terms(numbers), f"doc_id {id_type}, length long, terms array<int>, counts array<int>")
    noted.write.parquet(folder)
    noted = spark.read.parquet(folder)
    totals = noted.select("length", "terms").mapInArrow(_add_up(len(numbers)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = {r.term: r.n for r in totals.collect()}  # a row for each term of the queries
    all_docs, all_terms = holding.pop(-2, 0), holding.pop(-1, 0)
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, n in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * n + 1)))
    query_terms = [np.array([numbers[t] for t in q], dtype=np.int64) for q in of_query]
    found = noted.mapInArrow(_search(query_terms, weights, all_docs, all_terms, top), f"query int, doc_id {id_type}, score long")
    # first among the results of some tasks, so that no task ranks those of all
    few = _ranked(found.withColumn("_part", F.spark_partition_id() % 64), ["query", "_part"], top)
    ranked = _ranked(few, ["query"], top)
    name = StructType([StructField("query", IntegerType()), block.schema["item_id"]])
    names = spark.createDataFrame([(k, q.item_id) for k, q in enumerate(queries)], name)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each query, by a saturating term-frequency score.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other columns
    are ignored.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Only
    documents that score above 0 are ranked; equal scores rank by ascending id.

    A null or empty text has no terms: such a document is never found and such a query finds
    nothing.  Each row of ``docs`` is a document, repeated or not, and long texts count
    whole.  Repeated rows of ``queries`` count once; different texts under one id are
    searched each for itself.  Empty tables give no rows.
    """
    queries = queries.select("item_id", "text").distinct()
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    parts = []
    for block in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        parts.append(_search_block(docs, mine, top))
    parts = [part for part in parts if part is not None]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    result = [queries.schema["item_id"], StructField("rank", IntegerType()), docs.schema["doc_id"], StructField("score", LongType())]
    return docs.sparkSession.createDataFrame([], StructType(result))
