"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut at every full sequence; what remains of each is packed by
length, not one document at a time.  The histogram of remaining lengths (at most
one bin for each length under the sequence length) is laid out longest first,
always into the emptiest packs, and each step places as many equal lengths into
as many equal packs as there are.  A length that fits in no open pack is cut to
fill the emptiest, and its rest returns to the histogram as a shorter length, so
no distribution of lengths leaves much padding.  The steps form a small table
that is joined back to the documents by their rank among those of equal length.
"""

from __future__ import annotations

import heapq
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.llm.bpe import SPLIT_PATTERN

# Documents are cut at multiples of this many tokens, at which running
# checksums are kept, so that a piece's checksum needs no second tokenisation.
GRID = 8
# Longest part of a text that is tokenised at once, in characters.
PART = 200_000
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

PLACEMENTS = "remainder int, first_rank long, end_rank long, cut int, length int, sequence long, offset int"


def place_lengths(histogram: dict[int, int], capacity: int, grid: int = GRID) -> tuple[list[tuple], int]:
    """Lay out ``histogram`` (length -> count) in packs of ``capacity``.

    Returns the placements and the number of packs.  A placement
    ``(length, first_rank, end_rank, cut, piece, sequence, offset)`` puts, for
    items of ``length`` with rank r in [first_rank, end_rank), their ``piece``
    tokens from ``cut`` on into pack ``sequence + r - first_rank`` at ``offset``.
    Items are cut only at multiples of ``grid``, which divides ``capacity``.
    """
    # For each length: (length in the histogram, first rank, how many, tokens cut off)
    waiting: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
    left = 0
    for length, count in histogram.items():
        if length and count:
            waiting[length].append((length, 0, count, 0))
            left += length * count
    placements: list[tuple] = []
    packs: list[tuple[int, int, int]] = []  # (-room, first pack, how many), emptiest first
    opened = 0
    for length in range(capacity, 0, -1):
        while waiting[length]:
            source, rank, count, cut = waiting[length].pop()
            while count:
                room = -packs[0][0] if packs else 0
                piece = length if room >= length else room // grid * grid
                if not piece:  # nothing fits: open as many packs as the rest fills
                    more = -(-left // capacity)
                    heapq.heappush(packs, (-capacity, opened, more))
                    opened += more
                    continue
                _, pack, n_packs = heapq.heappop(packs)
                n = min(count, n_packs)
                placements.append((source, rank, rank + n, cut, piece, pack, capacity - room))
                if n < n_packs:
                    heapq.heappush(packs, (-room, pack + n, n_packs - n))
                if room > piece:
                    heapq.heappush(packs, (piece - room, pack, n))
                if piece < length:
                    waiting[length - piece].append((source, rank, n, cut + piece))
                left -= piece * n
                rank += n
                count -= n
    return placements, opened


def _zero_shift_tables(powers: int) -> list[np.ndarray]:
    """For each k, byte-wise tables of what 2**k zero bytes do to a CRC-32."""
    step = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], dtype=np.uint32)
    units = np.arange(256, dtype=np.uint32)
    tables = [np.stack([(v >> np.uint32(8)) ^ step[v & 0xFF] for v in (units << np.uint32(8 * b) for b in range(4))])]
    while len(tables) < powers:
        tables.append(np.stack([_shift(row, tables[-1]) for row in tables[-1]]))
    return tables


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def crc_between(before: np.ndarray, through: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of the last ``n_bytes`` of data whose CRC is ``through``, given the
    CRC of what comes before them."""
    crc = before.astype(np.uint32)
    powers = max(1, int(n_bytes.max(initial=0)).bit_length())
    for k, table in enumerate(_zero_shift_tables(powers)):
        crc = np.where(n_bytes >> k & 1, _shift(crc, table), crc)
    return crc ^ through.astype(np.uint32)


class Tokenizer:
    """Byte-level BPE with the tiktoken library; ids are packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        encoding = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.encode_part = encoding.encode_ordinary

    def encode(self, text: str) -> bytes:
        """A text of over :data:`PART` characters is cut before single spaces, where
        the split pattern always cuts."""
        ids, begin = array("I"), 0
        while len(text) - begin > PART:
            cut = SINGLE_SPACE.search(text, begin + PART)
            if not cut:
                break
            ids.extend(self.encode_part(text[begin : cut.start()]))
            begin = cut.start()
        ids.extend(self.encode_part(text[begin:]))
        return ids.tobytes()


_tokenizers: dict[int, Tokenizer] = {}


def _worker_tokenizer(ranks: dict[bytes, int], pattern: str) -> Tokenizer:
    """One tokenizer for each worker process and vocabulary, kept between tasks."""
    key = hash((frozenset(ranks.items()), pattern))
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Tokenizer(ranks, pattern)
    return _tokenizers[key]


def measure(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int, pattern: str) -> DataFrame:
    """Tokenise every text and keep its length, its place among the lengths seen
    by the same task, and running checksums at every :data:`GRID` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(shared.value, pattern)
        task, seen, n_full = TaskContext.get().partitionId(), [0] * capacity, 0
        for batch in batches:
            rows = []
            for text in batch.column(1):
                packed = tokenizer.encode(text.as_py() or "") + end
                view, crc, sums = memoryview(packed), 0, array("I", [0])
                for at in range(0, len(packed), 4 * GRID):
                    crc = zlib.crc32(view[at : at + 4 * GRID], crc)
                    sums.append(crc)
                tokens = len(packed) // 4
                full, remainder = divmod(tokens, capacity)
                rows.append((tokens, task, remainder, seen[remainder], n_full, sums.tobytes()))
                seen[remainder] += 1
                n_full += full
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns],
                ["doc_id", "doc_tokens", "task", "remainder", "task_rank", "task_full", "checksums"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, doc_tokens long, task int, remainder int, task_rank long, task_full long, checksums binary",
    )


def _piece_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        t = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("start", "length", "doc_tokens")}
        ends = t["start"] + t["length"]
        sums = batch.column("checksums")
        marks = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in sums]
        before = np.array([m[s // GRID] for m, s in zip(marks, t["start"])], dtype=np.uint32)
        through = np.array([m[-(-e // GRID)] for m, e in zip(marks, ends)], dtype=np.uint32)
        crc = crc_between(before, through, 4 * t["length"])
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(crc.astype(np.int64)) if n == "ids_crc32" else batch.column(n) for n in names], names
        )


def pack(
    docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int = 2048, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Lay out all texts of ``docs`` in sequences of ``capacity`` tokens, by a
    byte-level BPE vocabulary with merge ``ranks``.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps).

    A document is its text's ids and then ``end_id``, so null and empty texts
    are one token long.  Repeated rows are packed once for each row.  An empty
    table gives no rows.  Other columns of ``docs`` are ignored.
    """
    if capacity % GRID:
        raise ValueError(f"capacity must be a multiple of {GRID}")
    spark = docs.sparkSession
    lengths = measure(docs, ranks, end_id, capacity, pattern).checkpoint()

    # Ranks run on from task to task; both tables have a row or less than
    # `capacity` rows for each task.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = lengths.groupBy("task", "remainder").agg(F.count(F.lit(1)).alias("n"))
    rank_base = counts.select(
        "task", "remainder", F.coalesce(F.sum("n").over(earlier.partitionBy("remainder")), F.lit(0)).alias("rank_base")
    )
    full = F.floor(F.col("doc_tokens") / capacity).cast("long")
    full_base = lengths.groupBy("task").agg(F.sum(full).alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("full_base")
    )
    histogram = {r.remainder: r.n for r in counts.groupBy("remainder").agg(F.sum("n").alias("n")).collect()}
    placements, n_packs = place_lengths(histogram, capacity)

    steps = spark.createDataFrame(placements, PLACEMENTS)
    kept = ["doc_id", "doc_tokens", "checksums"]
    rests = (
        lengths.join(rank_base, ["task", "remainder"])
        .withColumn("rank", F.col("rank_base") + F.col("task_rank"))
        .join(F.broadcast(steps), "remainder")  # grows with the number of lengths, not of documents
        .filter("rank >= first_rank and rank < end_rank")
        .select(
            *kept,
            (F.col("doc_tokens") - F.col("remainder") + F.col("cut")).alias("start"),
            F.col("length").cast("long").alias("length"),
            (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
            F.col("offset").cast("long").alias("offset"),
        )
    )
    wholes = (
        lengths.filter(full > 0)
        .join(full_base, "task")
        .select(*kept, "task_full", "full_base", F.explode(F.sequence(F.lit(0), full - 1)).alias("k"))
        .select(
            *kept,
            (F.col("k") * capacity).cast("long").alias("start"),
            F.lit(capacity).cast("long").alias("length"),
            (F.lit(n_packs) + F.col("full_base") + F.col("task_full") + F.col("k")).cast("long").alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )
    return rests.unionByName(wholes).mapInArrow(
        _piece_checksums,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
