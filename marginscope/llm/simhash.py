"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint keeps, for each bit, the majority among the hashes of a text's
word shingles.  Two texts are linked if their fingerprints differ in few bits,
and linked texts form groups.

Fingerprints within ``distance`` bits are found by a generalised pigeonhole
argument.  The 64 bits are cut into partitions, correlated bits together, and
each partition i is given a threshold t_i so that the sum of (t_i + 1) is
``distance + 1``; two fingerprints within the distance then differ in at most
t_i bits of at least one partition.  A skewed partition may get the threshold
-1, which leaves it out.  The thresholds are those with the fewest estimated
candidates, found by dynamic programming.  To find pairs within t_i bits, each
fingerprint is filed once for every choice of t_i bits to ignore.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marginscope.llm.components import connected_components
from marginscope.llm.wordhash import Words, text_slices

BITS = 64
HASH_SEED = 42
# Numbers of partitions that are weighed against each other.
PARTITIONINGS = (2, 3, 4, 5, 6)
# Filing a fingerprint costs about as much as checking this many candidates.
FILING_COST = 40
# Larger files are divided by further bits before their members are compared.
MAX_BUCKET = 200_000
_SMALL_GROUP = 48
# A fingerprint is frequent if more than one in this many documents has it.
FREQUENT = 1000


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle: ``size`` words joined by single spaces, or
    all words of a shorter text."""
    keep = (words.data != 32) & ((words.data < 9) | (words.data > 13))
    clean = np.where(keep, words.data, np.uint8(32))
    clean[(clean >= 65) & (clean <= 90)] += 32
    keep[words.ends[words.ends < len(keep)]] = True
    place = np.cumsum(keep) - 1
    starts, ends = place[words.starts], place[words.ends - 1] + 1
    last_word = words.first[words.row + 1] - 1
    here = np.arange(len(words))
    use = (here + size - 1 <= last_word) | (here == words.first[words.row])
    until = ends[np.minimum(here + size - 1, last_word)]
    text, digest = clean[keep].tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(text[s:e], HASH_SEED) for s, e in zip(starts[use].tolist(), until[use].tolist())]
    return np.array(hashes, dtype=np.uint64), words.row[use]


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text as uint64; zero for a null or a text without words."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for first_row, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        if not len(words):
            continue
        hashes, rows = _shingle_hashes(words, shingle)
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        sizes = np.diff(np.append(begins, len(rows)))
        packed = np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little")
        out[first_row + rows[begins]] = packed.view(np.uint64).ravel()
    return out


def fingerprint(docs: DataFrame, shingle: int = 4, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints_of(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], [key, "fingerprint"])

    keyed = docs.select(key, "text")
    return keyed.mapInArrow(run, StructType([keyed.schema[key], StructField("fingerprint", LongType())]))


def _bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS))
    for batch in batches:
        prints = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(prints, axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
    i, j = np.indices(both.shape)
    yield pa.RecordBatch.from_arrays(
        [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(both.ravel().astype(np.int64))], ["i", "j", "n"]
    )


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` partitions of nearly equal size, each grown
    from the bits most correlated with it."""
    strength = np.abs(correlation)
    left, groups = set(range(BITS)), []
    for p in range(parts, 0, -1):
        group = [max(left, key=lambda b: (strength[b, list(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < -(-(len(left) + len(group)) // p) and left:
            group.append(max(left, key=lambda b: (strength[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Threshold of each partition, where ``costs[i][u]`` is partition i's cost at
    threshold u - 1, with the least total cost at ``units`` thresholds plus ones."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for u, more in enumerate(row[: units - used + 1]):
                option = (cost + more, [*chosen, u - 1])
                if used + u not in step or option < step[used + u]:
                    step[used + u] = option
        best = step
    return best.get(units, (float("inf"), []))


def plan_probes(prints: DataFrame, distance: int) -> tuple[list[int], int]:
    """Bit masks under which fingerprints are filed, and a bound on the largest file.

    Everything is counted over all fingerprints: how often two bits are set
    together, and how many fingerprints share each partition's value.
    """
    counts = prints.select("fingerprint").mapInArrow(_bit_pairs, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS))
    for r in counts.collect():
        both[r.i, r.j] = r.n
    total = prints.count()
    share = both.diagonal() / max(total, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    correlation = (both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    partitionings = {m: group_bits(correlation, m) for m in PARTITIONINGS if m <= distance + 1}
    as_mask = lambda bits: sum(1 << b for b in bits)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = {(m, p): as_mask(bits) for m, groups in partitionings.items() for p, bits in enumerate(groups)}
    filed = F.explode(
        F.array(*[F.struct(F.lit(m).alias("m"), F.lit(p).alias("p"), F.col("fingerprint").bitwiseAND(F.lit(signed(k))).alias("value")) for (m, p), k in masks.items()])
    )
    shared = (
        prints.select(filed.alias("k")).select("k.*").groupBy("m", "p", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("m", "p").agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2).alias("pairs"), F.max("n").alias("most"))
    )
    same = {(r.m, r.p): (r.pairs, r.most) for r in shared.collect()}
    best: tuple = (float("inf"),)
    for m, groups in partitionings.items():
        costs = []
        for p, bits in enumerate(groups):
            # Pairs by number of differing bits: the equal ones are counted, the
            # rest follow from how even each bit is.
            differ = np.array([1.0])
            for b in bits:
                d = min(max(2 * share[b] * (1 - share[b]), 1e-6), 1 - 1e-6)
                differ = np.convolve(differ, [1 - d, d])
            pairs = (same.get((m, p), (0, 0))[0] + 1) * differ / differ[0]
            row = [0.0]
            for t in range(min(distance, len(bits) - 1) + 1):
                files = comb(len(bits), t)
                row.append(FILING_COST * total * files + sum(pairs[d] * comb(len(bits) - d, t - d) for d in range(t + 1)))
            costs.append(row)
        cost, thresholds = allocate(costs, distance + 1)
        if cost < best[0]:
            most = max((same.get((m, p), (0, 0))[1] << t for p, t in enumerate(thresholds) if t >= 0), default=0)
            best = (cost, groups, thresholds, most)
    _, groups, thresholds, most = best
    probes = [as_mask(bits) & ~as_mask(off) for bits, t in zip(groups, thresholds) if t >= 0 for off in combinations(bits, t)]
    return [signed(x) for x in probes], most


def _differing_bits(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value's


def _link_group(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``prints`` (distinct): each
    fingerprint reached is compared with those not reached yet."""
    found, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _differing_bits(left, at) <= distance
            if near.any():
                new = left[near]
                found.append((np.full(len(new), at), new))
                reached.extend(new)
                left = left[~near]
    return found


def _link_files(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3

        def links(probe: np.ndarray, value: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            u, v = [], []
            change = np.flatnonzero((np.diff(probe) != 0) | (np.diff(value) != 0)) + 1
            begins = np.concatenate([[0], change])
            sizes = np.diff(np.append(begins, len(probe)))
            size_of = np.repeat(sizes, sizes)
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = np.flatnonzero(size_of <= _SMALL_GROUP)
            g, p = group[small], prints[small]
            for step in range(1, min(_SMALL_GROUP, len(p))):
                pair = np.flatnonzero((g[step:] == g[:-step]) & (_differing_bits(p[step:], p[:-step]) <= distance))
                u.append(p[pair])
                v.append(p[pair + step])
            for k in np.flatnonzero(sizes > _SMALL_GROUP):
                for a, b in _link_group(prints[begins[k] : begins[k] + sizes[k]], distance):
                    u.append(a)
                    v.append(b)
            join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(join(u)), pa.array(join(v))], ["u", "v"])

        for batch in batches:
            held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            probe, value, _ = held
            # the last file may go on in the next batch
            if len(probe):
                ends = np.flatnonzero((probe != probe[-1]) | (value != value[-1]))
                done = ends[-1] + 1 if len(ends) else 0
                if done:
                    yield links(*[h[:done] for h in held])
                    held = [h[done:] for h in held]
        if len(held[0]):
            yield links(*held)

    return run


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _split_large_files(filed: DataFrame, masks: dict[int, int], distance: int) -> DataFrame:
    """Divide files of over :data:`MAX_BUCKET` fingerprints by the bits that their probe
    leaves free: cut into ``distance + 1`` parts, at least one of which agrees for every pair
    within the distance.  What is still too large is divided again, until so few bits are
    free that only few fingerprints can differ in them."""
    done = []
    while True:
        divisible = [probe for probe, mask in masks.items() if BITS - mask.bit_count() > distance]
        sizes = filed.filter(F.col("probe").isin(divisible)).groupBy("probe", "value").count()
        large = sizes.filter(F.col("count") > MAX_BUCKET).select("probe", "value").checkpoint()
        probes = [r.probe for r in large.select("probe").distinct().collect()]
        if not probes:
            return reduce(DataFrame.unionByName, [*done, filed])
        done.append(filed.join(large, ["probe", "value"], "left_anti"))
        finer, number = [], max(masks) + 1
        for probe in probes:
            free = [b for b in range(BITS) if not masks[probe] >> b & 1]
            for k in range(distance + 1):
                masks[number] = masks[probe] | sum(1 << b for b in free[k :: distance + 1])
                finer.append((probe, number, _signed(masks[number])))
                number += 1
        finer = filed.sparkSession.createDataFrame(finer, "probe int, finer int, mask long")
        filed = (
            filed.join(large, ["probe", "value"], "left_semi").join(F.broadcast(finer), "probe")
            .select(F.col("finer").alias("probe"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint")
            .checkpoint()
        )


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between the distinct fingerprints in ``prints``, so that two are
    connected if and only if a chain of steps of at most ``distance`` bits joins
    them.  Within a large file only the links needed to connect it are made."""
    probes, most = plan_probes(prints, distance)
    filed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(n).alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")) for n, mask in enumerate(probes)])).alias("k"),
    ).select("k.probe", "k.value", "fingerprint")
    if most > MAX_BUCKET:
        filed = _split_large_files(filed, {n: mask & (1 << BITS) - 1 for n, mask in enumerate(probes)}, distance)
    return (
        filed.select(F.col("probe").cast("long"), "value", "fingerprint")
        .repartition("probe", "value")
        .sortWithinPartitions("probe", "value")
        .mapInArrow(_link_files(distance), "u long, v long")
    )


def _with_groups(prints: DataFrame, key: str, distance: int) -> DataFrame:
    """``prints`` (``key`` and ``fingerprint``) with the smallest key of each group as
    ``component_id``."""
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first_id"), F.count(F.lit(1)).alias("rows")).checkpoint()
    found = connected_components(near_links(distinct, distance))
    linked = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "rows", F.coalesce("component_id", "first_id").alias("component_id")
    ).checkpoint()
    # Fingerprints of many documents are sent to all tasks, so that their documents stay
    # where they are.  There are fewer than FREQUENT of them.
    often = F.col("rows") * FREQUENT > prints.count()
    frequent = F.broadcast(groups.filter(often).drop("rows"))
    others = prints.join(frequent, "fingerprint", "left_anti").join(groups.filter(~often).drop("rows"), "fingerprint")
    return prints.join(frequent, "fingerprint").unionByName(others)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group the documents whose fingerprints are connected by steps of at most
    ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts are
    lower-cased (A-Z) before hashing; one with fewer than ``shingle`` words is a
    single shingle, and null texts and texts without words share the fingerprint
    zero, linked like any other.  Repeated rows are kept.  An empty table gives
    no rows.  Other columns of ``docs`` are ignored.
    """
    return _with_groups(fingerprint(docs, shingle).checkpoint(), "doc_id", distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all its columns: that
    with the smallest ``doc_id``, one without an id only if none has any.

    Rows are told apart by id and text, so ids may be null or repeat: different texts
    under one id are different documents.
    """
    keyed = docs.withColumn("_row", F.concat_ws(":", F.col("doc_id").cast("string"), F.md5("text")))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("key")
    groups = _with_groups(fingerprint(keyed.select(key, "text"), shingle, "key").checkpoint(), "key", distance)
    others = groups.filter("key._row <> component_id._row").select("key._row").distinct()
    return keyed.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(*[f"`{c}`" for c in docs.columns])
