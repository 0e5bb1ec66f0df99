"""Mixing sources to target weights, by thresholds on a hash of each document.

Every source gets a target, in words.  A target over the source's size takes every
document once or more and some of them once again.  Which ones is decided by a hash: a
histogram of words by source and leading hash bits shows in which bucket the budget runs
out, and only the documents of that bucket are looked at more closely, by their next bits.
What comes out is one threshold for each source, so documents are picked by a comparison,
without sorting them.  A larger budget only raises the threshold: it never gives up a
document that a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.llm.text_columns import words
from marginscope.operators.ranking import stable

# Each look at the hashes splits a bucket into 2**LEVEL_BITS.  After LEVELS of them a bucket
# holds one document, even of 10**12.
LEVEL_BITS = 14
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS

# Tables of one row for each source are sent to all tasks up to this many sources.
SOURCES_SENT = 100_000


def _size(text: Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(doc_id: Column, text: Column) -> Column:
    """A document's place between 0 and 2**HASH_BITS, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def _join_source(sized: DataFrame, plan: DataFrame, condition: Column | None = None) -> DataFrame:
    """Join rows to the one of their source in ``plan``, whose source is ``_source``."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    few = plan.count() <= SOURCES_SENT
    return sized.join(F.broadcast(plan) if few else plan, same if condition is None else same & condition)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row for each ``source`` with its ``source_size``.

    Sources in code-point order, null last, have the ``weights``, which repeat.  They
    divide ``share`` times all words by weight; a target stops at ``most`` times its
    source's size, and what it leaves goes to the others by weight.  The table has one
    narrow row for each source, so one task puts it in order.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size").cast("double"))
    # Sources reach their limit in order of limit / weight.  If those before one are at
    # theirs, the rest get this much for each unit of weight; the true level is the highest.
    everything = Window.partitionBy()
    ahead = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(ahead), F.lit(0.0))
    budget = share * F.sum("source_size").over(everything).cast("double")
    level = (budget - before("_limit")) / (F.sum("_weight").over(everything) - before("_weight"))
    return (
        limited.withColumn("_level", level)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def thresholds(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """For each source of ``sized`` (``source``, ``size``, ``place``), what to take of it.

    Returns ``source``, ``source_size``, ``target``, ``passes`` (how often every document is
    taken), ``threshold`` (documents placed before it are taken once more) and the words
    ``left`` for the documents exactly on it, which have ``there`` words.  ``sized`` is read
    once for each level, so it should be stored.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    words_wanted = F.round("target").cast("long")
    plan = targets(sizes, weights, share, most).withColumns(
        {
            "passes": F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0).cast("long"),
            "threshold": F.lit(0).cast("long"),
        }
    )
    plan = stable(plan.withColumns({"left": words_wanted - F.col("passes") * F.col("source_size"), "there": F.col("source_size")}))
    for level in range(1, LEVELS + 1):
        bits = HASH_BITS - level * LEVEL_BITS  # that stay open after this level
        cut = plan.select(F.col("source").alias("_source"), "threshold", "left")
        inside = F.shiftright("place", bits + LEVEL_BITS) == F.shiftright("threshold", bits + LEVEL_BITS)
        buckets = (
            _join_source(sized, cut, inside)
            .groupBy("source", "left", F.shiftleft(F.shiftright("place", bits), bits).alias("bucket"))
            .agg(F.sum("size").alias("there"))
        )
        ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        crossed = (
            buckets.withColumn("_rest", F.col("left") - F.coalesce(F.sum("there").over(ahead), F.lit(0)))
            .filter((F.col("_rest") >= 0) & (F.col("_rest") < F.col("there")))
            .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "_rest", F.col("there").alias("_there"))
        )
        found = plan.join(crossed, F.col("source").eqNullSafe(F.col("_source")), "left")
        plan = stable(
            found.select(
                "source", "source_size", "target", "passes",
                F.coalesce("_bucket", "threshold").alias("threshold"),
                F.coalesce("_rest", "left").alias("left"),
                F.coalesce("_there", "there").alias("there"),
            )
        )
    return plan


def _taken() -> Column:
    """Words taken of a document that is joined to the row of its source."""
    again = (
        F.when(F.col("place") < F.col("threshold"), F.col("size"))
        .when((F.col("place") == F.col("threshold")) & (F.col("there") > 0), F.expr("size * left div there"))
        .otherwise(0)
    )
    return (F.col("passes") * F.col("size") + again).cast("long")


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    return _join_source(sized, plan.withColumnRenamed("source", "_source")).withColumn("taken", _taken())


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", _size(F.col("text")).alias("size"), _place(F.col("doc_id"), F.col("text")).alias("place"))


def allot(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most: float = 2.0) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.  See
    :func:`targets` for the other arguments.  Returns ``doc_id``, ``size``, ``source_size``,
    ``target`` (the source's) and ``taken``, which is at most ``most`` times ``size``, rounded
    up to whole documents.  The words taken of a source add up to its target, to the word,
    as the document on the threshold is taken in part.

    A null or empty text has no words; a null source is a source of its own.  Identical
    rows are on the same side of the threshold, and share what is left if they are on it;
    then a word for each may be missing.  A very long text may hold most of a source and is
    cut like any other.  An empty table gives no rows.
    """
    sized = stable(_sized(docs))
    return _with_plan(sized, thresholds(sized, weights, share, most)).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as :func:`allot` takes them, with all their
    columns.  A document taken in part comes with its first words, joined by one space."""
    plan = thresholds(stable(_sized(docs).select("source", "size", "place")), weights, share, most)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select("source", own, _size(F.col("text")).alias("size"), _place(F.col("doc_id"), F.col("text")).alias("place"))
    copies = F.transform(
        F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))),
        lambda k: F.least(F.col("size"), F.col("taken") - (k - 1) * F.col("size")),
    )
    part = F.array_join(F.slice(words(F.col("_row.text")), F.lit(1), F.col("_length").cast("int")), " ")
    text = F.when(F.col("_length") < F.col("size"), part).otherwise(F.col("_row.text"))
    return (
        _with_plan(rows, plan)
        .filter("taken > 0")
        .select("_row", "size", F.explode(copies).alias("_length"))
        .select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])
    )
