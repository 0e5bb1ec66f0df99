"""Quality rules whose strictness keeps a stated risk of rejecting good documents.

Documents are measured with Spark's own functions.  Each rule has cutoffs from
lenient to strict, fixed before any label is seen, and a level of strictness applies
one cutoff of every rule.  For every stratum (by default the language) and level, the
labelled good documents that would be rejected are counted, and an exact binomial test
must show that their true share is at most ``risk``.  The significance of the tests is
divided by their number, over all levels and strata, so that all choices together keep
the promise with the stated confidence.  Each stratum uses the strictest level that
passes; one with too few labels to show anything uses none, and its documents pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.llm.text_columns import SPACE, let, words

# Characters that rarely stand in prose.
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``value`` (SQL over the measures) is over a cutoff.
    ``cutoffs`` has one for each level, from lenient to strict."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols for each word", "n_symbols / greatest(n_words, 1)", (1, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repeated lines for 100 words", "100 * n_dup_lines / greatest(n_words, 1)", (20, 10, 8, 6, 4, 3)),
    Rule("words in repeated windows", "n_repeat_words / greatest(n_words, 1)", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
    Rule("characters in a word", "word_chars / greatest(n_words, 1)", (30, 20, 15, 12, 11, 10)),
    Rule("short words", "-word_chars / greatest(n_words, 1)", (-1.5, -2, -2.25, -2.5, -2.75, -3)),
)


def _repeated_words(w: Column, size: int = 3) -> Column:
    """Words within windows of ``size`` words that occur twice or more.

    The windows' hashes are sorted with their positions; equal neighbours are
    repeats, and sorted positions give the words they cover.
    """
    n = F.size(w) - size + 1
    keys = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("window"), i.alias("at")),
    )
    return F.when(n < 2, F.lit(0)).otherwise(let(F.array_sort(keys), lambda keys: _covered(keys, size))).cast("long")


def _covered(keys: Column, size: int) -> Column:
    same = lambda key, i: key["window"] == F.get(keys, i)["window"]
    again = F.filter(keys, lambda key, i: same(key, i + 1) | ((i > 0) & same(key, i - 1)))
    state = F.struct(F.lit(0).alias("covered"), F.lit(-size).alias("last"))
    return F.aggregate(
        F.sort_array(F.transform(again, lambda key: key["at"])),
        state,
        lambda s, at: F.struct((s["covered"] + F.least(F.lit(size), at - s["last"])).alias("covered"), at.alias("last")),
        lambda s: s["covered"],
    )


def measures(text: Column) -> Column:
    """A struct of :data:`MEASURES`, all zero for a null text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters
    of :data:`SYMBOLS`, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words within three-word windows
    that occur twice or more, the first occurrence included.
    """

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.length(F.regexp_replace(text, F.lit(SPACE), F.lit(""))).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, F.lit("[^#*$%&|<>]+"), F.lit(""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        )

    return let(
        let(F.coalesce(text, F.lit("")), of),
        lambda m: F.struct(m["w"]["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words")),
    )


def base_failed() -> Column:
    """Too short, or more than half of it in repeated three-word windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _at_most(failures: Column, trials: Column, risk: float) -> Column:
    """Probability of at most ``failures`` in ``trials`` at a failure rate of
    ``risk``: the binomial distribution, summed from its largest term down so
    that nothing underflows before it is negligible."""
    # log C(n, k) + k log p + (n - k) log(1 - p), built up term by term
    odds = risk / (1 - risk)
    log_top = F.aggregate(
        F.sequence(F.lit(0), failures),
        trials * F.log1p(F.lit(-risk)),
        lambda s, k: F.when(k == 0, s).otherwise(s + F.log((trials - k + 1) / k * odds)),
    )
    # going down from k to k - 1 multiplies a term by k / ((n - k + 1) odds)
    total = F.aggregate(
        F.sequence(F.lit(0), failures),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (failures - i) / ((trials - failures + i + 1) * odds)).alias("term"), (s["sum"] + s["term"]).alias("sum")
        ),
        lambda s: s["sum"],
    )
    return F.exp(log_top) * total


def flags(rules: tuple[Rule, ...] = RULES) -> Column:
    """How many levels reject a document: 0 to the number of levels."""
    over = [sum((F.expr(rule.value) > cutoff).cast("int") for cutoff in rule.cutoffs) for rule in rules]
    return F.array_max(F.array(*over))


def certify(labelled: DataFrame, levels: int, risk: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """The strictest proven level of each stratum.

    ``labelled`` has ``stratum`` (null forms its own), ``good`` (boolean) and
    :func:`flags`.  Returns ``stratum`` and ``least_flags``, from which on documents
    are rejected; null if no level is proven.
    """
    rejected = [F.count_if(F.col("flags") >= f).alias(f"rejected_{f}") for f in range(1, levels + 1)]
    counts = labelled.filter("good").groupBy("stratum").agg(F.count(F.lit(1)).alias("trials"), *rejected)
    counts = counts.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))  # one row for each stratum
    trials, level = F.col("trials"), F.lit(1 - confidence) / levels / F.col("strata")
    proven = [
        F.when((F.col(f"rejected_{f}") < risk * trials) & (_at_most(F.col(f"rejected_{f}"), trials, risk) <= level), F.lit(f))
        for f in range(1, levels + 1)
    ]
    return counts.select("stratum", F.array_min(F.array(*proven)).alias("least_flags"))


def _judged(docs: DataFrame, labels: DataFrame, stratum: str, rules: tuple[Rule, ...], risk: float) -> DataFrame:
    """Measures and verdict of every document; a digest of its text (``digest``) and the
    ``stratum`` tell different documents under one id apart."""
    measured = (
        docs.select("doc_id", F.col(stratum).alias("stratum"), F.md5("text").alias("digest"), measures(F.col("text")).alias("m"))
        .select("doc_id", "stratum", "digest", "m.*")
        .withColumns({"base_failed": base_failed(), "flags": flags(rules)})
        .checkpoint()
    )
    marks = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    levels = len(rules[0].cutoffs)
    proven = certify(measured.filter("not base_failed").join(marks, "doc_id"), levels, risk)
    proven = proven.withColumnRenamed("stratum", "_stratum")
    passes = F.coalesce(F.col("flags") < F.col("least_flags"), F.lit(True))
    judged = measured.join(proven, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & passes)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES, risk: float = 0.05) -> DataFrame:
    """Measure and judge every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  Returns ``doc_id``,
    the :data:`MEASURES`, ``base_failed`` and ``kept``.  A null text has no words
    and fails.  Without labels only the base rules reject.  Repeated rows are
    judged alike, and very long texts whole; a task holds the words of one text.  An
    empty table gives no rows.  Other columns are ignored.
    """
    return _judged(docs, labels, stratum, rules, risk).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES, risk: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Each row stands for itself: ids may be null, or shared by good and poor texts.
    """
    rejected = _judged(docs, labels, stratum, rules, risk).filter("not kept")
    rejected = rejected.select(F.struct("doc_id", "stratum", "digest").alias("_rejected")).distinct()
    own = F.struct(F.col("doc_id"), F.col(stratum).alias("stratum"), F.md5("text").alias("digest"))
    return docs.join(rejected, own.eqNullSafe(F.col("_rejected")), "left_anti")
