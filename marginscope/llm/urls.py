"""URL filtering by site rules and by character language models.

Site rules decide the URLs that they fit, by host and path.  Those URLs also teach
two language models over characters, one of accepted and one of rejected URLs, and
the models decide the rest from the whole URL, query string and fragment included: a URL is rejected if the rejecting model finds it more likely, by
a margin for each character that few accepted URLs reach.

A model gives the chance of each character after the characters before it.  It
blends contexts of every length up to :data:`ORDER`, and a longer context weighs
more the more often it was seen.  Every context has its own exact count, in a table
that grows with the URLs and stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Characters (as UTF-8 bytes) that count together: one and up to four before it.
ORDER = 5
# URLs are scored in blocks of up to 2**BLOCK_BITS.
BLOCK_BITS = 12
# Weight of the shorter context, in occurrences of the longer one.
BACK_OFF = 2.0
# One in so many of the URLs that the rules decide is kept from learning, to set
# the margin.
HOLD_OUT = 5
_BEGIN, _END = 2, 3


@dataclass(frozen=True)
class SiteRule:
    """``allow`` or ``block`` for a host with its subdomains, and a path's beginning,
    written as one string such as ``example.org/news/``."""

    site: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no
    ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def whole_address(url: Column) -> Column:
    """The URL with query string and fragment, its scheme and host lower-cased (A-Z);
    empty if it is null or has no ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(.*?://[^/?#]*)(.*)", k)
    return F.concat(F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2))


def fitting_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``; null if
    none does.  Of equally long ones the first by alphabet counts."""

    def fits(rule: SiteRule) -> Column:
        site, slash, rest = rule.site.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + site)) & F.startswith(path, F.lit(slash + rest))

    ordered = sorted(rules, key=lambda r: (-len(r.site), r.site))
    found = [F.when(fits(r), F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<site:string,verdict:string>")


def _grams(urls: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """URL number of every character (with an end mark for each URL), and the
    character with the ``ORDER - 1`` before it: their bytes, as one number."""
    margin = bytes([_BEGIN]) * (ORDER - 1)
    coded = [margin + u.encode("utf-8", "replace") + bytes([_END]) for u in urls]
    data = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(c) for c in coded], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    own = np.arange(len(data)) - np.repeat(begins, sizes) >= ORDER - 1
    at, of = np.flatnonzero(own), np.repeat(np.arange(len(urls)), sizes)[own]
    grams = np.zeros(len(at), dtype=np.int64)
    for back in reversed(range(ORDER)):
        grams = grams << 8 | data[at - back]
    return of, grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of each block, with their occurrences in rejected and accepted URLs."""
    for batch in batches:
        of, grams = _grams(batch.column(1).to_pylist())
        block, rejected, accepted = (batch.column(k).to_numpy(zero_copy_only=False)[of] for k in (0, 2, 3))
        order = np.lexsort((grams, block))
        block, grams = block[order], grams[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        total = lambda marks: np.add.reduceat(marks[order].astype(np.int64), first) if len(first) else first
        columns = [block[first], grams[first], total(rejected), total(accepted)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "gram", "rejected", "accepted"])


def _differences(counts: DataFrame) -> DataFrame:
    """``gram`` and ``difference``: how much likelier, as a logarithm, its last
    character is after the others among rejected URLs than among accepted ones.

    Works up from the empty context.  Grams of one length are one row each, so at most
    256 rows share a context or a shorter gram, however common these are.
    """
    kinds = ("rejected", "accepted")
    last = lambda n: F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))
    chances = None
    for length in range(ORDER):
        context = Window.partitionBy(F.shiftright("gram", 8))
        level = (
            counts.groupBy(last(length + 1).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
            .select("gram", last(length).alias("shorter"), *kinds, *[F.sum(k).over(context).alias(f"{k}_seen") for k in kinds])
        )
        if chances is None:
            level = level.withColumns({f"{k}_before": F.lit(1 / 256) for k in kinds})
        else:
            level = level.join(chances.select(F.col("gram").alias("shorter"), *[F.col(k).alias(f"{k}_before") for k in kinds]), "shorter")
        chance = lambda k: (F.col(k) + BACK_OFF * F.col(f"{k}_before")) / (F.col(f"{k}_seen") + BACK_OFF)
        chances = level.select("gram", *[chance(k).alias(k) for k in kinds])
    return chances.select("gram", (F.log("rejected") - F.log("accepted")).alias("difference"))


def _add_margins(urls: pa.Table, differences: pa.Table) -> pa.Table:
    """Margins of the URLs of one block, from the differences of all its grams."""
    of, grams = _grams(urls["address"].to_pylist())
    known, values = differences["gram"].to_numpy(), differences["difference"].to_numpy()
    order = np.argsort(known)
    found = values[order[np.searchsorted(known, grams, sorter=order)]]
    means = np.bincount(of, found, urls.num_rows) / np.bincount(of, minlength=urls.num_rows)
    return urls.append_column("margin", pa.array(means))


def with_margins(urls: DataFrame) -> DataFrame:
    """``urls`` with a column ``margin``: the mean over the characters of ``address`` of
    the difference in log-likelihood; above 0 the URL is more like the rejected ones.

    The models learn from the rows where ``rejected`` or ``accepted`` (booleans) is
    true.  Blocks of URLs meet the counts with one row for each gram they hold, so a
    gram that every URL has costs a row a block.
    """
    urls = urls.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).checkpoint()
    held = urls.select("block", "address", "rejected", "accepted").mapInArrow(_count, "block long, gram long, rejected long, accepted long")
    counts = held.groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).checkpoint()
    differences = held.select("block", "gram").join(_differences(counts), "gram")
    schema = StructType([*urls.schema.fields, StructField("margin", DoubleType())])
    return urls.groupBy("block").cogroup(differences.groupBy("block")).applyInArrow(_add_margins, schema).drop("block")


def judge(pages: DataFrame, rules: Sequence[SiteRule], false_rejects: float = 0.01) -> DataFrame:
    """Decide for every row of ``pages`` whether its URL is accepted.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule that decided, or
    null), ``verdict`` (``allow`` or ``block``) and ``margin`` (see
    :func:`with_margins`).  The models reject at most about ``false_rejects`` of
    the accepted URLs kept from learning.  Where the rules accept none or reject
    none, there is nothing to compare, and URLs without a rule are allowed, as are
    null URLs and those without ``://``.  Repeated rows are judged alike; an empty
    table gives no rows.  Other columns of ``pages`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    sites = pages.select(
        "page_id", host.alias("host"), path.alias("path"), whole_address(F.col("url")).alias("address")
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    kept_back = F.pmod(F.xxhash64("address"), F.lit(HOLD_OUT)) == 0
    decided = lambda verdict: F.coalesce(F.col("fit.verdict") == verdict, F.lit(False))
    scored = with_margins(
        sites.withColumns({"rejected": decided("block") & ~kept_back, "accepted": decided("allow") & ~kept_back})
    ).checkpoint()
    cutoff, *learned = scored.agg(
        F.percentile_approx(F.when(decided("allow") & kept_back, F.col("margin")), 1 - false_rejects, 10_000),
        F.bool_or("rejected"),
        F.bool_or("accepted"),
    ).first()
    limit = max(cutoff or 0.0, 0.0) if all(learned) else float("inf")
    by_model = F.when((F.col("margin") > limit) & (F.col("address") != ""), "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fit.site").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "margin"
    )
