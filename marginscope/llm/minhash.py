"""Document fingerprints by one-permutation MinHash, with Spark's own functions.

Every word shingle is hashed once.  The hash's top bits choose one of
:data:`BINS` bins and each bin keeps its smallest hash.  An empty bin copies a
filled one; which one is decided by hashes of the pair of bins, so that texts
with the same shingles agree on it and every filled bin is equally likely
(optimal densification).  A fingerprint stores the low 8 bits of each bin, and
the likeness of two is the share of equal bins, less what equal low bits of
different hashes contribute by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.llm.text_columns import let, words

BIN_BITS = 7
BINS = 1 << BIN_BITS


def signature(text: Column, shingle: int = 5) -> Column:
    """The fingerprint of a text as an array of :data:`BINS` bytes.

    A text of fewer than ``shingle`` words is one shingle, also when it has none
    or is null.
    """

    def hashes(w: Column) -> Column:
        n = F.size(w)
        whole = F.array(F.xxhash64(F.concat_ws(" ", w)))
        return F.when(n < shingle, whole).otherwise(
            let(
                F.transform(w, lambda x: F.xxhash64(x)),
                lambda h: F.transform(
                    F.sequence(F.lit(0), F.greatest(n - shingle, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)]),
                ),
            )
        )

    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")

    def smallest(h: Column) -> Column:
        # sorted hashes come bin by bin, so a bin's smallest follows another bin's
        return F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, F.greatest(i - 1, F.lit(0))))))

    def fill(found: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(found, bin_of), found)

        def copied(b: Column) -> Column:
            choices = F.transform(found, lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("order"), h.alias("h")))
            return F.array_min(choices)["h"]

        return let(
            by_bin,
            lambda m: F.transform(
                F.sequence(F.lit(0), F.lit(BINS - 1)),
                lambda b: F.coalesce(F.try_element_at(m, b), copied(b)).bitwiseAND(255) - 128,
            ),
        )

    filled = let(let(let(words(text), hashes), lambda h: F.sort_array(h)), lambda h: let(smallest(h), fill))
    return F.transform(filled, lambda b: b.cast("tinyint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two signatures, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))


def as_hex(signature: Column) -> Column:
    """A signature packed as two hex digits a bin."""
    return F.lower(F.array_join(F.transform(signature, lambda b: F.lpad(F.hex(b.cast("int") + 128), 2, "0")), ""))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "signature", shingle: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` as the column ``name``.

    A null text has the fingerprint of an empty one, and equal texts have equal
    fingerprints.  An empty table stays empty.
    """
    return docs.withColumn(name, signature(F.col(text), shingle))
