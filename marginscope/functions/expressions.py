"""Column expressions used throughout the library.

All of them are built from Spark SQL functions so they stay inside the JVM and,
apart from the title-casing higher-order function, inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A label is split into alternating runs of letters/digits and of everything else.
_WORD_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(col: Column | str) -> Column:
    """Trim spaces, lower-case, then upper-case the first character of every run of
    letters and digits: 'back-to-school' -> 'Back-To-School', ' MOBILE' -> 'Mobile'.

    Spark's ``initcap`` only starts words after whitespace, so the runs are split
    with a regular expression and re-joined.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.lower(F.trim(c)), F.lit(_WORD_RUNS), 0)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capitalised, ""))


def keep_or_title_case(col: Column | str, keep: Iterable[str]) -> Column:
    """Title-case a label unless, once trimmed, it is exactly one of ``keep``
    (case-sensitive), in which case the trimmed value is kept."""
    c = F.col(col) if isinstance(col, str) else col
    keep = list(keep)
    return F.when(F.trim(c).isin(keep), F.trim(c)).otherwise(title_case(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double, NULL when the divisor is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, F.lit(100.0) * num.cast("double") / d)


def round2(col: Column) -> Column:
    """Round half away from zero to two places and return a double.

    Spark's ``round`` rounds HALF_UP on the decimal form of the value, which is
    half away from zero for negative numbers too; ``bround`` would round to even.
    """
    return F.round(col, 2).cast("double")


def whole_months(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: the difference in
    year*12+month, less one when the later day of month is below the earlier one.

    This is the month count of a calendar age, unlike ``months_between``, which
    works on fractions of 31-day months.
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    return (months - F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)).cast("int")


def null_safe_true(cond: Column) -> Column:
    """True only where ``cond`` is true; a NULL comparison counts as false."""
    return F.coalesce(cond, F.lit(False))
