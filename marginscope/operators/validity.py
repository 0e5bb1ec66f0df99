"""Loading only rows that keep the declared constraints.

A row that breaks a rule is rejected, and so is a row whose parent was: tables are judged
parents first, and a link only counts if it leads to an accepted row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.functions.expressions import null_safe_true
from marginscope.operators.quality import rule_violation
from marginscope.schemas import COLUMN_RULES, FOREIGN_KEYS, PRIMARY_KEYS

# Parents before children.
LOAD_ORDER = ("customers", "products", "orders", "order_items", "discounts", "refunds")

_PREFIX = {"required": "required", "maxlen": "length"}


@dataclass(frozen=True)
class Judged:
    """One table's accepted rows, its rejected rows as received, and a row for each rejected
    key (``row_id``) and ``rule`` it breaks."""

    accepted: DataFrame
    rejected: DataFrame
    broken: DataFrame


def _with_broken_rules(table: str, rows: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``_broken``, the names of the rules that each row breaks by itself."""
    broken: list[tuple[str, Column]] = [
        (f"{_PREFIX.get(kind, 'check')}:{column}", null_safe_true(rule_violation(kind, column, limit)))
        for of, column, kind, limit in COLUMN_RULES
        if of == table
    ]
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            found = f"_found_{column}"
            keys = accepted[parent].select(F.col(key).alias(f"_key_{column}")).distinct().withColumn(found, F.lit(True))
            rows = rows.join(keys, F.col(column) == F.col(f"_key_{column}"), "left")
            broken.append((f"fk:{column}", F.col(column).isNotNull() & F.col(found).isNull()))
    return rows.withColumn("_broken", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in broken])))


def _judge(table: str, rows: DataFrame, accepted: Mapping[str, DataFrame], store: Callable[[DataFrame, str], DataFrame]) -> Judged:
    key = PRIMARY_KEYS[table]
    columns = rows.columns
    judged = _with_broken_rules(table, rows, accepted).select(*columns, "_broken")
    if table == "orders":
        # Headers may arrive repeatedly: versions of an order are accepted or rejected together.
        version = F.struct(*columns)
        orders = judged.groupBy(key).agg(
            F.min(version).alias("_low"), F.max(version).alias("_high"), F.array_distinct(F.flatten(F.collect_set("_broken"))).alias("_all")
        )
        conflict = F.when(~F.col("_low").eqNullSafe(F.col("_high")), F.array(F.lit(f"pk:{key}"))).otherwise(F.array().cast("array<string>"))
        orders = store(orders.select("_low", F.concat("_all", conflict).alias("_broken")), table)
        good = orders.filter(F.size("_broken") == 0).select("_low.*")
        bad = orders.filter(F.size("_broken") > 0).select(f"_low.{key}", "_broken")
        rejected = rows.join(bad.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    else:
        judged = store(judged, table)
        good = judged.filter(F.size("_broken") == 0).select(*columns)
        bad = judged.filter(F.size("_broken") > 0)
        rejected = bad.select(*columns)
    return Judged(good, rejected, bad.select(F.col(key).alias("row_id"), F.explode("_broken").alias("rule")).distinct())


def judge_sources(sources: Mapping[str, DataFrame], store: Callable[[DataFrame, str], DataFrame] = lambda df, table: df) -> dict[str, Judged]:
    """Accept or reject every row of the six source tables.

    ``store`` may write each table once it is judged and return it as stored, so that its
    children and the results need not judge it again.  Rows of an order that are identical
    are accepted as one; an order with different versions is rejected with all of them.
    """
    judged: dict[str, Judged] = {}
    for table in LOAD_ORDER:
        accepted = {name: j.accepted for name, j in judged.items()}
        judged[table] = _judge(table, sources[table], accepted, store)
    return judged
