"""Sources and sinks.

Sources are read with their declared schemas (columns are cast, never inferred),
so a table stored with wider or narrower types still arrives with exact decimal
money and ``date`` columns.  Sinks write Parquet with ``overwrite`` so that a
rerun after a failure replaces a layer or table whole.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.schemas import schema_of
from marginscope.session import scratch_folder

# File name (without the .parquet suffix) under which each source is stored.
SOURCE_FILES = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
    "discounts": "discounts",
    "refunds": "refunds",
}

CODEC = "zstd"  # stored tables take about a quarter less room than with Spark's default


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    An absent ``order_items.discount_amount`` becomes 0 (the declared default);
    an explicit NULL stays NULL.  Any other absent column is an error.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema_of(table).fields:
        if field.name in present:
            cols.append(F.col(present[field.name]).cast(field.dataType).alias(field.name))
        elif table == "order_items" and field.name == "discount_amount":
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{table}: column {field.name} is missing")
    return df.select(*cols)


def load_source(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``path`` and conform it to its declared schema.

    ``fmt`` is any Spark file format; CSV is read with a header and the declared
    schema, other formats with their own schema and then cast.
    """
    if fmt == "csv":
        declared = schema_of(table)
        reader = spark.read.option("header", "true")
        header = reader.csv(path).columns
        if "discount_amount" not in header and table == "order_items":
            fields = [f for f in declared.fields if f.name != "discount_amount"]
            from pyspark.sql.types import StructType

            df = reader.schema(StructType(fields)).csv(path)
        else:
            df = reader.schema(declared).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return _conform(df, table)


def load_sources(
    spark: SparkSession,
    root: str,
    files: Mapping[str, str] = SOURCE_FILES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the six source tables stored under ``root`` as ``<file>.<fmt>``."""
    return {
        table: load_source(spark, table, os.path.join(root, f"{name}.{fmt}"), fmt)
        for table, name in files.items()
    }


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """Any ``n`` rows of a table for a quick look; ``order_by`` makes the pick stable."""
    if order_by is not None:
        df = df.orderBy(order_by)
    return df.limit(n)


def write_layer(
    tables: Mapping[str, DataFrame], root: str, layer: str, concurrent: int = 4
) -> dict[str, str]:
    """Write every table of a layer to ``root/layer/<table>``, replacing it whole.

    The tables are independent, so up to ``concurrent`` of them are written as
    simultaneous Spark jobs; small tables then share the executors instead of
    waiting for each other.  Returns the path of each table so that the next
    step can read the stored copy, which cuts the lineage and lets filters
    reach the Parquet scan.
    """
    paths = {name: os.path.join(root, layer, name) for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name], compression=CODEC)

    if concurrent <= 1 or len(tables) <= 1:
        for name in tables:
            write(name)
    else:
        with ThreadPoolExecutor(max_workers=min(concurrent, len(tables))) as pool:
            for done in [pool.submit(write, name) for name in tables]:
                done.result()
    return paths


def read_layer(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read back the tables written by :func:`write_layer`."""
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_mart(spark: SparkSession, paths: Mapping[str, str], namespace: str) -> dict[str, str]:
    """Create ``namespace`` if missing and drop and recreate each table in it, as an
    external table over the Parquet files at its path, which outlive the session."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    names = {}
    for name, path in paths.items():
        full = f"{namespace}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")
        names[name] = full
    return names


# Labels by which the stored fact is sorted within a month.
FACT_ORDER = ("category", "segment", "region", "channel")


# Rows of a month that one task sorts and writes as one file.
ROWS_PER_FILE = 250_000


def gather_months(rows: DataFrame, month_col: str = "order_month") -> DataFrame:
    """Add the month of ``order_date`` and gather rows by it, large months in several tasks.

    The rows are stored by month in a new folder under ``spark.checkpoint.dir`` and read back
    month by month.  Files hold them column by column, in a fraction of the bytes that a
    shuffle of whole rows moves.  Rows of a month that lay in one task stay in one task, so
    lines that come dealt out by order are still together.
    """
    spark = rows.sparkSession
    dated = rows.withColumn(month_col, F.trunc("order_date", "month"))
    folder = scratch_folder(spark, "months")
    dated.write.partitionBy(month_col).parquet(folder, compression=CODEC)
    stored = spark.read.schema(dated.schema).parquet(folder)
    sizes = stored.groupBy(month_col).count().collect()  # a row for each month
    months = [
        stored.filter(F.col(month_col).eqNullSafe(F.lit(month).cast("date"))).coalesce(-(-size // ROWS_PER_FILE))
        for month, size in sizes
    ]
    return reduce(DataFrame.union, months) if months else stored


def write_fact(fact: DataFrame, path: str, month_col: str = "order_month") -> str:
    """Lay the flat fact out for filters on date, category, segment, region and channel.

    Rows are partitioned into one folder per order month (partition pruning on
    date filters) and sorted inside each file by the four labels, so Parquet
    row-group statistics skip most groups for a filter on any of them.  Rows without a
    month column are gathered by month first (see :func:`gather_months`), so that a
    month has few files.  The write replaces the whole fact.
    """
    by_month = fact if month_col in fact.columns else gather_months(fact, month_col)
    laid_out = by_month.sortWithinPartitions(month_col, *FACT_ORDER)
    laid_out.write.mode("overwrite").partitionBy(month_col).parquet(path, compression=CODEC)
    return path
