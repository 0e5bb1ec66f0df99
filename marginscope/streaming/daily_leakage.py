"""Per-day order counts, gross revenue and header leakage, kept current while
order headers arrive as a stream.

The stream reproduces order cleaning incrementally and stays in the JVM.  A
streaming aggregation keyed by order_id keeps, in Spark's state store, the
smallest and the largest version of the order's row (struct ordering, NULL
equal to NULL): they are equal exactly while every version seen is identical,
so an identical repeat changes nothing and a different version withdraws the
order for good, as batch cleaning quarantines it.  Each micro-batch writes the
orders it updated under its own batch id (a replayed batch overwrites its own
output), so a restart from the checkpoint neither loses nor double counts rows.
There is no watermark: rows dated long before the rest, such as late 2023
orders arriving last, still update their own day.

Past batches are merged into one table with the latest state of every order, so that a
read costs one row per order however many batches there were.  The merged table is
published with the number of the last batch in it; readers add the batches after that one.

The per-day result reads the latest state of every order, keeps the single-version
orders that batch cleaning keeps, and aggregates by day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.operators.cleaning import ORDER_COLUMNS, unbalanced_or_negative
from marginscope.schemas import schema_of
from marginscope.sources.published import Part, Published

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LATEST = "latest"  # published table of merged states
MERGE_EVERY = 50  # batches
BATCH_BYTES = 256 << 20

_VERSION_FIELDS = [c for c in ORDER_COLUMNS if c != "order_id"]


def start_daily_order_leakage(
    spark: SparkSession,
    headers_path: str,
    checkpoint: str,
    states_path: str,
    files_per_batch: int | None = 1,
):
    """Run the stream over the order headers at ``headers_path``, a Parquet file or a
    folder of them, until every file present has been processed, and return the
    finished query.  The checkpoint makes a rerun continue where the last one
    stopped.  State is kept in RocksDB on the executors' disks, so it may exceed
    their memory.  Stored states are merged every :data:`MERGE_EVERY` batches and at the
    end.  With ``files_per_batch`` None, a batch takes :data:`BATCH_BYTES` of files: every
    batch visits the whole state, so a long backlog of small files needs few batches."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # a stream takes a plain path for a folder, but a pattern for files and folders alike
    pattern = f"{headers_path[:-1]}[{headers_path[-1]}]"
    headers = (
        spark.readStream.schema(schema_of("orders"))
        .option(*(("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)))
        .parquet(pattern)
    )
    version = F.struct(*_VERSION_FIELDS)
    per_order = headers.groupBy("order_id").agg(F.min(version).alias("lo"), F.max(version).alias("hi"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(states_path, "batches", f"batch={batch_id}"))
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merge_states(batch.sparkSession, states_path)

    query = (
        per_order.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_states(spark, states_path)
    return query


def order_states(spark: SparkSession, states_path: str) -> DataFrame:
    """The latest state of every order (``lo`` and ``hi``) and the ``batch`` it is from."""
    states = spark.read.parquet(os.path.join(states_path, "batches")).withColumn("batch", F.col("batch").cast("bigint"))
    merged = (Published(spark, states_path).parts(LATEST) or {}).get("")
    if merged:
        later = states.filter(F.col("batch") > int(merged.notes["batch"]))
        states = later.unionByName(spark.read.parquet(merged.folder))
    return states.groupBy("order_id").agg(
        F.max_by(F.struct("lo", "hi"), "batch").alias("s"), F.max("batch").alias("batch")
    ).select("order_id", "s.lo", "s.hi", "batch")


def merge_states(spark: SparkSession, states_path: str) -> None:
    """Merge all batches so far.  A batch that is replayed after a stop writes the states
    that are merged already, so it changes nothing."""
    published = Published(spark, states_path)
    folder = published.new_folder(LATEST)
    order_states(spark, states_path).write.parquet(folder)
    newest = spark.read.parquet(folder).agg(F.max("batch")).first()[0]
    if newest is not None:
        published.publish(LATEST, {"": Part(folder, {"batch": str(newest)})})


def current_orders(spark: SparkSession, states_path: str) -> DataFrame:
    """Orders whose every version so far is identical and that cleaning keeps."""
    states = order_states(spark, states_path)
    single = states.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("order_id", "lo.*")
    return single.filter(~unbalanced_or_negative(single))


def daily_order_leakage(spark: SparkSession, states_path: str) -> DataFrame:
    """The current per-day result: kept orders, gross revenue and header leakage
    (discount + shipping + fee; an order with a NULL among them adds nothing)."""
    orders = current_orders(spark, states_path)
    leak = F.col("discount_amount") + F.col("shipping_cost") + F.col("payment_fee")
    return (
        orders.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.sum("gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
            F.sum(leak).cast("decimal(22,2)").alias("header_leakage"),
        )
        .orderBy("order_date")
    )
