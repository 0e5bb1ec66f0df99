"""The order-header stream ends equal to the batch rule, with late rows arriving
last, repeats, conflicting versions and a restart from the checkpoint."""

import os

import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import frames
from marginscope.schemas import schema_of
from marginscope.streaming.daily_leakage import daily_order_leakage, start_daily_order_leakage

BATCH_RULE = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
k AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
  AND NOT coalesce(gross_revenue < 0, false) AND NOT coalesce(net_revenue < 0, false)
  AND NOT coalesce(net_revenue <> gross_revenue - discount_amount, false))
SELECT order_date, count(*) AS orders, CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
  CAST(sum(discount_amount + shipping_cost + payment_fee) AS DECIMAL(22,2)) AS header_leakage
FROM k GROUP BY order_date
"""


def _split_into_files(source, folder, parts):
    """Write the header rows as ``parts`` files; rows dated 2023 go into the last one."""
    t = pq.read_table(source)
    is_late = pc.fill_null(pc.less(t["order_date"], pa.scalar(datetime.date(2024, 1, 1))), False)
    late, rest = t.filter(is_late), t.filter(pc.invert(is_late))
    chunks = [
        rest.take(list(range(i, rest.num_rows, parts - 1))) for i in range(parts - 1)
    ] + [late]
    os.makedirs(folder)
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_equals_batch_after_restart(spark, workdir):
    src = frames.data_dir("odd")
    headers = os.path.join(workdir, "headers")
    _split_into_files(os.path.join(src, "shop_orders.parquet"), headers, 5)
    files = sorted(os.listdir(headers))
    first = os.path.join(workdir, "first")
    os.makedirs(first)
    for f in files[:2]:
        os.link(os.path.join(headers, f), os.path.join(first, f))
    ckpt, deltas = os.path.join(workdir, "ckpt"), os.path.join(workdir, "deltas")
    start_daily_order_leakage(spark, first, ckpt, deltas, files_per_batch=1)
    # The stream stops; more files arrive in the same folder; it restarts.
    for f in files[2:]:
        os.link(os.path.join(headers, f), os.path.join(first, f))
    start_daily_order_leakage(spark, first, ckpt, deltas, files_per_batch=2)
    got = daily_order_leakage(spark, deltas)
    cols = got.columns
    want = frames.rows_of_duck(frames.duck(src), BATCH_RULE, cols)
    assert frames.diff_rows(frames.rows_of_spark(got, cols), want, tol=0.0) is None


def test_replayed_batch_is_not_double_counted(spark, workdir):
    src = frames.data_dir("sf0.001")
    headers = os.path.join(workdir, "headers")
    _split_into_files(os.path.join(src, "shop_orders.parquet"), headers, 3)
    ckpt, deltas = os.path.join(workdir, "ckpt"), os.path.join(workdir, "deltas")
    start_daily_order_leakage(spark, headers, ckpt, deltas)
    before = sorted(map(tuple, daily_order_leakage(spark, deltas).collect()))
    start_daily_order_leakage(spark, headers, ckpt, deltas)
    assert sorted(map(tuple, daily_order_leakage(spark, deltas).collect())) == before
    assert schema_of("orders").fieldNames()[0] == "order_id"


def test_small_files_share_a_batch(spark, workdir):
    src = frames.data_dir("sf0.001")
    headers, states = os.path.join(workdir, "headers"), os.path.join(workdir, "states")
    _split_into_files(os.path.join(src, "shop_orders.parquet"), headers, 6)
    query = start_daily_order_leakage(spark, headers, os.path.join(workdir, "ckpt"), states, files_per_batch=None)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    want = frames.rows_of_duck(frames.duck(src), BATCH_RULE, ["order_date", "orders"])
    got = frames.rows_of_spark(daily_order_leakage(spark, states), ["order_date", "orders"])
    assert frames.diff_rows(got, want, tol=0.0) is None
