"""Publishing layers, the stored fact, the mart and a month refresh."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import frames
from golden import write_golden
from marginscope import jobs
from marginscope.operators.quality import require_clean
from marginscope.plans import analysis, drilldown, publish, reports


def test_stage_and_publish_round_trip(spark, workdir):
    src = frames.data_dir("sf0.001")
    root = os.path.join(workdir, "out")
    counts = {r.table_name: r.rows for r in publish.stage_sources(spark, src, root).collect()}
    cleaned = jobs.cleaned_tables(spark, src)
    assert counts == {k: v.count() for k, v in cleaned.as_dict().items()}
    for layer in ("raw", "staging", "checks", "quarantine", "cleaned"):
        assert os.path.isdir(os.path.join(root, layer))
    stored = spark.read.parquet(os.path.join(root, "cleaned", "orders"))
    assert stored.schema == cleaned.orders.schema
    mart = {r.table_name: r.rows for r in publish.publish_star_schema(spark, root).collect()}
    assert set(mart) == {"dim_customers", "dim_products", "dim_dates", "fact_orders", "fact_order_items"}
    assert spark.table("margin_mart.fact_orders").count() == mart["fact_orders"]
    # A second publish replaces the tables whole.
    again = {r.table_name: r.rows for r in publish.publish_star_schema(spark, root).collect()}
    assert again == mart


def test_stored_fact_and_month_refresh(spark, workdir):
    src = frames.data_dir("sf0.001")
    root = os.path.join(workdir, "out")
    publish.stage_sources(spark, src, root)
    fact = publish.build_flat_fact(spark, root)
    full = fact.count()
    month = publish.refresh_fact_month(spark, src, root, "2024-11-01")
    expected = jobs.fact_of(spark, src).filter(
        (F.col("order_date") >= "2024-11-01") & (F.col("order_date") < "2024-12-01")
    )
    cols = expected.columns
    assert frames.diff_rows(
        frames.rows_of_spark(month, cols), frames.rows_of_spark(expected, cols), tol=1e-9
    ) is None
    after = spark.read.parquet(os.path.join(root, "fact"))
    assert after.count() == full
    assert "order_month" in after.columns


def test_strict_mode_refuses_to_publish(spark, workdir):
    root = os.path.join(workdir, "out")
    with pytest.raises(ValueError):
        publish.stage_sources(spark, frames.data_dir("odd"), root, strict=True)
    assert not os.path.exists(os.path.join(root, "cleaned"))


def test_golden_shop_passes_strict_staging(spark, workdir):
    src = write_golden(spark, os.path.join(workdir, "src"))
    root = os.path.join(workdir, "out")
    publish.stage_sources(spark, src, root, strict=True)
    audit = jobs.audit_cleaned_links(spark, src)
    require_clean(audit)


def test_published_reports_equal_reports_over_the_fact(spark, workdir):
    src = frames.data_dir("sf0.001")
    root = os.path.join(workdir, "out")
    publish.stage_sources(spark, src, root)
    publish.build_flat_fact(spark, root)
    counts = {r.table_name: r.rows for r in publish.publish_reports(spark, root).collect()}
    fact = jobs.fact_of(spark, src)
    names = ("leakage_by_channel", "leakage_pareto", "revenue_waterfall", "campaign_margin",
             "leakage_by_year_quarter", "refund_matrix", "refund_reason_matrix")
    for name in names:
        want = publish.report_builders()[name](fact)
        got = spark.read.parquet(os.path.join(root, "reports", name))
        cols = want.columns
        assert counts[name] == want.count()
        assert frames.diff_rows(frames.rows_of_spark(got, cols), frames.rows_of_spark(want, cols)) is None


def test_refresh_follows_changed_and_removed_orders(spark, workdir):
    src, root = write_golden(spark, os.path.join(workdir, "src")), os.path.join(workdir, "out")
    publish.stage_sources(spark, src, root)
    publish.build_flat_fact(spark, root)
    before = spark.read.parquet(os.path.join(root, "fact"))
    months = {str(r.order_month): r["count"] for r in before.groupBy("order_month").count().collect()}
    month = max(months)
    orders = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    left = orders.filter(F.trunc("order_date", "month") != F.lit(month).cast("date")).toPandas()
    changed = os.path.join(workdir, "changed")
    os.makedirs(changed)
    for name in os.listdir(src):
        if name != "shop_orders.parquet":
            os.symlink(os.path.join(src, name), os.path.join(changed, name))
    spark.createDataFrame(left, orders.schema).write.parquet(os.path.join(changed, "shop_orders.parquet"))
    assert publish.refresh_fact_month(spark, changed, root, month).count() == 0
    after = spark.read.parquet(os.path.join(root, "fact"))
    assert {str(r.order_month): r["count"] for r in after.groupBy("order_month").count().collect()} == {
        k: v for k, v in months.items() if k != month
    }


def test_publishing_jobs_run_at_the_same_time(spark):
    src = frames.data_dir("sf0.001")
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(lambda: jobs.publish_star_schema(spark, src).collect()) for _ in range(2)]
        first, second = (sorted(r.result()) for r in runs)
    assert first == second and len(first) == 5


def test_questions_over_an_empty_fact(spark):
    empty = jobs.fact_of(spark, frames.data_dir("sf0.001")).limit(0)
    assert reports.pareto_summary(empty).collect()[0].top_orders == 0
    assert reports.recovery_estimates(empty).count() == 5
    for question in (analysis.leakage_pareto, analysis.loss_making_products, drilldown.refunds_by_product):
        assert question(empty).collect() == []


def test_refund_matrix_holds_all_refund_value(spark):
    fact = jobs.fact_of(spark, frames.data_dir("sf0.01"))
    cells = [v for row in reports.refund_matrix(fact).collect() for v in row[1:] if v is not None]
    assert sum(cells) == pytest.approx(fact.agg(F.sum("allocated_refund")).first()[0], abs=0.5)
