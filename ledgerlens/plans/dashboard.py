"""The sales report's start-up job: compute and write every panel's table.

One run reads the sales table, fixes one analysis date for all panels,
scores customers once and aggregates products once, then writes each panel
as its own table and returns the product detail table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import portfolio, products, rfm, segments
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_sale_records

PANELS = (
    "segment_report",
    "customer_kpis",
    "segment_profile",
    "product_summary",
    "product_kpis",
    "top_products_by_revenue",
    "top_products_by_units",
    "abc_revenue_mix",
    "bcg_analysis",
    "product_portfolio",
)


def report_panels(tx: DataFrame) -> dict[str, DataFrame]:
    """Every panel of the report as a lazy DataFrame, sharing one analysis date."""
    as_of = tx.agg(F.max("transaction_date")).first()[0]
    scored = rfm.rfm_segmentation(tx, as_of=as_of).persist()
    stats = segments.segment_stats(scored).persist()
    per_product = portfolio.product_period_metrics(tx, as_of=as_of).persist()
    summary = per_product.select(
        "product_id",
        "quantity",
        "total_amount",
        "num_sales",
        products.rounded_unit_price(F.col("total_amount"), F.col("quantity")).alias("avg_price"),
    )
    bcg = portfolio.bcg_classify(per_product)
    classified = portfolio.abc_classify(bcg).persist()
    detail = classified.select(
        *portfolio.ABC_COLUMNS,
        portfolio.round_half_even("market_share", 4).alias("market_share"),
        portfolio.round_half_even("growth_rate", 1).alias("growth_rate"),
        "bcg_category",
    )
    return {
        "segment_report": segments.segment_report(stats),
        "customer_kpis": segments.customer_kpis(scored),
        "segment_profile": segments.segment_profile(stats),
        "product_summary": summary,
        "product_kpis": products.product_kpis(summary),
        "top_products_by_revenue": products.top_products_by_revenue(summary),
        "top_products_by_units": products.top_products_by_units(summary),
        "abc_revenue_mix": portfolio.abc_revenue_mix(classified),
        "bcg_analysis": classified.select(*portfolio.BCG_COLUMNS),
        "product_portfolio": detail,
    }


def refresh_dashboard(spark: SparkSession, tx: DataFrame, out_dir: str, parallel_writes: int = 4) -> dict[str, str]:
    """Write every panel under ``out_dir``; returns panel name -> table path.

    Most panels are small aggregates of the same cached inputs, so they are
    written by several concurrent Spark jobs; a cached input is computed
    once and read by every job that needs it.
    """
    paths = {name: f"{out_dir}/{name}" for name in PANELS}
    panels = report_panels(tx)
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = [
            pool.submit(frame.write.mode("errorifexists").parquet, paths[name]) for name, frame in panels.items()
        ]
        for future in futures:
            future.result()
    return paths


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels from the sales table and return the product detail table."""
    paths = refresh_dashboard(spark, read_sale_records(spark, data_dir), new_run_dir(spark, "dashboard"))
    return spark.read.parquet(paths["product_portfolio"])
