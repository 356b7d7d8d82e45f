"""The nightly run: from delivered files and the sales table to clean sales, scores and product classes.

Each table is written to a folder of its own, then named in the log ``finished``.
Readers go by the log, so a table half written when a run stopped is never read.
The same run started again keeps the tables that the log names and writes the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import portfolio, rfm, segments
from ledgerlens.operators.quality import distinct_transactions
from ledgerlens.plans.feed import new_sales
from ledgerlens.schemas import SALE_RECORDS
from ledgerlens.session import new_run_dir
from ledgerlens.sources import feed
from ledgerlens.sources.tables import read_sale_records, read_transaction_feed

_FINISHED = "table_name string, folder string"


def clean_sales(sales: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per sale: the table's own, then delivered ones whose transaction ID it doesn't hold."""
    delivered = new_sales(sales, feed.first_deliveries(classified))
    return distinct_transactions(sales).unionByName(delivered.select(*SALE_RECORDS.fieldNames()))


def finished_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The tables that the run in ``run_dir`` has completed, by name."""
    # An empty append creates the log on first use and changes nothing later.
    spark.createDataFrame([], _FINISHED).write.mode("append").parquet(f"{run_dir}/finished")
    log = spark.read.schema(_FINISHED).parquet(f"{run_dir}/finished").collect()
    return {row.table_name: spark.read.parquet(f"{run_dir}/{row.folder}") for row in log}


def refresh_sales_report(spark: SparkSession, sales: DataFrame, lines: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Write, or finish writing, the tables of one night; returns them by name.

    rejected_lines: delivered lines that break a rule, with the rule. sales: one
    row per sale. customers: scores and segments. segment_counts: customers per
    segment. products: Pareto class and growth-share quadrant of each product.
    The last three are computed from the written sales.
    """
    classified = feed.classify_lines(lines)
    tables = finished_tables(spark, run_dir)
    steps = {
        "rejected_lines": lambda: feed.rejected_lines(classified),
        "sales": lambda: clean_sales(sales, classified),
        "customers": lambda: rfm.rfm_segmentation(tables["sales"], on_duplicate_edges="keep"),
        "segment_counts": lambda: segments.segment_counts(tables["customers"]),
        "products": lambda: portfolio.product_portfolio(portfolio.product_period_metrics(tables["sales"])),
    }
    for name, rows in steps.items():
        if name not in tables:
            folder = f"{name}/{uuid.uuid4().hex}"
            rows().write.parquet(f"{run_dir}/{folder}")
            spark.createDataFrame([(name, folder)], _FINISHED).write.mode("append").parquet(f"{run_dir}/finished")
            tables[name] = spark.read.parquet(f"{run_dir}/{folder}")
    return tables


def nightly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole night's work in a new folder and return the scored customers."""
    sales, lines = read_sale_records(spark, data_dir), read_transaction_feed(spark, data_dir)
    return refresh_sales_report(spark, sales, lines, new_run_dir(spark, "nightly"))["customers"]
