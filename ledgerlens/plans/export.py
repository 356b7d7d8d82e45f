"""CSV round trips of the sales table and of scored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import rfm
from ledgerlens.session import new_run_dir
from ledgerlens.sources import csv_files
from ledgerlens.sources.tables import read_sale_records


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table as headed CSV in date order and read it back."""
    path = new_run_dir(spark, "export_transactions_csv")
    csv_files.write_transactions_csv(read_sale_records(spark, data_dir), path)
    return csv_files.read_transactions_csv(spark, path)


def scores_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save scored customers with the report's headers and read them back."""
    path = new_run_dir(spark, "scores_csv")
    csv_files.write_scores_csv(rfm.rfm_segmentation(read_sale_records(spark, data_dir)), path)
    return csv_files.read_scores_csv(spark, path)


# DuckDB statements of what the jobs above return, over views named after the
# tables; tests compare each job with its statement.

EXPORT_TRANSACTIONS_CSV_SQL = """
SELECT transaction_id, customer_id, transaction_date, product_id, quantity, unit_price, unit_cost,
       category, total_amount, total_cost, margin
FROM sale_records
"""
