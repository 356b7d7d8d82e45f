"""Streams over the delivered sales lines: each job takes (spark, data_dir).

A job takes all lines delivered so far and returns the table it keeps. Its
tables lie in a folder of its own run; to go on from an earlier run, call
``streaming.feed_stream`` with that run's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_run_dir
from ledgerlens.streaming import feed_stream


def feed_path(data_dir: str) -> str:
    """The table of delivered lines. As a pattern it may be one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/transaction_feed.parquet*"


def _totals(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    work_dir = new_run_dir(spark, f"stream_{table}")
    feed_stream.start_sales(spark, feed_path(data_dir), work_dir, [table]).awaitTermination()
    return feed_stream.current_totals(spark, work_dir, table)


def stream_ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales taken from the delivered lines; rejected lines go to a quarantine table."""
    work_dir = new_run_dir(spark, "stream_sales")
    sales = feed_stream.start_sales(spark, feed_path(data_dir), work_dir, [])
    feed_stream.start_quarantine(spark, feed_path(data_dir), work_dir).awaitTermination()
    sales.awaitTermination()
    return feed_stream.ingested_sales(spark, work_dir)


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase, number of purchases and spend per customer."""
    return _totals(spark, data_dir, "customers")


def stream_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and margin per product."""
    return _totals(spark, data_dir, "products")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per sale date; late lines correct earlier days."""
    return _totals(spark, data_dir, "days")


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and segments of all customers, renewed for each delivered file."""
    return _totals(spark, data_dir, "scores")


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment, renewed for each delivered file."""
    return _totals(spark, data_dir, "segments")
