"""Parquet tables read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded sales table: one row per loaded sale line, repeats included."""
    return read_table(spark, data_dir, "sale_records", schemas.SALE_RECORDS)


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog", schemas.PRODUCT_CATALOG)


def read_growth_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "growth_estimates", schemas.GROWTH_ESTIMATES)


def read_estimate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period that each supplied growth rate describes."""
    return read_table(spark, data_dir, "estimate_periods", schemas.ESTIMATE_PERIODS)


def read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales CSV files, one row per raw line."""
    return read_table(spark, data_dir, "transaction_feed", schemas.TRANSACTION_FEED)
