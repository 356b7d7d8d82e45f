"""Batch ingestion of delivered sales CSV lines into the sales table.

``ingest_feed`` parses and validates every line, writes the clean rows and a
quarantine table of rejected lines, and returns the clean rows. Only sales and
rejected lines that the tables do not hold yet are appended, so a rerun into the
same folder adds nothing, and a stopped run can go on. ``merge_into_sales`` adds to an existing sales
table only the sales it does not hold yet; running it again adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import SALE_RECORDS
from ledgerlens.session import new_run_dir
from ledgerlens.sources import feed
from ledgerlens.sources.tables import read_sale_records, read_transaction_feed


@dataclass(frozen=True)
class IngestResult:
    sales_path: str
    quarantine_path: str
    sales: DataFrame
    quarantine: DataFrame


def ingest_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestResult:
    """Classify ``lines``, write clean sales and quarantined lines under ``out_dir``.

    Lines are classified once and materialised by the writes; the returned
    frames read the written tables back, so later use does not re-parse.
    """
    classified = feed.classify_lines(lines).persist()
    sales_path, quarantine_path = f"{out_dir}/sales", f"{out_dir}/quarantine"
    _append_missing(feed.first_deliveries(classified), sales_path, ["transaction_id"])
    _append_missing(feed.rejected_lines(classified), quarantine_path, ["file_name", "line_no"])
    classified.unpersist()
    return IngestResult(
        sales_path,
        quarantine_path,
        spark.read.parquet(sales_path),
        spark.read.parquet(quarantine_path),
    )


def _append_missing(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys the table at ``path`` does not hold."""
    # An empty append creates the folder on first use and changes nothing later.
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").parquet(path)
    held = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*keys).distinct()
    rows.join(held, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale rows from the delivered files, written with a quarantine table."""
    lines = read_transaction_feed(spark, data_dir)
    return ingest_feed(spark, lines, new_run_dir(spark, "ingest_transaction_files")).sales


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.rejected_lines(feed.classify_lines(read_transaction_feed(spark, data_dir)))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = feed.classify_lines(read_transaction_feed(spark, data_dir)).persist()
    return feed.file_audit(classified, feed.first_deliveries(classified))


def new_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose transaction_id the existing table does not hold.

    The existing IDs are reduced to distinct values before the anti join,
    so the shuffle carries one row per ID rather than every copy.
    """
    held = existing.select("transaction_id").distinct()
    return incoming.join(held, "transaction_id", "left_anti")


def merge_into_sales(spark: SparkSession, base: DataFrame, added_path: str, incoming: DataFrame) -> DataFrame:
    """Append to ``added_path`` the incoming sales missing from base + added rows.

    The sales table is ``base`` plus the parquet folder ``added_path``. Only
    new transaction IDs are appended, so a rerun, or a rerun after a stop,
    adds no row twice. Returns the whole table read back.
    """
    columns = SALE_RECORDS.fieldNames()
    incoming = incoming.select(*columns)
    current = _sales_table(spark, base, added_path)
    delta = new_sales(current, incoming)
    delta.write.mode("append").parquet(added_path)
    return _sales_table(spark, base, added_path)


def _sales_table(spark: SparkSession, base: DataFrame, added_path: str) -> DataFrame:
    # An empty append creates the folder on first use and changes nothing later.
    spark.createDataFrame([], SALE_RECORDS).write.mode("append").parquet(added_path)
    added = spark.read.schema(SALE_RECORDS).parquet(added_path)
    return base.select(*SALE_RECORDS.fieldNames()).unionByName(added)


def merge_feed_into_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files' sales into the sales table, new IDs only."""
    run = new_run_dir(spark, "merge_feed_into_transactions")
    ingested = ingest_feed(spark, read_transaction_feed(spark, data_dir), f"{run}/ingest").sales
    base = read_sale_records(spark, data_dir)
    return merge_into_sales(spark, base, f"{run}/added", ingested.select(*SALE_RECORDS.fieldNames()))
