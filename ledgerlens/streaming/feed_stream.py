"""Continuous ingestion of delivered sales lines with Structured Streaming.

The stream reads the table of delivered lines (file name, line number, text,
arrival time) as Parquet files are added to it, and checks the lines with the
batch rules (``sources.feed``). A streaming aggregation keeps the first line of
every transaction ID in the state store, so an ID is taken once, ever, and a
batch looks up only its own IDs. ``FeedBatches`` stores each batch's new sales
and folds them into the totals asked for.

Every write goes to the partition of its own batch and replaces it, and a batch
in the commit log is skipped, so a replay after a stop neither loses nor repeats
a sale. Totals are versioned by batch; the last two versions stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlens.functions import instant, whole_days_between
from ledgerlens.operators.history import SNAPSHOT, running_totals
from ledgerlens.operators.score_history import score_stretches, steps_of_stretches
from ledgerlens.schemas import MONEY_SUM, SALE_RECORDS, SCORED_CUSTOMERS, TRANSACTION_FEED
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import feed

BATCH = "batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


COMMITS = _schema((BATCH, LongType()), ("files", IntegerType()), ("analysis_date", TimestampNTZType()))
SALES = StructType(SALE_RECORDS.fields + _schema(("file_name", StringType()), ("line_no", LongType())).fields)
CUSTOMERS = _schema(
    ("customer_id", StringType()), ("last_purchase", TimestampNTZType()), ("frequency", LongType()), ("monetary", MONEY_SUM)
)
PRODUCTS = _schema(
    ("product_id", StringType()), ("lines", LongType()), ("quantity", LongType()), ("total_amount", MONEY_SUM), ("margin", MONEY_SUM)
)
DAYS = _schema(
    ("sale_date", DateType()), ("lines", LongType()), ("customers", LongType()), ("quantity", LongType()), ("total_amount", MONEY_SUM)
)
# Who bought on which day: distinct customers per day stay exact without reading the sales again.
DAY_CUSTOMERS = _schema(("customer_id", StringType()), ("sale_date", DateType()))
# The delivered files of a batch that brought new sales; snapshot is the file's place in its batch, from 0.
FILES = _schema((SNAPSHOT, IntegerType()), ("file_name", StringType()), ("loaded_at", TimestampNTZType()), ("analysis_date", TimestampNTZType()))
# Scored customers, from the file ``since`` to the file ``until`` of the batch. Recency follows from the analysis date of a file.
SCORES = StructType(
    [
        *_schema(("since", IntegerType()), ("until", IntegerType()), ("last_purchase", TimestampNTZType())).fields,
        *[field for field in SCORED_CUSTOMERS.fields if field.name != "recency"],
    ]
)
SEGMENT_SIZES = _schema((SNAPSHOT, IntegerType()), ("segment", StringType()), ("customers", LongType()))

#: Totals that can be kept, by table name, and the others that some of them are made from.
TOTALS = {"customers": CUSTOMERS, "products": PRODUCTS, "days": DAYS, "scores": SCORES, "segments": SEGMENT_SIZES}
MADE_FROM = {"scores": {"customers"}, "segments": {"customers", "scores"}}


def delivered_lines(spark: SparkSession, feed_path: str) -> DataFrame:
    """Stream of checked lines from the Parquet files under ``feed_path`` (a pattern may name a single file)."""
    return feed.classify_lines(spark.readStream.schema(TRANSACTION_FEED).parquet(feed_path))


def new_sales(lines: DataFrame) -> DataFrame:
    """Sales whose transaction ID no earlier batch had; the first delivered line of a batch counts.

    The time of a batch is the same for all its rows, so an ID is new as long
    as the first and the latest batch that had it are one.
    """
    per_id = (
        lines.where(F.col("status") == feed.VALID)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(feed.first_line().alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))
    )
    return feed.sales_of_first_lines(per_id.where(F.col("since") == F.col("until")))


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


class FeedBatches:
    """The ``foreachBatch`` function of the sales stream; see the module docstring."""

    def __init__(self, spark: SparkSession, work_dir: str, totals: Sequence[str]):
        self.spark, self.work_dir, self.totals = spark, work_dir, totals
        self.versions: list[int] = []
        checkpoint_dir(spark)
        # An empty append creates the log on first use and changes nothing later.
        spark.createDataFrame([], COMMITS).write.mode("append").parquet(f"{work_dir}/commits")

    def __call__(self, sales: DataFrame, batch_id: int) -> None:
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.work_dir}/commits")
        earlier = F.col(BATCH) < batch_id
        previous, latest_sale, done = commits.agg(
            F.max(F.when(earlier, F.col(BATCH))), F.max(F.when(earlier, F.col("analysis_date"))), F.count_if(F.col(BATCH) == batch_id)
        ).first()
        if done:
            return
        self._write(sales, "sales", batch_id)
        added = stored_table(self.spark, self.work_dir, "sales", SALES, batch_id).persist()
        by_arrival = Window.orderBy("loaded_at", "file_name")
        # One row per delivered file of the batch.
        files = (
            added.groupBy("loaded_at", "file_name")
            .agg(F.max("transaction_date").alias("latest"))
            .select(
                "file_name",
                "loaded_at",
                (F.row_number().over(by_arrival) - 1).alias(SNAPSHOT),
                F.greatest(F.max("latest").over(by_arrival), instant(latest_sale)).alias("analysis_date"),
            )
            .persist()
        )
        count, analysis_date = files.agg(F.count(F.lit(1)), F.max("analysis_date")).first()
        if count:
            for name in self.totals:
                getattr(self, f"_add_{name}")(added, files, count, batch_id, previous)
            self.spark.createDataFrame([(batch_id, count, analysis_date)], COMMITS).write.mode("append").parquet(f"{self.work_dir}/commits")
            self._drop_old_versions(batch_id)
        files.unpersist()
        added.unpersist()

    def _write(self, rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
        """Replace this batch's partition only, so a replay writes the same rows again."""
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions, BATCH)
            .parquet(f"{self.work_dir}/{table}")
        )

    def _merge(self, delta: DataFrame, table: str, batch_id: int, previous: int | None) -> None:
        """Write the next version: the previous one plus ``delta``, added up by the first column."""
        key, *values = TOTALS[table].fields
        merged = (
            stored_table(self.spark, self.work_dir, table, TOTALS[table], previous)
            .unionByName(delta)
            .groupBy(key.name)
            .agg(
                *[
                    (F.max if isinstance(v.dataType, TimestampNTZType) else F.sum)(v.name).cast(v.dataType).alias(v.name)
                    for v in values
                ]
            )
        )
        self._write(merged, table, batch_id)

    def _add_customers(self, added: DataFrame, files: DataFrame, count: int, batch_id: int, previous: int | None) -> None:
        self._merge(_customer_changes(added, "customer_id"), "customers", batch_id, previous)

    def _add_products(self, added: DataFrame, files: DataFrame, count: int, batch_id: int, previous: int | None) -> None:
        delta = added.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("lines"), *[_sum(c).alias(c) for c in ("quantity", "total_amount", "margin")]
        )
        self._merge(delta, "products", batch_id, previous)

    def _add_days(self, added: DataFrame, files: DataFrame, count: int, batch_id: int, previous: int | None) -> None:
        """Late lines count for the day of their sale. Only the days that the batch touches are read."""
        sales = added.withColumn("sale_date", F.to_date("transaction_date"))
        # The calendar days of the batch: a short list.
        touched = [day for (day,) in sales.select("sale_date").distinct().collect()]
        known = (
            stored_table(self.spark, self.work_dir, "day_customers", DAY_CUSTOMERS, None if previous is None else range(previous + 1))
            .where(F.col("sale_date").isin(touched))
        )
        pairs = sales.where(F.col("customer_id").isNotNull()).select("sale_date", "customer_id").distinct()
        # Checkpointed, because the next write goes to the table that this reads.
        first_seen = pairs.join(known, ["sale_date", "customer_id"], "left_anti").checkpoint()
        self._write(first_seen.repartition("sale_date"), "day_customers", batch_id, "sale_date")
        customers = first_seen.groupBy("sale_date").agg(F.count(F.lit(1)).alias("customers"))
        delta = sales.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("lines"), *[_sum(c).alias(c) for c in ("quantity", "total_amount")]
        )
        delta = delta.join(customers, "sale_date", "left").fillna(0, ["customers"])
        self._merge(delta, "days", batch_id, previous)

    def _add_scores(self, added: DataFrame, files: DataFrame, count: int, batch_id: int, previous: int | None) -> None:
        """Score all customers after each delivered file, and write the rows that the file changes."""
        self._write(files.coalesce(1), "files", batch_id)
        placed = added.join(files.select("loaded_at", "file_name", SNAPSHOT), ["loaded_at", "file_name"])
        changes = _customer_changes(placed, SNAPSHOT, "customer_id")
        before = stored_table(self.spark, self.work_dir, "customers", CUSTOMERS, previous).withColumn(SNAPSHOT, F.lit(-1))
        totals = running_totals(changes.unionByName(before), 0, count - 1)
        self._write(score_stretches(totals, files.select(SNAPSHOT, "analysis_date"), count), "scores", batch_id)

    def _add_segments(self, added: DataFrame, files: DataFrame, count: int, batch_id: int, previous: int | None) -> None:
        """Customers per segment after each delivered file, from the scores just written."""
        scores = stored_table(self.spark, self.work_dir, "scores", SCORES, batch_id)
        self._write(steps_of_stretches(scores, ["segment"], count - 1, "customers"), "segments", batch_id)

    def _drop_old_versions(self, batch_id: int) -> None:
        """Remove the totals that this object wrote before the last two batches."""
        self.versions.append(batch_id)
        if len(self.versions) > 2:
            old = self.versions.pop(0)
            jvm = self.spark.sparkContext._jvm
            for table in self.totals:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.work_dir}/{table}/{BATCH}={old}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _customer_changes(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull()).groupBy(*keys).agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        _sum("total_amount").cast(MONEY_SUM).alias("monetary"),
    )


def stored_table(spark: SparkSession, work_dir: str, table: str, schema: StructType, batches: int | range | None) -> DataFrame:
    """The rows that one batch, or a range of batches, wrote to a table; none for None."""
    if batches is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(f"{work_dir}/{table}")
    first, last = (batches[0], batches[-1]) if isinstance(batches, range) else (batches, batches)
    return rows.where(F.col(BATCH).between(first, last)).select(*schema.fieldNames())


def start_sales(
    spark: SparkSession, feed_path: str, work_dir: str, totals: Sequence[str] = tuple(TOTALS), every: str | None = None
) -> StreamingQuery:
    """Start, or resume, the stream of new sales and the ``totals`` kept from them.

    It takes what is there and ends, or looks again ``every`` so often (such as
    '30 seconds'). The seen IDs grow with the sales, so they are kept in
    RocksDB, on the executors' disks and in the checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    needed = set(totals).union(*(MADE_FROM.get(name, ()) for name in totals))
    kept = [name for name in TOTALS if name in needed]
    writer = new_sales(delivered_lines(spark, feed_path)).writeStream.outputMode("update")
    writer = writer.foreachBatch(FeedBatches(spark, work_dir, kept)).option("checkpointLocation", f"{work_dir}/_sales_checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_quarantine(spark: SparkSession, feed_path: str, work_dir: str, every: str | None = None) -> StreamingQuery:
    """Start, or resume, the stream that appends rejected lines and their reasons to ``work_dir``/quarantine."""
    writer = feed.rejected_lines(delivered_lines(spark, feed_path)).writeStream.format("parquet")
    writer = writer.option("path", f"{work_dir}/quarantine").option("checkpointLocation", f"{work_dir}/_quarantine_checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _last_commit(spark: SparkSession, work_dir: str) -> tuple[int | None, int | None]:
    last = spark.read.schema(COMMITS).parquet(f"{work_dir}/commits").agg(F.max(F.struct(BATCH, "files"))).first()[0]
    return tuple(last) if last else (None, None)


def ingested_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """All sales taken so far, one row per transaction ID."""
    last, _ = _last_commit(spark, work_dir)
    return stored_table(spark, work_dir, "sales", SALES, None if last is None else range(last + 1)).select(*feed.INGESTED_COLUMNS)


def scores_after_file(spark: SparkSession, work_dir: str, batch_id: int | None, snapshot: int) -> DataFrame:
    """All customers as scored after one file of a batch; ``snapshot`` is the file's place in the batch, from 0."""
    scores = stored_table(spark, work_dir, "scores", SCORES, batch_id).where(F.lit(snapshot).between(F.col("since"), F.col("until")))
    file = stored_table(spark, work_dir, "files", FILES, batch_id).where(F.col(SNAPSHOT) == snapshot)
    dated = scores.crossJoin(F.broadcast(file.select("analysis_date")))
    return dated.withColumn("recency", whole_days_between("last_purchase", "analysis_date").cast("long")).select(*SCORED_CUSTOMERS.fieldNames())


def current_totals(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """The latest totals of a table named in ``TOTALS``; of scores and segments, those after the last file."""
    last, files = _last_commit(spark, work_dir)
    latest = (files or 0) - 1
    if table == "scores":
        return scores_after_file(spark, work_dir, last, latest)
    rows = stored_table(spark, work_dir, table, TOTALS[table], last)
    return rows.where(F.col(SNAPSHOT) == latest).drop(SNAPSHOT) if SNAPSHOT in rows.columns else rows
