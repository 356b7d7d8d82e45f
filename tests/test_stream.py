"""The feed stream, stopped and started again, ends where the batch jobs do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import rfm
from ledgerlens.plans import feed as feed_jobs
from ledgerlens.sources.tables import read_transaction_feed
from ledgerlens.streaming import feed_stream

MONEY = "decimal(28,2)"


def _same_rows(got: DataFrame, want: DataFrame) -> None:
    got = got.select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def _sum(column: str, kind: str = MONEY):
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def test_stream_in_parts_equals_the_batch_results(spark, sf001, scratch_dir):
    lines = read_transaction_feed(spark, sf001)
    table, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    arrivals = [r[0] for r in lines.select("received_at").distinct().orderBy("received_at").collect()]
    middle = F.lit(arrivals[len(arrivals) // 2].isoformat(sep=" ")).cast("timestamp_ntz")

    def take_what_is_there() -> DataFrame:
        feed_stream.start_sales(spark, table, work).awaitTermination()
        feed_stream.start_quarantine(spark, table, work).awaitTermination()
        return feed_stream.ingested_sales(spark, work)

    lines.where(F.col("received_at") < middle).write.parquet(table)
    part = take_what_is_there().count()
    lines.where(F.col("received_at") >= middle).write.mode("append").parquet(table)
    every = take_what_is_there().count()
    assert 0 < part < every
    # The same lines delivered once more add nothing.
    lines.write.mode("append").parquet(table)
    batch = feed_jobs.ingest_transaction_files(spark, sf001).persist()
    _same_rows(take_what_is_there(), batch)
    rejected = spark.read.parquet(f"{work}/quarantine")
    _same_rows(rejected.distinct(), feed_jobs.feed_rejects(spark, sf001))

    customers = batch.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        _sum("total_amount").alias("monetary"),
    )
    _same_rows(feed_stream.current_totals(spark, work, "customers"), customers)
    products = batch.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("quantity", "bigint"), _sum("total_amount"), _sum("margin")
    )
    _same_rows(feed_stream.current_totals(spark, work, "products"), products)
    days = batch.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        _sum("quantity", "bigint"),
        _sum("total_amount"),
    )
    _same_rows(feed_stream.current_totals(spark, work, "days"), days)

    scored = rfm.rfm_segmentation(batch, on_duplicate_edges="keep")
    _same_rows(feed_stream.current_totals(spark, work, "scores"), scored)
    _same_rows(feed_stream.current_totals(spark, work, "segments"), scored.groupBy("segment").agg(F.count(F.lit(1)).alias("customers")))
    # Scores are kept for every delivered file, each as of that file.
    second = batch.select("loaded_at").distinct().orderBy("loaded_at").limit(2).agg(F.max("loaded_at")).first()[0]
    by_then = batch.where(F.col("loaded_at") <= F.lit(second.isoformat(sep=" ")).cast("timestamp_ntz"))
    scores = feed_stream.scores_after_file(spark, work, 0, 1)
    _same_rows(scores, rfm.rfm_segmentation(by_then, on_duplicate_edges="keep"))
