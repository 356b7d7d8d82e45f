"""Reading the document tables, and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def packed(documents: DataFrame) -> DataFrame:
    """row_key, text, and every other column inside one struct, where no name can clash.

    row_key tells documents apart even if ids are null or repeat. Rows equal in
    doc_id and text get the same key: they are one document stated more than
    once, and each of them gets that document's result.
    """
    rest = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text", F.struct(*rest).alias("rest"))


def unpacked(frame: DataFrame, like: DataFrame) -> DataFrame:
    """The documents of a packed frame again, with the columns of ``like``."""
    return frame.select(*(F.col("text") if name == "text" else F.col(f"rest.`{name}`").alias(name) for name in like.columns))


def with_marks(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """Packed documents, each with what ``marks`` has for its row_key.

    The marks are the hashed side, so texts are shuffled but never sorted.
    """
    return documents.join(marks.hint("shuffle_hash"), "row_key", "left")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor. The shuffle
    files of the step are dropped as soon as its table is written.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_SHUFFLES)
        else:
            spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
