"""Shared steps of the vector searches: which vectors take part, and how queries meet all others in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import text as T

#: A block holds about so many vector components.
BLOCK_NUMBERS = 1 << 19


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def usable_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """vec_id, vector and the ``others`` columns of the rows that can be compared, one row for each vec_id.

    Left out are rows with a null id, vector, component or ``others`` column,
    with a component that isn't finite, and with a vector of another length
    than most. Of several rows with one id, the one with the least vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    there = F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)
    for name in others:
        there &= F.col(name).isNotNull()
    rows = rows.where(there)
    usual = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    rows = rows.where(F.size("embedding") == (usual.size if usual else 0))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *others)).alias("row"))
    return one.select("vec_id", F.col("row.embedding").alias("vector"), *(f"row.{name}" for name in others))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def answered_in_blocks(entries: DataFrame, queries: DataFrame, blocks: int, index: Callable[[pa.RecordBatch], object], answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], declared: str) -> DataFrame:
    """What ``answer`` makes of each query and the index of each block that the query is sent to.

    Both tables have a column ``block``. A task holds the index of one block,
    while the block's queries pass by in batches. So memory doesn't depend on
    the number of queries, or of blocks.
    """
    rows = entries.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, ready = None, [], None
        for rows in batches:
            block, asks = rows.column("block").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(block)]):
                part = rows.slice(begin, end - begin)
                if end > begin and not asks[begin]:
                    waiting, ready = [*(waiting if held == block[begin] else []), part], None
                    held = block[begin]
                elif end > begin and held == block[begin]:
                    ready = ready or index(pa.concat_batches(waiting))
                    yield answer(ready, part)

    return rows.repartition(max(blocks, 1), "block").sortWithinPartitions("block", "asks").mapInArrow(meet, declared)


def first_of_each(asking: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores for each asking number, ties by smaller id."""
    order = np.lexsort((ids, -scores, asking))
    begins = np.flatnonzero(np.diff(asking[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < most]


def ranked(found: DataFrame, by: list[str], score: str, id_name: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score for each ``by``, with their rank from 1; ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), id_name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
