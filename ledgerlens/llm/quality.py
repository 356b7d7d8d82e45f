"""Scores text quality with subword vectors learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import read_documents, read_labels
from ledgerlens.llm.subwords import SubwordVectors, labelled_sample, trained_vectors

#: The classifier learns from at most so many documents of each class, of up to so many bytes.
SAMPLE_EACH, SAMPLE_BYTES = 2_000, 16_000
KEEP_FROM = 0.7


def held_out(every: int, remainder: int) -> F.Column:
    """Whether a document is kept away from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % every == remainder, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame, away: F.Column) -> SubwordVectors:
    """Learn the quality label (1 good, 0 bad) from documents that aren't held out."""
    sample = labelled_sample(documents, labels, "quality", away, SAMPLE_EACH, SAMPLE_BYTES)
    model = trained_vectors(sample.texts, T.words(sample.texts).rows, sample.labels)
    model.bias += sample.shift
    return model


def quality_scores(documents: DataFrame, model: SubwordVectors) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; higher is better.

    Null and empty texts get the score of a text without any features. Repeated
    rows are scored one by one. Columns other than doc_id and text are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    declared = "doc_id bigint, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                yield T.batch(schema, rows.column(0).slice(texts.first_row, len(texts)), shared.value.scores(texts))

    return documents.select("doc_id", "text").mapInArrow(score, declared)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    documents, away = read_documents(spark, data_dir), held_out(4, 2)
    scores = quality_scores(documents, quality_model(documents, read_labels(spark, data_dir), away))
    return scores.select("doc_id", away.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
