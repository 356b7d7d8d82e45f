"""Scores toxicity of whole texts with a recurrent reader over overlapping windows.

For each word the reader gets a vector learned for the word itself and one of its
character n-grams, so unseen forms of a known stem still tell. A document is as toxic as its
worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import packed, read_documents, read_labels, unpacked
from ledgerlens.llm.quality import held_out
from ledgerlens.llm.recurrent import AttentiveReader, added_up, sigmoid
from ledgerlens.llm.subwords import SLICE_WORDS, Sample, Vocabulary, labelled_sample, sums, trained_vectors, vocabulary

WINDOW_WORDS, STEP_WORDS = 48, 32
#: The network learns from at most so many documents of each class, of up to so many bytes.
SAMPLE_EACH, SAMPLE_BYTES = 3_000, 8_000
#: Texts are scored in groups of about so many bytes, and their words get vectors so many at a time, to save memory.
SCORED_BYTES, SCORED_WORDS = 1 << 18, 1 << 12
#: Words and their n-grams are hashed into 2^BITS places, each with a vector.
BITS, VECTOR_SIZE = 18, 8
REJECT_FROM = 0.7


@dataclass
class SpelledWords:
    """What the reader gets for the words of a vocabulary: the word's own vector beside the average of its character n-grams'.

    Features without a vector, too rare to learn from, have zeros and keep them.
    """

    table: np.ndarray
    known: Vocabulary
    rate: float = 0.02

    @cached_property
    def learns(self) -> np.ndarray:
        return self.table.any(axis=1)

    @cached_property
    def steepness(self) -> np.ndarray:
        return np.full(len(self.table), 1e-8)

    def _ngrams(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = self.known.first[words + 1] - self.known.first[words] - 1
        return self.known.ids[T.gathered(self.known.first[words] + 1, count)], count

    def vectors(self, words: np.ndarray, at_once: int = SLICE_WORDS) -> np.ndarray:
        out = np.empty((len(words), 2 * self.table.shape[1]), dtype=np.float32)
        for begin in range(0, len(words), at_once):
            some = words[begin : begin + at_once]
            ngrams, count = self._ngrams(some)
            average = sums(self.table[ngrams], np.append(0, np.cumsum(count))) / np.maximum(count, 1)[:, None]
            out[begin : begin + at_once] = np.concatenate([self.table[self.known.ids[self.known.first[some]]], average], axis=1)
        return out

    def learn(self, words: np.ndarray, slopes: np.ndarray) -> None:
        ngrams, count = self._ngrams(words)
        size = self.table.shape[1]
        shares = np.repeat(slopes[:, size:] / np.maximum(count, 1)[:, None], count, axis=0)
        features, which = np.unique(np.append(self.known.ids[self.known.first[words]], ngrams), return_inverse=True)
        slope = added_up(np.concatenate([slopes[:, :size], shares]), which, len(features))
        use = self.learns[features]
        features, slope = features[use], slope[use]
        self.steepness[features] += (slope**2).mean(axis=1)
        self.table[features] -= (self.rate * slope / np.sqrt(self.steepness[features])[:, None]).astype(np.float32)


@dataclass
class ToxicityModel:
    """table: the learned vector of each hashed word and character n-gram."""

    table: np.ndarray
    reader: AttentiveReader
    shift: float

    def scores(self, texts: T.Texts) -> np.ndarray:
        """Probability that each text is toxic; 0 for one without words."""
        texts = T.Texts(texts.first_row, T.ASCII_LOWER[texts.data], texts.offsets)
        known = vocabulary(texts, BITS)
        row, words = windows(known, WINDOW_WORDS, STEP_WORDS)
        worst = np.full(len(texts), -np.inf)
        if len(row):
            vectors = SpelledWords(self.table, known).vectors(np.arange(len(known.first) - 1), SCORED_WORDS)
            np.maximum.at(worst, row, self.reader.log_odds(vectors, words) + self.shift)
        return sigmoid(np.maximum(worst, -700))


def windows(known: Vocabulary, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and word numbers of every window; the last of a row may be shorter and ends with -1s."""
    counts = known.words.counts
    each = np.where(counts > 0, 1 + np.maximum(-(-(counts - size) // step), 0), 0)
    row = np.repeat(np.arange(len(counts)), each)
    start = known.words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)) * step
    at = start[:, None] + np.arange(size)
    inside = at < known.words.first[row + 1][:, None]
    return row, np.where(inside, np.append(known.which, -1)[np.where(inside, at, -1)], -1)


def toxicity_model(documents: DataFrame, labels: DataFrame, away: F.Column) -> ToxicityModel:
    """Learn the toxic label (1 toxic, 0 not) from documents that aren't held out.

    Training takes many times the memory of its texts, so a task does it. The driver
    would keep most of that memory for the rest of the session.
    """
    context = documents.sparkSession.sparkContext
    sample = context.broadcast(labelled_sample(documents, labels, "toxic", away, SAMPLE_EACH, SAMPLE_BYTES))
    return context.parallelize([0], 1).map(lambda _: trained_reader(sample.value)).first()


def trained_reader(sample: Sample) -> ToxicityModel:
    """Two thirds of the documents give the vectors their start, as averages that tell
    toxic from other documents. The others teach the network, and the vectors with it.

    A toxic document has harmless windows too, so of its windows only the worst,
    and those worse than nearly all harmless ones, go on as toxic.
    """
    texts = T.Texts(0, T.ASCII_LOWER[sample.texts.data], sample.texts.offsets)
    known, reader = vocabulary(texts, BITS), AttentiveReader(2 * VECTOR_SIZE)
    row, words = windows(known, WINDOW_WORDS, STEP_WORDS)
    if not len(row):
        return ToxicityModel(np.zeros((1 << BITS, VECTOR_SIZE), np.float32), reader, 0.0)
    starts = np.arange(len(texts)) % 3 > 0
    lengths = np.diff(texts.offsets)
    first_texts = T.Texts(0, texts.data[np.repeat(starts, lengths)], np.append(0, np.cumsum(lengths[starts])))
    first = trained_vectors(first_texts, T.words(first_texts).rows, sample.labels[starts], BITS, VECTOR_SIZE)
    inputs = SpelledWords(first.table, known)
    vectors, toxic = inputs.vectors(np.arange(len(known.first) - 1), SCORED_WORDS), sample.labels[row] == 1
    tells = vectors @ np.tile(first.weights, 2)
    told = np.where(words >= 0, tells[words], -np.inf).max(axis=1)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, row, told)
    usual = np.quantile(told[~toxic], 0.99) if (~toxic).any() else 0.0
    toxic &= (told > usual) | (told == worst[row])
    use = ~starts[row]
    reader.train(inputs, words[use], toxic[use].astype(np.float32))
    return ToxicityModel(inputs.table, reader, sample.shift)


def with_scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Packed documents with their score, a few megabytes of text at a time."""
    for rows in T.sliced(batches, 1):
        scores = [model.scores(texts) for texts in T.grouped_texts(rows.column(1), SCORED_BYTES)]
        yield rows.append_column("score", pa.array(np.concatenate(scores)))


def _scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Packed documents with their score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_scores(batches, shared.value)

    rest = documents.schema["rest"].dataType.simpleString()
    return documents.mapInArrow(score, f"row_key bigint, text string, rest {rest}, score double")


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; higher is more toxic.

    Null and empty texts score 0. Repeated rows are scored one by one. Columns
    other than doc_id and text are ignored.
    """
    return _scored(packed(documents.select("doc_id", "text")), model).select("rest.doc_id", "score")


def without_toxic(documents: DataFrame, labels: DataFrame, away: F.Column) -> DataFrame:
    """The documents that score under the limit, with all their columns."""
    model = toxicity_model(documents, labels, away)
    return unpacked(_scored(packed(documents), model).where(F.col("score") < REJECT_FROM), documents)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out from training."""
    documents, away = read_documents(spark, data_dir), held_out(3, 1)
    scores = toxicity_scores(documents, toxicity_model(documents, read_labels(spark, data_dir), away))
    return scores.select("doc_id", away.alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
