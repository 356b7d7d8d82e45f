"""Hashed word and character n-gram vectors, learned from labelled texts.

A word's features are itself and its character n-grams, hashed into one table of
vectors. A word that repeats the one before it has one feature, the same for all
such words. A text is the average of its features' vectors, with a softmax over two
classes on top. Stochastic gradient descent in numpy trains both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as T

NGRAM_SIZES = (3, 4, 5)
#: Features are made for so many distinct words at a time, to save memory.
SLICE_WORDS = 1 << 15


@dataclass
class Vocabulary:
    """The distinct words of some texts and the features of each: those of word i are ids[first[i]:first[i + 1]].

    The last entry is not a word but stands for all that repeat the one before.
    """

    words: T.Spans
    which: np.ndarray
    ids: np.ndarray
    first: np.ndarray


def vocabulary(texts: T.Texts, bits: int) -> Vocabulary:
    words = T.words(texts)
    hashes, first, which = np.unique(T.word_hashes(texts, words), return_index=True, return_inverse=True)
    lengths = (words.ends - words.starts)[first]
    ids = [np.zeros(0, dtype=np.int32)]
    for begin in range(0, len(first), SLICE_WORDS):
        some = slice(begin, begin + SLICE_WORDS)
        ids.append((_features(texts, words.starts[first[some]], lengths[some], hashes[some]) >> np.uint64(64 - bits)).astype(np.int32))
    bounds = np.append(0, np.cumsum(1 + sum(np.maximum(lengths - n + 1, 0) for n in NGRAM_SIZES)))
    again = np.append(False, which[1:] == which[:-1])[: len(which)]
    again[words.first[:-1][words.counts > 0]] = False
    which = np.where(again, len(first), which)
    ids = np.concatenate([*ids, np.zeros(1, dtype=np.int32)])
    return Vocabulary(words, which, ids, np.append(bounds, len(ids)))


def _features(texts: T.Texts, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts`` and of their character n-grams, one word after the other."""
    hasher = T.SpanHasher(texts.data[T.gathered(starts, lengths)])
    starts = np.cumsum(lengths) - lengths
    owner, features = [np.arange(len(lengths))], [hashes]
    for n in NGRAM_SIZES:
        count = np.maximum(lengths - n + 1, 0)
        at = T.gathered(starts, count)
        owner.append(np.repeat(np.arange(len(lengths)), count))
        features.append(T.mix(hasher(at, at + n) + np.uint64(n)))
    return np.concatenate(features)[np.argsort(np.concatenate(owner), kind="stable")]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the stretches between the bounds; an empty one is 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return np.diff(total[first], axis=0)


@dataclass
class SubwordVectors:
    """The table of vectors, and what the two-class softmax makes of an average."""

    table: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def bits(self) -> int:
        return len(self.table).bit_length() - 1

    def scores(self, texts: T.Texts) -> np.ndarray:
        """Probability of class 1 for each text; without words it is that of the bias alone."""
        known = vocabulary(texts, self.bits)
        of_word = sums((self.table @ self.weights)[known.ids], known.first)[known.which]
        total = sums(of_word, known.words.first)
        count = sums(np.diff(known.first)[known.which], known.words.first)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _times_seen(known: Vocabulary, size: int) -> np.ndarray:
    """How often each feature occurs in the texts, counted for some words at a time to save memory."""
    seen, total = np.bincount(known.which, minlength=len(known.first) - 1), np.zeros(size)
    for begin in range(0, len(seen), SLICE_WORDS):
        first = known.first[begin : begin + SLICE_WORDS + 1]
        times = np.repeat(seen[begin : begin + SLICE_WORDS], np.diff(first))
        total += np.bincount(known.ids[first[0] : first[-1]], weights=times, minlength=size)
    return total


def trained_vectors(texts: T.Texts, rows: np.ndarray, labels: np.ndarray, bits: int = 18, size: int = 8, epochs: int = 6, rate: float = 1.0, least: int = 5) -> SubwordVectors:
    """Learn from pieces of text: word i belongs to piece rows[i], in order, and labels has 0 or 1 for each piece.

    Features seen fewer than ``least`` times keep a vector of zeros, as unknown
    ones have, so single texts aren't learned by heart. The logistic form of a
    softmax over two classes is used. All features of a
    text step along the output weights, so a batch's slopes are counted up by
    feature first. A feature's steps shorten as its slopes add up. Without any
    labels every text scores 0.5.
    """
    random = np.random.default_rng(7)
    model = SubwordVectors(np.zeros((1 << bits, size), dtype=np.float32), random.normal(0, 1, size), 0.0)
    if not len(labels):
        return model
    known = vocabulary(texts, bits)
    per_word = np.diff(known.first)[known.which]
    frequent = _times_seen(known, 1 << bits) >= least
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    total = np.maximum(sums(per_word, first), 1)
    steepness = np.full(1 << bits, 10 * np.mean(0.5 / total) ** 2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            words = known.which[T.gathered(first[batch], np.diff(first)[batch])]
            counts = per_word[T.gathered(first[batch], np.diff(first)[batch])]
            ids = known.ids[T.gathered(known.first[words], counts)]
            bounds = np.append(0, np.cumsum(total[batch] * (np.diff(first)[batch] > 0))).astype(np.int64)
            projected = model.table @ model.weights
            score = sums(projected[ids], bounds) / total[batch] + model.bias
            error = 1 / (1 + np.exp(-score)) - labels[batch]
            share = np.bincount(ids, weights=np.repeat(error / total[batch], np.diff(bounds)), minlength=1 << bits)
            touched = np.flatnonzero((share != 0) & frequent)
            share = share[touched]
            steepness[touched] += share**2
            slope = share @ model.table[touched] / len(batch)
            model.table[touched] -= np.outer(step * share / np.sqrt(steepness[touched]), model.weights).astype(np.float32)
            model.weights -= 0.01 * step * slope
            model.bias -= 0.5 * step * error.mean()
    return model


@dataclass
class Sample:
    """Labelled texts, and by how much class 1 is likelier among all labels than here, as a log ratio."""

    texts: T.Texts
    labels: np.ndarray
    shift: float


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: F.Column, each: int, most_bytes: int) -> Sample:
    """At most ``each`` documents of either class, none held out.

    Texts over ``most_bytes`` aren't learned from. Which documents are taken
    depends on a hash of their ids, so a rerun learns from the same ones. They
    are chosen by id first, so other texts are read but not moved. Of texts that
    share an id, the first in order is taken.
    """
    known = labels.where(~held_out & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text").where(F.octet_length("text").between(1, most_bytes))
    usable = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    of = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for value in (0, 1)]
    chosen = documents.sparkSession.createDataFrame(of[0].union(of[1]).collect(), known.schema)
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    table = found.orderBy("label", F.xxhash64("doc_id"), "doc_id").select("text", "label").toArrow()
    found = np.asarray(table.column("label").combine_chunks())
    there = {row.label: row.n for row in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = [(there.get(value, 0) + 1) / ((found == value).sum() + 1) for value in (0, 1)]
    none = T.Texts(0, np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    return Sample(next(T.grouped_texts(table.column("text"), 1 << 62, 1 << 62), none), found, float(np.log(odds[1] / odds[0])))
