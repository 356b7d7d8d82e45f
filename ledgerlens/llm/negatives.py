"""Hard negatives for contrastive training: vectors of another label that score just under a positive.

Candidates lie in blocks that have one sorted list for each component. An anchor
reads the lists together, from the end that suits the sign of its own component,
and scores what it meets in whole numbers. What it hasn't met can't score above
the sum at the places it has reached. Once that falls below the worst row still
wanted, the rest of the block is left unread. Once no more rows are unmet than the
next step has places, they are scored at once, which costs less than reading on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import stored
from ledgerlens.llm.vectors import BLOCK_NUMBERS, answered_in_blocks, first_of_each, matrix, ranked, usable_vectors

#: Components are scaled and rounded down to whole numbers.
SCALE = 256
#: A negative has at least LEAST_SHARE and at most MOST_SHARE hundredths of the positive's score.
LEAST_SHARE, MOST_SHARE = 80, 100
#: Places of each list that are read first; every later step doubles them.
FIRST_PLACES = 32

_POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


class SortedLists:
    """The vectors of one block, and for each component their row numbers in ascending order of it."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = matrix(rows.column("vector"))
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.largest = np.abs(self.vectors).max()

    def first(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, row number and score of the ``most`` highest scores from low[i] to high[i], for each window i.

        Only ``wanted`` rows count. Rows that tie with the last one are all read, so the caller can go by id.
        """
        exact = np.float64 if np.abs(anchor).sum() * self.largest < 2**53 else np.int64
        vectors, anchor = self.vectors.astype(exact, copy=False), anchor.astype(exact)
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        up, down = used[anchor[used] < 0], used[anchor[used] >= 0]
        count, read, step = len(vectors), 0, FIRST_PLACES
        unmet, scores, least = wanted.copy(), np.full(count, -np.inf), low
        while unmet.any():
            new, unread = unmet, -np.inf
            if np.count_nonzero(unmet) > step:
                after = min(read + step, count)
                met = np.zeros(count, dtype=bool)
                met[self.order[read:after, up]] = True
                met[self.order[count - after : count - read, down]] = True
                unread = vectors[self.order[after - 1, up], up] @ anchor[up] + vectors[self.order[count - after, down], down] @ anchor[down]
                new, read, step = met & unmet, after, 2 * step
            new = np.flatnonzero(new)
            unmet[new] = False
            scores[new] = vectors[new] @ anchor
            known = np.append(np.full(most, -np.inf), np.sort(scores[(scores >= low.min()) & (scores > -np.inf)]))
            least = np.maximum(known[np.searchsorted(known, high, side="right") - most], low)
            if (unread < least).all():
                break
        window, row = np.nonzero((scores >= least[:, None]) & (scores <= high[:, None]) & (scores > -np.inf))
        return window, row, scores[row]


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, embedding and label; ``anchors`` selects the anchors by vec_id.
    Scores are inner products of components scaled by 256 and rounded down;
    they must fit in 64 bits. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each, the ``negatives``
    highest rows of other labels follow whose score is 80 to 100 % of the
    positive's; a positive without any has no row. Ties go to the smaller
    vec_id. Rows with a null label take no part, nor do those that
    ``usable_vectors`` leaves out. A repeated row counts once.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    vectors = stored(usable_vectors(rows, "label").select("vec_id", whole.alias("vector"), F.col("label").cast("bigint").alias("label")), "vectors")
    first = vectors.select(F.size("vector").alias("size")).first()
    blocks = -(-vectors.count() // max(BLOCK_NUMBERS // first.size, 1)) if first else 1
    entries = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block")
    asking = vectors.where(anchors)
    near = answered_in_blocks(entries, asking.select("*", everywhere), blocks, SortedLists, lambda lists, some: _positives(lists, some, positives), _POSITIVES)
    near = stored(ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores"))
    far = answered_in_blocks(entries, asking.join(windows, "vec_id").select("*", everywhere), blocks, SortedLists, lambda lists, some: _negatives(lists, some, negatives), _NEGATIVES)
    return ranked(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _positives(lists: SortedLists, anchors: pa.RecordBatch, most: int) -> pa.RecordBatch:
    """Each anchor's highest other rows of its own label in this block."""
    ids, labels, found = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), []
    anywhere = np.array([-np.inf]), np.array([np.inf])
    for i, anchor in enumerate(matrix(anchors.column("vector"))):
        _, row, score = lists.first(anchor, (lists.labels == labels[i]) & (lists.ids != ids[i]), *anywhere, most)
        found.append((np.full(len(row), i), row, score))
    which, row, score = (np.concatenate(part) for part in zip(*found))
    best = first_of_each(which, score, lists.ids[row], most)
    return T.batch(T.arrow_schema(_POSITIVES), ids[which[best]], lists.ids[row[best]], score[best].astype(np.int64))


def _negatives(lists: SortedLists, anchors: pa.RecordBatch, most: int) -> pa.RecordBatch:
    """For each anchor's positives, the highest rows of other labels in this block that score just below."""
    ids, labels, found = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), []
    positives, scores = anchors.column("ids").flatten().to_numpy(), anchors.column("scores").flatten().to_numpy()
    first = np.append(0, np.cumsum(np.asarray(anchors.column("scores").value_lengths())))
    for i, anchor in enumerate(matrix(anchors.column("vector"))):
        high = scores[first[i] : first[i + 1]]
        window, row, score = lists.first(anchor, lists.labels != labels[i], -(-LEAST_SHARE * high // 100), MOST_SHARE * high // 100, most)
        found.append((first[i] + window, row, score))
    which, row, score = (np.concatenate(part) for part in zip(*found))
    best = first_of_each(which, score, lists.ids[row], most)
    anchor = np.repeat(ids, np.diff(first))
    return T.batch(T.arrow_schema(_NEGATIVES), anchor[which[best]], positives[which[best]], lists.ids[row[best]], scores[which[best]], score[best].astype(np.int64))
