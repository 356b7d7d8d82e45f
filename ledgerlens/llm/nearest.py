"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each vector is cut in two halves, and each half goes by its nearest centroid. A
pair of centroids is a cell. A query visits cells from the most promising sum of
its two half distances on, until it has seen enough vectors, and compares itself
with all vectors of these cells. Centroids are learned from a sample; every
vector is in the index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import stored
from ledgerlens.llm.vectors import BLOCK_NUMBERS, answered_in_blocks, first_of_each, matrix, ranked, read_embeddings, usable_vectors

#: Centroids are learned from a sample of at most so many components (32,768 vectors of 64).
SAMPLE_NUMBERS = 1 << 21
#: Cells are made for about so many vectors each, with at most MOST_CENTROIDS for each half.
CELL_VECTORS, MOST_CENTROIDS = 64, 256
#: Queries visit as much of the index as finds this share of the true neighbours in the sample.
SAMPLE_RECALL, SAMPLE_QUERIES = 0.97, 256

FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class MultiIndex:
    """centroids: those of each half, one a row. share: the part of all vectors that a query sees.

    counts: vectors of each cell. blocks: first block and number of blocks of each cell.
    """

    centroids: tuple[np.ndarray, np.ndarray]
    share: float
    counts: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.centroids[0].shape[1]
        return vectors[:, :middle], vectors[:, middle:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (nearest_centroid(half, known) for half, known in zip(self.halves(vectors), self.centroids))
        return first * len(self.centroids[1]) + second

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, a lower number for a centroid with a higher inner product."""
        return [-half @ known.T for half, known in zip(self.halves(vectors), self.centroids)]

    def visited(self, first: np.ndarray, second: np.ndarray, enough: int) -> list[int]:
        """Cells by ascending sum of one query's half distances, until they hold ``enough`` vectors."""
        of = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        first, second = first[of[0]].tolist(), second[of[1]].tolist()
        cells, seen, waiting = [], 0, [(first[0] + second[0], 0, 0)]
        while waiting and seen < enough:
            _, i, j = heapq.heappop(waiting)
            cell = int(of[0][i]) * len(second) + int(of[1][j])
            if self.counts[cell]:
                cells.append(cell)
                seen += int(self.counts[cell])
            if j + 1 < len(second):
                heapq.heappush(waiting, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(waiting, (first[i + 1] + second[0], i + 1, 0))
        return cells


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - vectors @ centroids.T).argmin(axis=1)


def centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Means of the groups that form around ``count`` vectors at first; empty groups are dropped."""
    means = np.unique(vectors[np.random.default_rng(3).permutation(len(vectors))[:count]], axis=0)
    for _ in range(rounds):
        nearest = nearest_centroid(vectors, means)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=len(means))
        means = sums[sizes > 0] / sizes[sizes > 0, None]
    return means


def learned_index(sample: np.ndarray, vectors: int, most: int) -> MultiIndex:
    """Centroids for an index of so many ``vectors``, and the share of it that a query for ``most`` neighbours has to visit."""
    count = int(np.clip((vectors / CELL_VECTORS) ** 0.5, 2, MOST_CENTROIDS))
    middle = (sample.shape[1] + 1) // 2
    index = MultiIndex((centroids(sample[:, :middle], count), centroids(sample[:, middle:], count)), 1.0)
    asking = sample[:SAMPLE_QUERIES]
    scores = asking @ sample.T
    scores[np.arange(len(asking)), np.arange(len(asking))] = -np.inf
    true = np.argsort(-scores, axis=1)[:, : min(most, len(sample) - 1)]
    cells = index.cells(sample)
    first, second = index.distances(asking)
    order = np.argsort((first[:, :, None] + second[:, None, :]).reshape(len(asking), -1), axis=1)
    seen = np.cumsum(np.bincount(cells, minlength=order.shape[1])[order], axis=1)
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(seen, np.take_along_axis(place, cells[true], axis=1), axis=1)
    if needed.size:
        index.share = float(np.quantile(needed, SAMPLE_RECALL)) / len(sample)
    return index


def nearest_neighbours(rows: DataFrame, asking: Column, most: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``most`` nearest vectors found for each row that ``asking`` selects.

    Nearest is the largest inner product, ties by smaller vec_id; a vector is
    no neighbour of itself. With fewer other vectors, all are returned. Vectors
    of zeros take no part, nor do rows that ``usable_vectors`` leaves out. A
    repeated row counts once.
    """
    zero = F.forall("vector", lambda x: x == 0)
    vectors = stored(usable_vectors(rows).where(~zero), "vectors")
    first = vectors.select(F.size("vector").alias("size")).first()
    length, total = first.size if first else 1, vectors.count()
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE_NUMBERS // length, 1)).select("vector").toArrow()
    sample = matrix(chosen.column("vector").combine_chunks()) if len(chosen) else np.zeros((1, length))
    index = learned_index(sample, total, most)
    entries = stored(_in_cells(vectors, index), "cells")
    index.counts = np.zeros(len(index.centroids[0]) * len(index.centroids[1]), dtype=np.int64)
    for row in entries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        index.counts[row.cell] = row.n
    index.blocks = laid_out(index.counts, max(BLOCK_NUMBERS // length, 1))
    places = rows.sparkSession.createDataFrame(pa.table({"cell": np.arange(len(index.blocks)), "first": index.blocks[:, 0], "several": index.blocks[:, 1]}))
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), "several")
    entries = entries.join(F.broadcast(places), "cell").select(block.alias("block"), "cell", "vec_id", "vector")
    queries = _sent(vectors.where(asking), index, max(int(np.ceil(index.share * total)), most + 1))
    found = answered_in_blocks(entries, queries, int(index.blocks.sum(axis=1).max()), Block, lambda block, some: block.nearest(some, most), FOUND)
    return ranked(found, ["query_id"], "score", "vec_id", most).select("query_id", "rank", "vec_id", "score")


def laid_out(counts: np.ndarray, size: int) -> np.ndarray:
    """First block and number of blocks of each cell: small neighbouring cells share a block, a large cell has several."""
    places, block, filled = np.zeros((len(counts), 2), dtype=np.int64), 0, 0
    for cell, count in enumerate(counts.tolist()):
        if filled and filled + count > size:
            block, filled = block + 1, 0
        several = max(-(-count // size), 1)
        places[cell] = block, several
        block, filled = block + several - 1, filled + count
    return places


def _in_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    shared, declared = vectors.sparkSession.sparkContext.broadcast(index), "vec_id bigint, vector array<double>, cell bigint"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                yield rows.append_column("cell", pa.array(shared.value.cells(matrix(rows.column("vector")))))

    return vectors.select("vec_id", F.col("vector").cast("array<double>")).mapInArrow(assign, declared)


def _sent(queries: DataFrame, index: MultiIndex, enough: int) -> DataFrame:
    """Each query once for every block with a cell that it visits, and those cells."""
    shared, declared = queries.sparkSession.sparkContext.broadcast(index), "block bigint, vec_id bigint, vector array<double>, cells array<bigint>"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            which, blocks, cells = [], [], []
            distances = shared.value.distances(matrix(rows.column("vector"))) if len(rows) else [[], []]
            for row, (first, second) in enumerate(zip(*distances)):
                visited = np.array(shared.value.visited(first, second, enough))
                begin, several = shared.value.blocks[visited].T
                block = T.gathered(begin, several)
                order = np.argsort(block, kind="stable")
                block, visited = block[order], np.repeat(visited, several)[order]
                cuts = np.flatnonzero(np.diff(block, prepend=-1))
                which += [row] * len(cuts)
                blocks += block[cuts].tolist()
                cells += np.split(visited, cuts[1:])
            sent = rows.take(pa.array(which, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), sent.column("vec_id"), sent.column("vector"), pa.array(cells, pa.list_(pa.int64()))], names=["block", "vec_id", "vector", "cells"])

    return queries.select("vec_id", F.col("vector").cast("array<double>")).mapInArrow(send, declared)


class Block:
    """The vectors of one block, to which queries are compared."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids, self.vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
        self.present, self.cells = np.unique(rows.column("cell").to_numpy(), return_inverse=True)
        self.longest = np.sqrt((self.vectors**2).sum(axis=1).max())

    def nearest(self, queries: pa.RecordBatch, most: int) -> pa.RecordBatch:
        """The ``most`` nearest of each query's cells.

        A fast matrix product finds them, with a little to spare for its
        rounding. Their scores are then summed one by one in a fixed order, so
        that equal vectors tie.
        """
        parts = []
        for begin in range(0, len(queries), 256):
            some = queries.slice(begin, 256)
            asking, ids, cells = matrix(some.column("vector")), some.column("vec_id").to_numpy(), some.column("cells")
            visited = np.zeros((len(some), len(self.present) + 1), dtype=bool)
            wanted = cells.flatten().to_numpy()
            at = np.searchsorted(self.present, wanted)
            at = np.where(np.append(self.present, -1)[at] == wanted, at, len(self.present))
            visited[np.repeat(np.arange(len(some)), np.asarray(cells.value_lengths())), at] = True
            scores = np.where(visited[:, self.cells] & (ids[:, None] != self.ids), asking @ self.vectors.T, -np.inf)
            place = max(len(self.ids) - most, 0)
            spare = 1e-12 * self.longest * np.sqrt((asking**2).sum(axis=1))
            least = np.partition(scores, place, axis=1)[:, place] - spare
            query, vector = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            exact = (asking[query] * self.vectors[vector]).sum(axis=1)
            best = first_of_each(query, exact, self.ids[vector], most)
            parts.append(T.batch(T.arrow_schema(FOUND), ids[query[best]], self.ids[vector[best]], exact[best]))
        return pa.concat_batches(parts)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest_neighbours(read_embeddings(spark, data_dir), F.col("vec_id") % 20 == 0, 20)
