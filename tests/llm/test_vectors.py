"""Vector searches against a comparison of all vectors, on made-up ones with odd rows among them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import nearest, negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, score int"


def made_up_vectors(count: int, size: int) -> list[tuple]:
    """Vectors of few different components, so that many scores tie; a fifth of them lie around one point."""
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (count, size)) / 8
    vectors[: count // 5] = vectors[0]
    vectors[: count // 5, 0] = rng.integers(0, 3, count // 5) / 8
    return [(i, vector.tolist(), int(label)) for i, vector, label in zip(rng.permutation(count).tolist(), vectors, rng.integers(0, 4, count))]


def odd_rows(size: int) -> list[tuple]:
    some = [0.5] * size
    return [(9001, None, 1), (9002, [None, *some[1:]], 1), (9003, [float("nan"), *some[1:]], 1), (9004, [float("inf"), *some[1:]], 1), (None, some, 1), (9000, [0.5] * (size + 1), 1), (9005, [], 2)]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)


def neighbours(rows: list[tuple], every: int, most: int) -> dict[int, list[tuple[int, float]]]:
    ids, vectors = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:most]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


@pytest.mark.parametrize("block_numbers", [1 << 19, 600])
def test_neighbours_are_nearly_those_of_a_full_search(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", block_numbers)
    rows = made_up_vectors(900, 12)
    given = [*rows, *rows[:30], *odd_rows(12), (9006, [0.0] * 12, 1)]
    got: dict[int, list] = {}
    for row in nearest.nearest_neighbours(table(spark, given), F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    want = neighbours(rows, 20, 10)
    assert got.keys() == want.keys() and all(len(found) == 10 for found in got.values())
    true_scores = {(a, b): score for a, found in neighbours(rows, 20, 900).items() for b, score in found}
    assert all(score == true_scores[a, b] for a, found in got.items() for b, score in found)
    assert all(found == sorted(found, key=lambda pair: (-pair[1], pair[0])) for found in got.values())
    reached = [score >= want[a][-1][1] for a, found in got.items() for _, score in found]
    assert np.mean(reached) >= 0.9


def test_few_vectors_are_all_neighbours(spark):
    rows = [(0, [1.0], 1), (1, [0.5], None), (2, [0.5], 1), (20, [-1.0], 1)]
    got = nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 20, -1.0), (20, 1, 1, -0.5), (20, 2, 2, -0.5), (20, 3, 0, -1.0)]
    assert nearest.nearest_neighbours(table(spark, []), F.col("vec_id") % 20 == 0, 20).count() == 0


def mined(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    whole, found = np.floor(256 * np.array([row[1] for row in rows])).astype(int), set()
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            under = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {tuple(map(int, (ids[i], ids[p], rank, ids[j], scores[p], scores[j]))) for rank, j in enumerate(under[:5], 1)}
    return found


@pytest.mark.parametrize("block_numbers", [1 << 19, 600])
def test_negatives_equal_a_full_search(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", block_numbers)
    rows = [*made_up_vectors(700, 6), (5000, [0.0] * 6, 3), (5010, [-0.1, 0.0, 0.0, 0.0, 0.0, 0.3], 3)]
    got = negatives.hard_negatives(table(spark, [*rows, *rows[:30], *odd_rows(6), (9010, [1.0] * 6, None)]), F.col("vec_id") % 10 == 0)
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(set(found)) > 500 and set(found) == mined(rows, 10)


def test_no_vectors_give_no_negatives(spark):
    assert negatives.hard_negatives(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0


def test_lists_are_left_unread_once_nothing_higher_can_come():
    """One row stands out in every component, so the first places decide."""
    vectors = np.random.default_rng(1).integers(-9, 10, (2000, 4))
    vectors[7] = 50
    rows = pa.record_batch({"vec_id": np.arange(2000), "label": np.zeros(2000, dtype=np.int64), "vector": pa.array(vectors.astype(float).tolist())})
    lists = negatives.SortedLists(rows)
    lists.vectors[lists.order[1000]] = np.nan
    window, row, score = lists.first(np.full(4, 1.0), np.ones(2000, dtype=bool), np.array([-np.inf]), np.array([np.inf]), 1)
    assert (window.tolist(), row.tolist(), score.tolist()) == ([0], [7], [200.0])


def test_the_last_unmet_rows_are_scored_without_reading_on():
    """All scores are wanted, so nothing can be left out; yet the middle of the lists, invalid here, isn't needed."""
    vectors = np.random.default_rng(3).integers(-99, 100, (2000, 16))
    rows = pa.record_batch({"vec_id": np.arange(2000), "label": np.zeros(2000, dtype=np.int64), "vector": pa.array(vectors.astype(float).tolist())})
    lists = negatives.SortedLists(rows)
    lists.order[500:1500] = len(vectors)
    _, row, score = lists.first(vectors[0].astype(float), np.ones(2000, dtype=bool), np.array([-np.inf]), np.array([np.inf]), 2000)
    assert row.tolist() == list(range(2000)) and score.tolist() == (vectors @ vectors[0]).tolist()
