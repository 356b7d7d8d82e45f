"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlens.llm import spelling


def made_up_words() -> list[str | None]:
    rng = random.Random(8)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "abababa"]
    words = [word for word in stems for _ in range(rng.randint(1, 40))]
    chain = ["eeeee"] * 3 + ["eeeef"] * 7 + ["eeeff"] * 20 + ["eefff"] * 60 + ["effff"] * 130
    return [*words, *chain, *["c" * 300] * 3, *["c" * 301] * 9, None, None, ""]


def one_letter_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str | None]) -> set[tuple]:
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_letter_apart(word, other)] for word in counts}
    best = {word: min(near[word], key=lambda other: (-counts[other], other), default=None) for word in counts}
    form = {word: other if other and counts[other] >= 2 * counts[word] else None for word, other in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("largest_bucket", [4096, 2])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, largest_bucket):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", largest_bucket)
    words = made_up_words()
    rows = spark.createDataFrame([(word, 1, "x") for word in words], "word string, n int, bucket string")
    got = spelling.spelling_variants(rows.repartition(3)).collect()
    assert len(got) == len(expected(words)) > 20 and any(row.root != row.form for row in got if row.form)
    assert {tuple(row) for row in got} == expected(words)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs_lower_only_plain_letters(spark):
    rows = spark.createDataFrame([(1, "AbÉ x2Ÿ naïve×È\nĀb"), (None, "Ab"), (2, None), (3, "")], "doc_id bigint, text string")
    got = sorted((row.doc_id or 0, row.word) for row in spelling.word_runs(rows).collect())
    assert got == sorted([(1, "abÉ"), (1, "x"), (1, "naïve×È"), (1, "b"), (0, "ab")])
    assert {row.word for row in spelling.word_runs(rows, 3).collect()} == {"abÉ", "naïve×È"}
