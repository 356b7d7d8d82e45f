"""Groups words that differ by one letter, and names the common form of each.

Two words one letter apart agree in the first or the second half of the shorter
one. So words meet in buckets by half, and a bucket that is still too large is
halved again where its words may differ. Within a block of buckets a bit-sliced
index has a bitset over the block's words for every position and letter. One
pass along a word keeps the set of words equal to it so far and the sets that
are one replaced or one inserted letter away, 64 words in each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import stored

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word's form is at least so many times as frequent.
FORM_RATIO = 2
#: Buckets of more words or letters are split further; blocks hold about BLOCK_WORDS words of whole buckets.
BUCKET_WORDS, BUCKET_LETTERS, BLOCK_WORDS = 4096, 1 << 22, 1024

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETED = ["size", "low", "high", "bucket", "word", "n"]


def word_runs(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """doc_id and word for every run of Latin letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower case.

    Shorter runs than ``least_length`` are left out. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]{%d,}" % least_length), F.lit(0))
    run, plain = F.col("run"), F.octet_length("run") == F.length("run")
    word = F.when(plain, F.lower(run)).otherwise(F.translate(run, _UPPER, _UPPER.lower()))
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", word.alias("word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row for each distinct ``word`` of at least 5 letters that occurs 3 times or more.

    n: occurrences. n_near: words that differ by one inserted, deleted or
    replaced letter. form: the most frequent of these, the first in code-point
    order among equals, if it occurs at least twice as often; form_n: its
    occurrences. root: where following forms ends, the word itself if it has
    none. Null words are ignored, as are other columns.
    """
    long = words.where(F.length("word") >= LEAST_LENGTH)
    counts = stored(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "forms")
    ends = _ends(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """The last word that each leads to. A form is twice as frequent, so there are no circles, and each turn doubles the steps taken."""
    steps = stored(steps, "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return steps


def near_words(counts: DataFrame) -> DataFrame:
    """word, near and near_n for every ordered pair of different words of ``counts`` (word, n) one letter apart."""
    declared = "word string, near string, near_n bigint"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in T.whole_groups(batches, "bucket"):
            for block in _blocks(rows):
                one, other = pairs_in_block(block)
                words, n = block.column("word"), block.column("n")
                yield T.batch(schema, words.take(pa.array(one)), words.take(pa.array(other)), n.take(pa.array(other)))

    return _bucketed(counts).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, declared)


def _bucketed(counts: DataFrame) -> DataFrame:
    """Every word in the buckets where it can meet the words one letter away.

    The words of a bucket agree before letter ``low`` and after letter ``high``
    of the shorter ones, which have ``size`` letters; the others have one more.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    whole = counts.select("word", "n", sizes).where(F.col("size") >= LEAST_LENGTH).select("*", F.lit(0).alias("low"), F.col("size").alias("high"))
    waiting, ready = _halved(whole), None
    while True:
        groups = waiting.where("high - low > 1").groupBy("bucket").agg(F.count(F.lit(1)).alias("words"), F.sum(F.length("word")).alias("letters"))
        large = stored(groups.where((F.col("words") > BUCKET_WORDS) | (F.col("letters") > BUCKET_LETTERS)).select("bucket"), "large-buckets")
        if large.isEmpty():
            return waiting if ready is None else ready.union(waiting)
        small = waiting.join(large, "bucket", "left_anti").select(_BUCKETED)
        ready = small if ready is None else ready.union(small)
        waiting = stored(_halved(waiting.join(large, "bucket", "left_semi")), "split-buckets")


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of the stretch where its words may differ."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
    rows = rows.select("size", "word", "n", F.explode(halves).alias("part")).select("size", "part.low", "part.high", "word", "n")
    return rows.withColumn("bucket", _bucket()).select(_BUCKETED)


def _bucket() -> Column:
    before = F.substring("word", F.lit(1), F.col("low"))
    after = F.substring("word", F.length("word") - F.col("size") + F.col("high") + 1, F.col("size") - F.col("high"))
    return F.concat_ws(" ", "size", "low", "high", before, after)


def _blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches of whole buckets of one size, of about BLOCK_WORDS rows each. Buckets of one word are dropped."""
    buckets = rows.column("bucket").dictionary_encode().indices.to_numpy()
    rows = rows.filter(pa.array(np.bincount(buckets, minlength=len(buckets) + 1)[buckets] > 1))
    buckets, sizes = rows.column("bucket").dictionary_encode().indices.to_numpy(), rows.column("size").to_numpy()
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    begin = 0
    for start, end in zip(starts, np.append(starts[1:], len(buckets))):
        if start > begin and (end - begin > BLOCK_WORDS or sizes[start] != sizes[begin]):
            yield rows.slice(begin, start - begin)
            begin = start
    if len(starts):
        yield rows.slice(begin)


def pairs_in_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all ordered pairs one letter apart within a bucket; its rows have ``size`` letters or one more.

    A pair can meet in two buckets if the inserted letter repeats its
    neighbour. It counts where its first difference lies.
    """
    size, words = block.column("size")[0].as_py(), block.column("word").to_pylist()
    letters = np.array(words, dtype=f"U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    longer = letters[:, size] > 0
    asking = np.flatnonzero(~longer)
    if not len(asking):
        return asking, asking
    index = [_letter_sets(letters[:, position]) for position in range(size + 1)]
    same = np.tile(_bits(np.ones((1, len(words)), dtype=bool)), (len(asking), 1))
    replaced, inserted = np.zeros_like(same), same.copy()
    for position in range(size):
        letter = letters[asking, position]
        here, next_one = _having(index[position], letter), _having(index[position + 1], letter)
        replaced = (replaced & here) | (same & ~here)
        same &= here
        inserted = (inserted & next_one) | same
    lengths = _bits(np.stack([~longer, longer]))
    found = [_members(replaced & lengths[0]), _members(inserted & lengths[1])]
    one, other = (np.concatenate([pairs[i] for pairs in found]) for i in (0, 1))
    one, both_ways = asking[one], np.arange(len(one)) >= len(found[0][0])
    buckets = block.column("bucket").dictionary_encode().indices.to_numpy()
    differs = np.append(letters[one, :size] != letters[other, :size], np.ones((len(one), 1), dtype=bool), axis=1).argmax(axis=1)
    low, high = block.column("low").to_numpy()[one], block.column("high").to_numpy()[one]
    keep = (buckets[one] == buckets[other]) & (differs >= low) & ((differs < high) | ((differs == size) & (high == size)))
    one, other, both_ways = one[keep], other[keep], both_ways[keep]
    return np.append(one, other[both_ways]), np.append(other, one[both_ways])


def _bits(members: np.ndarray) -> np.ndarray:
    """Each row of truth values as a bitset of 64-bit words."""
    packed = np.packbits(members, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _letter_sets(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters at one position, and for each the set of words that have it there; the last set is empty."""
    present = np.unique(column)
    return present, _bits(np.append(present[:, None] == column, np.zeros((1, len(column)), dtype=bool), axis=0))


def _having(sets: tuple[np.ndarray, np.ndarray], letter: np.ndarray) -> np.ndarray:
    present, bits = sets
    at = np.searchsorted(present, letter)
    return bits[np.where(np.append(present, 0)[at] == letter, at, len(present))]


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set number and member number of everything in the bitsets."""
    row, column = np.nonzero(sets)
    which, bit = np.nonzero(np.unpackbits(sets[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[which], column[which] * 64 + bit
