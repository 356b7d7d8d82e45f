"""Packs tokenised documents into as few fixed-length sequences as it can.

Packing needs only how many pieces there are of each length, and there are no
more lengths than a sequence has tokens. So the plan is made from that short
histogram, whatever the size of the corpus: the largest piece opens a sequence,
and its gap is filled exactly by one, two or three available lengths that sum
to it, or else by the largest piece that fits. Each pattern is used as often as
its lengths last. The pieces are then numbered within their length in parallel,
and each number finds its sequence and offset in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import read_documents, stored

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def separate_words(texts: T.Texts) -> tuple[T.Texts, T.Spans]:
    """The texts in lower case, and the stretches that the tokenizer treats on their own.

    These end at white space, and where a sign other than an apostrophe follows
    a letter. Names of special tokens are case-sensitive, so texts that may have
    one keep their capitals.
    """
    if b"<|" not in texts.data.tobytes():
        texts = T.Texts(texts.first_row, T.ASCII_LOWER[texts.data], texts.offsets)
    words, data = T.words(texts), texts.data
    letter, sign = (data >= 97) & (data <= 122), (data > 32) & (data < 48) & (data != 39)
    cut = np.flatnonzero(sign[1:] & letter[:-1]) + 1
    starts = np.sort(np.append(words.starts, cut))
    return texts, T.Spans(starts, np.sort(np.append(words.ends, cut)), np.searchsorted(starts, texts.offsets))


class WordTokenizer:
    """Token ids of whole texts.

    The ids of the first words seen are kept, up to ``most_words`` of them;
    frequent words come early.
    """

    def __init__(self, path: str, end_id: int, most_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.known: dict[int, int] = {}
        self.ids, self.bounds = np.array([end_id], dtype=np.uint32), np.array([0, 1])

    def _encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        ids = np.fromiter((i for x in each for i in x), dtype=np.uint32)
        return ids, np.cumsum([len(x) for x in each])

    def __call__(self, texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text begins."""
        texts, words = separate_words(texts)
        keys, first, which = np.unique(T.SpanHasher(texts.data)(words.starts, words.ends), return_index=True, return_inverse=True)
        place = np.fromiter((self.known.get(key, 0) for key in keys.tolist()), dtype=np.int64, count=len(keys))
        ids, bounds = self.ids, self.bounds
        new = np.flatnonzero(place == 0)
        if len(new):
            data = texts.data.tobytes()
            strings = [data[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            more, cuts = self._encode(strings)
            place[new] = np.arange(len(new)) + len(bounds) - 1
            ids, bounds = np.concatenate([ids, more]), np.concatenate([bounds, bounds[-1] + cuts])
            if len(self.known) < self.most_words:
                self.known.update(zip(keys[new].tolist(), place[new].tolist()))
                self.ids, self.bounds = ids, bounds
        place = np.insert(place[which], words.first[1:], 0)  # the end id
        lengths = bounds[place + 1] - bounds[place]
        cuts = np.concatenate([[0], np.cumsum(lengths)])[words.first + np.arange(len(words.first))]
        return ids[T.gathered(bounds[place], lengths)], cuts


@lru_cache(maxsize=2)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, end_id)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end id, cut into pieces of ``capacity``; the last may be shorter."""
    declared = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, schema = word_tokenizer(tokenizer_path, end_id), T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                ids, cuts = tokenizer(texts)
                sizes = np.diff(cuts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                each = [ids[a : a + n] for a, n in zip((cuts[row] + start).tolist(), length.tolist())]
                checks = np.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each], dtype=np.int64)
                tokens = [pa.array(each, pa.list_(pa.int64()))] * with_ids
                yield T.batch(schema, rows.column(0).take(pa.array(texts.first_row + row)), piece, start, length, checks, *tokens)

    return documents.select("doc_id", "text").mapInArrow(cut, declared)


def exact_fill(gap: int, available: np.ndarray, lengths: np.ndarray) -> list[int]:
    """One, two or three available lengths that sum to the gap, or none. ``available`` has a count per length."""
    if available[gap]:
        return [gap]
    fitting = lengths[lengths < gap]
    pairs = fitting[available[gap - fitting] > (2 * fitting == gap)]
    if len(pairs):
        return [int(pairs[-1]), gap - int(pairs[-1])]
    for one in fitting[::-1].tolist():
        rest = gap - one
        others = fitting[fitting < rest]
        last = rest - others
        needed = 1 + (others == last) + (last == one)
        ok = others[(available[last] >= needed) & (available[others] > (others == one))]
        if len(ok):
            return [one, int(ok[-1]), rest - int(ok[-1])]
    return []


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of (length, first number, how many, how many a sequence, first sequence, offset).

    Pieces of a length are numbered from 0; each row places a range of them.
    """
    available = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        available[length] = count
    total, used, sequence, plan = available.copy(), np.zeros_like(available), 0, []
    while available.any():
        lengths, left, pattern, gap = np.flatnonzero(available), available.copy(), [], capacity
        while gap:
            open_lengths = lengths[(left[lengths] > 0) & (lengths <= gap)]
            if not len(open_lengths):
                break
            largest = int(open_lengths[-1])
            chosen = exact_fill(gap, left, open_lengths) if pattern and gap <= 3 * largest else []
            for length in chosen or [largest]:
                left[length] -= 1
                gap -= length
                pattern.append(length)
        members, each = np.unique(pattern, return_counts=True)
        times, offset = int((available[members] // each).min()), 0
        for length, n in zip(members.tolist(), each.tolist()):
            plan.append((length, int(used[length]), times * n, n, sequence, offset))
            used[length] += times * n
            available[length] -= times * n
            offset += n * length
        sequence += times
    assert (used == total).all()
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 6)


def numbered(pieces: DataFrame) -> DataFrame:
    """Add number, from 0, within each length. A frequent length is numbered in many tasks."""
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    sizes = pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    return pieces.withColumn("within", within).join(sizes, ["length", "share"]).withColumn("number", F.col("before") + F.col("within") - 1).drop("share", "before", "within")


def packed_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences hold at most ``capacity`` tokens, without gaps. Null and empty
    texts are one piece with the end id alone. Repeated rows are packed each
    time; an empty table gives no pieces. Only doc_id and text are read.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, end_id), "token-pieces")
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))
    declared = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, table = T.arrow_schema(declared), plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for rows in batches:
            length, number = (np.asarray(rows.column(i)) for i in (3, 5))
            at = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            number = number - table[at, 1]
            yield T.batch(schema, *rows.columns[:5], table[at, 4] + number // table[at, 3], table[at, 5] + number % table[at, 3] * length)

    return numbered(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(place, declared)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_pieces(read_documents(spark, data_dir), default_tokenizer())
