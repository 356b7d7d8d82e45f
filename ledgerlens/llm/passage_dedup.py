"""Removes passages that an earlier document has, comparing all windows of words.

Consecutive windows that share their minimiser, the phrase of smallest hash in
them, travel as one packed string to the bucket of that minimiser. Equal windows
have equal minimisers, so they meet there, and sorting a bucket's windows shows
which document has each first. What a batch of documents sends to a bucket is
compressed together. There are several buckets for each shuffle partition, and a
task holds one of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import read_documents, stored

WINDOW_WORDS = 13
PHRASE_WORDS = 3

BUCKETS_A_PARTITION = 8

#: number orders the documents; tag tells those apart that share one. A stretch without a string is known to be repeated.
PACKED = "number bigint, tag int, start int, stop int, string binary"
SENT = "bucket int, packed binary"
MARKS = "number bigint, tag int, start int, stop int"


def numbered(documents: DataFrame) -> DataFrame:
    """number (doc_id; a null one comes last), tag, text and doc_id."""
    tag = F.pmod(F.xxhash64("doc_id", "text"), F.lit(32_749)).cast("int")
    return documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("number"), tag.alias("tag"), "text", "doc_id")


def compressed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def packed_windows(documents: DataFrame, size: int, phrase: int, buckets: int) -> DataFrame:
    """Runs of windows that share a minimiser, by bucket. Of equal runs in a batch only the earliest document's carries its string."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, sent = T.arrow_schema(PACKED), T.arrow_schema(SENT)
        for rows in T.sliced(batches, 2):
            numbers, tags = (np.asarray(rows.column(i)) for i in (0, 1))
            found = [runs(texts, size, phrase) for texts in T.grouped_texts(rows.column(2))]
            if not found:
                continue
            row, minimiser, first, last, key, string = (np.concatenate(x) for x in zip(*found))
            number = numbers[row]
            order = np.lexsort((number, key))
            head = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
            earliest = np.empty_like(number)
            earliest[order] = np.repeat(number[order[head]], np.diff(np.append(head, len(order))))
            string[number > earliest] = None
            bucket = (minimiser % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            packed = T.batch(schema, *(x[order] for x in (number, tags[row], first, last)), pa.array(string[order], pa.binary()))
            there, begins = np.unique(bucket[order], return_index=True)
            parts = [compressed(packed.slice(a, b - a)) for a, b in zip(begins, np.append(begins[1:], len(order)))]
            yield T.batch(sent, there, pa.array(parts, pa.binary()))

    return documents.select("number", "tag", "text").mapInArrow(pack, SENT)


def runs(texts: T.Texts, size: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Per run of windows: row, minimiser, first word and the one after the last, hash of the string, string."""
    words, hasher = T.words(texts), T.SpanHasher(texts.data)
    phrases = T.window_hashes(hasher(words.starts, words.ends), phrase)
    at = T.windows_inside(words, size)
    keys = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(phrases), dtype=np.uint64)
    chosen = (T.sliding_minimum(keys, size - phrase + 1)[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1] + size if len(at) else at
    row, a, b = words.rows[first], words.starts[first], words.ends[last - 1]
    data = texts.data.tobytes()
    strings = np.empty(len(a), dtype=object)
    strings[:] = [data[i:j] for i, j in zip(a.tolist(), b.tolist())]
    base = words.first[row]
    return row + texts.first_row, phrases[chosen[begins]], first - base, last - base, hasher(a, b), strings


def repeated_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The stretches whose windows an earlier document has. Rows come by bucket."""
    schema = T.arrow_schema(MARKS)
    for sent in T.whole_groups(batches, "bucket"):
        bucket = np.asarray(sent.column(0))
        heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        for a, b in zip(heads, np.append(heads[1:], len(bucket))):
            rows = pa.Table.from_batches([pa.ipc.open_stream(x.as_buffer()).read_next_batch() for x in sent.column(1)[a:b]])
            yield from rows.filter(rows["string"].is_null()).select(schema.names).to_batches()
            rows = rows.filter(rows["string"].is_valid()).sort_by("number")
            if len(rows):
                yield later_windows(rows, size, schema)


def later_windows(rows: pa.Table, size: int, schema: pa.Schema) -> pa.RecordBatch:
    """Sort the windows of a bucket, whose rows come by number, and mark those that are not the first of their kind."""
    texts = next(T.grouped_texts(rows["string"], 1 << 62, 1 << 62))
    number, tag, start = (np.asarray(rows[name]) for name in ("number", "tag", "start"))
    words = T.words(texts)
    hashes, at = T.SpanHasher(texts.data)(words.starts, words.ends), T.windows_inside(words, size)
    row = words.rows[at]
    _, first, which = np.unique(T.window_hashes(hashes, size)[at], return_index=True, return_inverse=True)
    earliest, check = first[which], T.window_hashes(hashes, size, 1)[at]
    gone = (number[row] > number[row[earliest]]) & (check == check[earliest])
    at, row = at[gone], row[gone]
    begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    ends = np.append(begins[1:], len(at)) - 1
    row, begin, end = row[begins], at[begins], at[ends] + size if len(at) else at
    shift = start[row] - words.first[row]
    return T.batch(schema, number[row], tag[row], begin + shift, end + shift)


def drop_earlier_passages(documents: DataFrame, size: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """doc_id, text (the kept words, one space between them), n_words and n_removed.

    A word goes if any window of ``size`` words around it also begins in a
    document with a smaller doc_id. Null ids count as the largest. Rows that
    share an id never remove each other's words. Texts that are null, empty or
    shorter than a window lose nothing. Other columns are ignored.
    """
    buckets = BUCKETS_A_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = numbered(documents)
    marks = (
        packed_windows(documents, size, phrase, buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: repeated_windows(batches, size), MARKS)
        .groupBy("number", "tag")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        .select("number", "tag", "spans.start", "spans.stop")
    )
    marks = stored(marks, "repeated-passages")
    declared = "doc_id bigint, text string, n_words bigint, n_removed bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                part, words = rows.slice(texts.first_row, len(texts)), T.words(texts)
                marked = np.asarray(part.column(2).is_valid())
                spans = part.filter(pa.array(marked))
                shift = np.repeat(words.first[:-1][marked], np.asarray(spans.column(2).value_lengths()))
                keep = ~T.covered(*(np.asarray(spans.column(i).flatten()) + shift for i in (2, 3)), len(words.starts))
                removed = words.counts - np.bincount(words.rows[keep], minlength=len(texts))
                yield T.batch(schema, part.column(0), T.joined_words(texts, words, keep), words.counts, removed)

    marked = documents.join(marks.hint("shuffle_hash"), ["number", "tag"], "left")
    return marked.select("doc_id", "text", "start", "stop").mapInArrow(cut, declared)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of documents before it."""
    kept = drop_earlier_passages(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
