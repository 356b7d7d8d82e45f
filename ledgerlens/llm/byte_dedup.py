"""Removes every byte inside a long string that also begins somewhere else.

Each string of 400 bytes is filed under the phrase of smallest hash in it. A
stretch of strings with the same such phrase has a core that lies in them all,
so equal strings have equal cores. Cores found once need no further look, and
stretches found twice or more repeat as a whole. What remains are stretches with
a core in common that differ at the edges: they are brought together by core,
and sorted suffixes show which of their strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import packed, read_documents, stored, with_marks
from ledgerlens.llm.suffixes import repeated_starts

STRING_BYTES = 400
PHRASE_BYTES = 32
#: Suffixes are sorted for about this many bytes at a time.
SORTED_BYTES = 1 << 18

#: A stretch of n strings from byte start on. state: 0 not seen elsewhere so far, 1 repeated and marked, 2 only a mark.
STRETCHES = "core bigint, whole bigint, row_key bigint, start int, n int, state int"


def stretches(texts: T.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Per stretch: hash of the core, hash of the whole, row, start in the row, number of strings.

    Stretches end where the phrase changes, and after a third of ``length`` at
    most, so a core has two thirds. Shorter ones would have longer cores, but
    there would be more of them.
    """
    reach = length // 3
    hasher = T.SpanHasher(texts.data)
    each = np.arange(max(len(texts.data) - PHRASE_BYTES + 1, 0))
    keys = (hasher(each, each + PHRASE_BYTES) & np.uint64(0xFFFFFFFF00000000)) | each.astype(np.uint64)
    counts = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    at = T.gathered(texts.offsets[:-1], counts)
    chosen = (T.sliding_minimum(keys, length - PHRASE_BYTES + 1)[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    block = (chosen - at) // reach
    begins = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    n = np.diff(np.append(begins, len(at)))
    start, chosen, block = at[begins], chosen[begins], block[begins]
    core = hasher(chosen - block * reach, chosen - (block + 1) * reach + 1 + length)
    row = np.repeat(np.arange(len(texts)), counts)[begins]
    return core, hasher(start, start + n + length - 1), row + texts.first_row, start - texts.offsets[row], n


def settled(core, whole, state) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by core and whole, the first place of each distinct stretch in it, and which places repeat."""
    order = np.lexsort((-state, whole, core))
    core, whole = core[order], whole[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
    head = np.flatnonzero(new)
    sizes = np.diff(np.append(head, len(order)))
    return order, head, np.repeat((sizes > 1) | (state[order[head]] == 1), sizes)


def filed(documents: DataFrame, length: int) -> DataFrame:
    """All stretches by core. Those equal within a batch are marked, and one of them goes on for all."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(STRETCHES)
        for rows in batches:
            found = [stretches(texts, length) for texts in T.grouped_texts(rows.column(1))]
            if not found:
                continue
            core, whole, row, start, n = (np.concatenate(x) for x in zip(*found))
            key = np.asarray(rows.column(0))[row]
            order, head, repeats = settled(core, whole, np.zeros(len(core), dtype=np.int64))
            first, marked = order[head], order[repeats]
            yield T.batch(schema, core[first], whole[first], key[first], start[first], n[first], repeats[head].astype(np.int64))
            yield T.batch(schema, key[marked], whole[marked], key[marked], start[marked], n[marked], np.full(len(marked), 2))

    return documents.select("row_key", "text").mapInArrow(file, STRETCHES)


def by_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks (state 2), and the distinct stretches (0 or 1) of cores that have several, one of them not yet marked."""
    schema = T.arrow_schema(STRETCHES)
    for rows in T.whole_groups(batches, "core"):
        marks = rows.filter(pa.array(np.asarray(rows.column(5)) == 2))
        yield marks
        core, whole, key, start, n, state = (np.asarray(x) for x in rows.filter(pa.array(np.asarray(rows.column(5)) < 2)).columns)
        order, head, repeats = settled(core, whole, state)
        marked = order[repeats & (state[order] == 0)]
        yield T.batch(schema, core[marked], whole[marked], key[marked], start[marked], n[marked], np.full(len(marked), 2))
        first, state = order[head], repeats[head].astype(np.int64)
        _, which, counts = np.unique(core[first], return_inverse=True, return_counts=True)
        open_ones = np.bincount(which, weights=state == 0, minlength=len(counts))
        ask = (counts[which] > 1) & (open_ones[which] > 0)
        first, state = first[ask], state[ask]
        yield T.batch(schema, core[first], whole[first], key[first], start[first], n[first], state)


def repeated_edges(documents: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """Marks for the strings of stretches that share a core but not their edges."""
    declared = "core bigint, row_key bigint, start int, n int, state int, string binary"
    marks = "row_key bigint, start int, n int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for key, text, asked in zip(*(rows.column(i) for i in range(3))):
                data = text.as_py().encode()
                core, start, n, state = (np.asarray(asked.values.field(i)) for i in range(4))
                strings = [data[a : a + b + length - 1] for a, b in zip(start.tolist(), n.tolist())]
                yield T.batch(schema, core, np.full(len(core), key.as_py()), start, n, state, pa.array(strings, pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(marks)
        for rows in T.whole_groups(batches, "core"):
            core = np.asarray(rows.column(0))
            heads = np.append(np.flatnonzero(np.diff(core, prepend=~core[:1])), len(core))
            sizes = np.cumsum(np.asarray(rows.column(3), dtype=np.int64) + length - 1)
            i = 0
            while i < len(heads) - 1:
                done = sizes[heads[i] - 1] if heads[i] else 0
                j = max(i + 1, int(np.searchsorted(sizes[heads[i + 1 :] - 1], done + SORTED_BYTES, side="right")) + i)
                yield edges(rows.slice(heads[i], heads[j] - heads[i]), schema)
                i = j

    def edges(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        texts = next(T.grouped_texts(rows.column(5), 1 << 62, 1 << 62))
        key, start, n, state = (np.asarray(rows.column(i)) for i in range(1, 5))
        n = n.astype(np.int64)
        at, row = T.gathered(texts.offsets[:-1], n), np.repeat(np.arange(len(n)), n)
        found = repeated_starts(texts.data, at, length) & (state[row] == 0)
        at, row = at[found], row[found]
        begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        row = row[begins]
        return T.batch(schema, key[row], start[row] + at[begins] - texts.offsets[row], np.diff(np.append(begins, len(at))))

    wanted = asked.groupBy("row_key").agg(F.collect_list(F.struct("core", "start", "n", "state")).alias("asked"))
    texts = documents.select("row_key", "text").join(wanted.hint("shuffle_hash"), "row_key")
    return texts.select("row_key", "text", "asked").mapInArrow(cut, declared).repartition("core").sortWithinPartitions("core").mapInArrow(compare, marks)


def drop_repeated_bytes(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """doc_id, kept (the bytes that stay, as binary), n_bytes, n_removed and n_spans (runs removed).

    A byte goes if any string of ``length`` bytes around it also begins at
    another place, in the same document or another. All copies go, the first
    included. Null texts count as empty, and texts shorter than ``length`` lose
    nothing. Rows equal in doc_id and text are one document. Other columns are
    ignored.
    """
    documents = packed(documents.select("doc_id", "text")).select("row_key", F.coalesce("text", F.lit("")).alias("text"), "rest.doc_id")
    found = stored(filed(documents, length).repartition("core").sortWithinPartitions("core").mapInArrow(by_core, STRETCHES), "repeated-stretches")
    edges = repeated_edges(documents, found.where("state < 2"), length)
    marks = found.where("state = 2").select("row_key", "start", "n").unionByName(edges)
    marks = stored(marks.groupBy("row_key").agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n")), "repeated-bytes")
    declared = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                part, size = rows.slice(texts.first_row, len(texts)), np.diff(texts.offsets)
                marked = np.asarray(part.column(2).is_valid())
                spans = part.filter(pa.array(marked))
                start, n = (np.asarray(spans.column(i).flatten(), dtype=np.int64) for i in (2, 3))
                start = start + np.repeat(texts.offsets[:-1][marked], np.asarray(spans.column(2).value_lengths()))
                gone = T.covered(start, start + n + length - 1, len(texts.data))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                bounds = texts.offsets[:-1][size > 0]
                begins[bounds] = gone[bounds]
                removed, runs = (np.diff(np.append(0, np.cumsum(x))[texts.offsets]) for x in (gone, begins))
                offsets = pa.py_buffer(np.append(0, np.cumsum(size - removed)).astype(np.int64))
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(texts.data[~gone])])
                yield T.batch(schema, part.column(0), kept, size, removed, runs)

    return with_marks(documents, marks).select("doc_id", "text", "start", "n").mapInArrow(cut, declared)


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    kept = drop_repeated_bytes(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
