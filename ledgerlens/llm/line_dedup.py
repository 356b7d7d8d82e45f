"""Drops lines that many documents share, from an index that can also forget documents.

The index has an exact table of how many documents hold each line, and a
cuckoo filter per shard with the lines that have reached the limit. Adding
documents raises counts and removing them lowers counts; lines that cross the
limit enter or leave the filters, so a removal undoes an addition.

Documents look their lines up in the filters. The exact table tells which of the
lines that it holds the filters take for repeated ones by mistake. These are so
few that documents in the index get them along with the filters and are settled
where they are read. Otherwise the lines that may be repeated are joined with the
exact table, and the texts with what it says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.cuckoo import CuckooFilter
from ledgerlens.llm.documents import packed, read_documents, stored, unpacked, with_marks

MIN_DOCUMENTS = 10
#: The filters take 64 shards of 32,768 buckets of 8 bytes: 16 MB together, however large the input.
#: A shard that runs full sends all its lines to the exact table.
SHARDS = 64
BUCKETS = 1 << 15
#: Up to so many mistakes of the filters go to every task; they take 8 MB.
MOST_MISTAKES = 1 << 20


def line_keys(texts: T.Texts) -> tuple[T.Spans, np.ndarray, np.ndarray]:
    """Lines, their keys, and which have any text.

    A key is the hash of the line without white space at its ends and with A-Z
    in lower case.
    """
    lines, inked = T.lines(texts), np.flatnonzero(~T.WHITE_SPACE[texts.data])
    first, after = np.searchsorted(inked, lines.starts), np.searchsorted(inked, lines.ends)
    some = after > first
    starts, ends = lines.starts.copy(), lines.starts.copy()
    starts[some], ends[some] = inked[first[some]], inked[after[some] - 1] + 1
    return lines, T.SpanHasher(T.ASCII_LOWER[texts.data])(starts, ends), some


def document_counts(documents: DataFrame) -> DataFrame:
    """key and the number of documents with that line, counted in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for texts in T.grouped_texts(rows.column(0)):
                lines, keys, some = line_keys(texts)
                by_row = T.mix(keys + lines.rows.astype(np.uint64))
                once = np.unique(by_row[some], return_index=True)[1]
                found.append(keys[some][once])
            keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield T.batch(schema, keys, counts)

    schema = T.arrow_schema("key bigint, n bigint")
    return documents.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LineIndex:
    """How many documents hold each line (key, n_docs), and the filters (shard, filter) over repeated ones."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
        return cls(spark.createDataFrame([], "key bigint, n_docs bigint"), spark.createDataFrame([], "shard int, filter binary"), min_documents)

    def add(self, documents: DataFrame) -> LineIndex:
        """The index after the documents came in. Each row counts as a document."""
        return self._changed(document_counts(documents))

    def remove(self, documents: DataFrame) -> LineIndex:
        """The index after the documents, added before, have gone again."""
        return self._changed(document_counts(documents).withColumn("n", -F.col("n")))

    def _changed(self, changes: DataFrame) -> LineIndex:
        before, after, limit = F.col("before"), F.col("n_docs"), F.lit(self.min_documents)
        merged = (
            self.counts.select("key", F.col("n_docs").alias("before"), F.lit(0).cast("bigint").alias("n"))
            .unionByName(changes.select("key", F.lit(0).cast("bigint").alias("before"), "n"))
            .groupBy("key")
            .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("n")).alias("n_docs"))
            .where((before > 0) | (after > 0))
        )
        counts = stored(merged.withColumn("crossed", (after >= limit).cast("int") - (before >= limit).cast("int")), "line-counts")
        crossed = counts.where("crossed != 0").select(shard_of("key").alias("shard"), "key", "crossed", F.lit(None).cast("binary").alias("filter"))
        old = self.filters.select("shard", F.lit(None).cast("bigint").alias("key"), F.lit(0).alias("crossed"), "filter")
        filters = (
            old.unionByName(crossed)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("filter").isNull(), "crossed")
            .mapInArrow(changed_filters, "shard int, filter binary")
        )
        return LineIndex(counts.where("n_docs > 0").select("key", "n_docs"), stored(filters, "line-filters"), self.min_documents)

    def repeated(self) -> DataFrame:
        """Keys of the lines that reach the limit."""
        return self.counts.where(F.col("n_docs") >= self.min_documents).select("key")


def shard_of(key: str) -> F.Column:
    return F.pmod(F.shiftright(key, 20), F.lit(SHARDS)).cast("int")


def changed_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring each shard's filter up to date: the old filter comes first, then removals, then additions."""
    schema = T.arrow_schema("shard int, filter binary")
    current, shard = None, None
    for rows in batches:
        shards, crossed = (np.asarray(rows.column(i)) for i in (0, 2))
        keys = np.asarray(rows.column(1).fill_null(0)).view(np.uint64)
        for value in np.unique(shards):
            if value != shard:
                if current is not None:
                    yield T.batch(schema, np.array([shard]), pa.array([current.to_bytes()]))
                mine = np.flatnonzero(shards == value)
                current, shard = CuckooFilter(BUCKETS, rows.column(3)[int(mine[0])].as_py()), value
            current.discard(keys[(shards == value) & (crossed < 0)])
            current.add(keys[(shards == value) & (crossed > 0)])
    if current is not None:
        yield T.batch(schema, np.array([shard]), pa.array([current.to_bytes()]))


def sent_filters(index: LineIndex) -> Broadcast:
    """The filters as bytes by shard, for every task."""
    return index.filters.sparkSession.sparkContext.broadcast({row.shard: row.filter for row in index.filters.collect()})


def opened(filters: Broadcast) -> dict[int, CuckooFilter]:
    return {shard: CuckooFilter(BUCKETS, bytes(table)) for shard, table in filters.value.items()}


def in_filters(shards: dict[int, CuckooFilter], keys: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Places, in order, of the keys that the filters hold; only those marked in ``some`` are looked up."""
    shard = (keys.view(np.int64) >> 20) % SHARDS
    at = [mine[f.contains(keys[mine])] for x, f in shards.items() if len(mine := np.flatnonzero(some & (shard == x)))]
    return np.sort(np.concatenate(at)) if at else np.zeros(0, dtype=np.int64)


def mistakes(index: LineIndex, filters: Broadcast) -> np.ndarray | None:
    """Sorted keys of the lines below the limit that the filters hold, or None if they are too many to send to every task."""
    if b"" in filters.value.values():
        return None

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = opened(filters)
        for rows in batches:
            keys = np.asarray(rows.column(0)).view(np.uint64)
            yield T.batch(T.arrow_schema("key bigint"), keys[in_filters(shards, keys, np.ones(len(keys), dtype=bool))])

    below = index.counts.where(F.col("n_docs") < index.min_documents).select("key")
    found = below.mapInArrow(held, "key bigint").limit(MOST_MISTAKES + 1).toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64)) if len(found) <= MOST_MISTAKES else None


def repeated_lines(documents: DataFrame, index: LineIndex, filters: Broadcast | None = None) -> DataFrame:
    """row_key and the numbers, from 0, of its lines that the index holds as repeated."""
    filters = filters or sent_filters(index)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = opened(filters)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                lines, keys, some = line_keys(texts)
                at = in_filters(shards, keys, some)
                row = lines.rows[at]
                yield T.batch(schema, rows.column(0).take(pa.array(texts.first_row + row)), keys[at], at - lines.first[row])

    declared = "row_key bigint, key bigint, line int"
    schema = T.arrow_schema(declared)
    found = documents.select("row_key", "text").mapInArrow(possible, declared).join(index.repeated(), "key")
    return found.groupBy("row_key").agg(F.collect_set("line").alias("lines"))


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed documents without the lines whose numbers come with them. A few megabytes of text are taken apart at a time."""
    for rows in T.sliced(batches, 1):
        texts, n_lines, n_dropped = rows.column(1).to_pylist(), [], []
        for i, dropped in enumerate(rows.column(3)):
            lines = (texts[i] or "").split("\n")
            gone = set(dropped.as_py() or ())
            if gone:
                texts[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(texts, pa.string()), rows.column(2), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["row_key", "text", "rest", "n_lines", "n_dropped"],
        )


def without_lines(documents: DataFrame, index: LineIndex, added: bool = False) -> DataFrame:
    """Packed documents with their repeated lines cut out, n_lines and n_dropped.

    ``added`` says that the index holds these documents. Then their texts need no
    shuffle, unless the filters are full or make more than MOST_MISTAKES mistakes.
    """
    filters = sent_filters(index)
    wrong = mistakes(index, filters) if added else None
    rest = documents.schema["rest"].dataType.simpleString()
    declared = f"row_key bigint, text string, rest {rest}, n_lines bigint, n_dropped bigint"
    if wrong is None:
        marked = with_marks(documents, repeated_lines(documents, index, filters)).select("row_key", "text", "rest", "lines")
        return marked.mapInArrow(cut_lines, declared)
    wrong = documents.sparkSession.sparkContext.broadcast(wrong)

    def repeated_numbers(texts: T.Texts, shards: dict[int, CuckooFilter]) -> pa.ListArray:
        lines, keys, some = line_keys(texts)
        at = in_filters(shards, keys, some)
        at = at[np.searchsorted(wrong.value, keys[at], "left") == np.searchsorted(wrong.value, keys[at], "right")]
        row = lines.rows[at]
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32), (at - lines.first[row]).astype(np.int32))

    def marked_and_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = opened(filters)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                marked = rows.slice(texts.first_row, len(texts)).append_column("lines", repeated_numbers(texts, shards))
                yield from cut_lines(iter([marked]))

    return documents.select("row_key", "text", "rest").mapInArrow(marked_and_cut, declared)


def drop_shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without the lines that at least ``min_documents`` of them hold.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; blank lines always stay. Null texts stay null and count as
    one empty line, as do empty ones. Each repeated row counts as a document.
    All other columns are returned as they are.
    """
    index = LineIndex.empty(documents.sparkSession, min_documents).add(documents)
    return unpacked(without_lines(packed(documents), index, added=True), documents)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after lines held by ten documents or more are dropped."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    index = LineIndex.empty(spark).add(documents)
    return without_lines(packed(documents), index, added=True).select(
        "rest.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
