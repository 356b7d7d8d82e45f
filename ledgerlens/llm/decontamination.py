"""Finds benchmark passages in documents by winnowed fingerprints.

Of every few consecutive phrases of a document only the one with the smallest
hash is looked up, so a shared stretch of ten words always has a phrase that
both sides keep. Kept phrases that some benchmark item may have are extended to
all the windows around them, and these are joined with the items' windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import packed, read_benchmark, read_documents, stored, unpacked

WINDOW_WORDS = 10
PHRASE_WORDS = 5
#: Phrases of the benchmark are known to tasks as a bit map of 2 MB, however many items there are.
#: A full map only sends more windows to the join.
MAP_BITS = 24

#: ASCII bytes that aren't letters or digits stand between words.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[:0x80] = True
BREAKS[0x30:0x3A] = BREAKS[0x61:0x7B] = False


def word_hashes(texts: T.Texts) -> tuple[T.Spans, np.ndarray]:
    lower = T.Texts(texts.first_row, T.ASCII_LOWER[texts.data], texts.offsets)
    words = T.words(lower, BREAKS)
    return words, T.SpanHasher(lower.data)(words.starts, words.ends)


def winnowed(hashes: np.ndarray, starts: np.ndarray, size: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start, the phrase it keeps: its first word and its hash."""
    phrases = T.window_hashes(hashes, phrase)
    keys = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(phrases), dtype=np.uint64)
    chosen = T.sliding_minimum(keys, size - phrase + 1)[starts] & np.uint64(0xFFFFFFFF)
    chosen = chosen.astype(np.int64)
    return chosen, phrases[chosen]


def bits_of(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def benchmark_windows(benchmark: DataFrame, size: int, phrase: int) -> DataFrame:
    """item_id, words (window length), two hashes of the window, and the hash of the phrase it keeps."""
    declared = "item_id string, words int, hash bigint, hash2 bigint, phrase bigint"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                words, hashes = word_hashes(texts)
                lengths = np.minimum(words.counts, size)
                for n in np.unique(lengths[lengths > 0]).tolist():
                    at = T.windows_inside(words, n)
                    at = at[lengths[words.rows[at]] == n]
                    row = pa.array(texts.first_row + words.rows[at])
                    kept = winnowed(hashes, at, n, min(n, phrase))[1]
                    yield T.batch(schema, rows.column(0).take(row), np.full(len(at), n), T.window_hashes(hashes, n)[at], T.window_hashes(hashes, n, 1)[at], kept)

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(windows, declared).distinct()


def phrase_map(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The bit map of kept phrases, merged from short lists of set bytes, and the window lengths there are."""
    place = F.shiftrightunsigned("phrase", 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))
    bits = windows.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    for byte, value in bits.toLocalIterator():
        table[byte] = value
    return table, sorted(row.words for row in windows.select("words").distinct().collect())


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """row_key, n_words, and hits: an array of (at, words, item_id).

    ``documents`` has row_key and text. A window is ``size`` consecutive words
    of an item, or a whole shorter item; ``at`` counts a document's words from 0.
    """
    windows = stored(benchmark_windows(benchmark, size, phrase), "benchmark-windows")
    known, lengths = phrase_map(windows)
    known = documents.sparkSession.sparkContext.broadcast(known)
    declared = "row_key bigint, n_words bigint, at int, words int, hash bigint, hash2 bigint"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, table = T.arrow_schema(declared), known.value
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                words, hashes = word_hashes(texts)
                none = np.zeros(len(texts), dtype=np.int64)
                all_keys = rows.column(0).slice(texts.first_row, len(texts))
                yield T.batch(schema, all_keys, words.counts, none, none, all_keys, none)  # a row for each document, without a window
                for n in lengths:
                    at = T.windows_inside(words, n)
                    kept = bits_of(winnowed(hashes, at, n, min(n, phrase))[1])
                    at = at[(table[kept >> 3] >> (kept & 7).astype(np.uint8)) & 1 > 0]
                    if len(at):
                        row = words.rows[at]
                        key = rows.column(0).take(pa.array(texts.first_row + row))
                        yield T.batch(schema, key, none[row], at - words.first[row], np.full(len(at), n), T.window_hashes(hashes, n)[at], T.window_hashes(hashes, n, 1)[at])

    found = documents.select("row_key", "text").mapInArrow(candidates, declared)
    matched = F.col("phrase").isNotNull()  # each benchmark window has a phrase, but not each an item_id
    hit = F.when(matched, F.struct("at", "words", "item_id"))
    return (
        found.join(windows, ["words", "hash", "hash2"], "left")
        .where((F.col("words") == 0) | matched)
        .groupBy("row_key")
        .agg(F.max("n_words").alias("n_words"), F.collect_set(hit).alias("hits"))
    )


def hit_words(hits: F.Column) -> F.Column:
    """How many words lie in any of the windows."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(done: F.Column, hit: F.Column) -> F.Column:
        end = F.greatest(done["end"], hit["at"] + hit["words"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], hit["at"])).alias("n"))

    return F.aggregate(F.array_sort(hits), start, add, lambda done: done["n"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit (words inside benchmark windows) and items (sorted ids of the items found).

    Words are letters and digits, A-Z in lower case. Null and empty texts have
    no words, and items without words find nothing. Words found in an item with a
    null id count, but items leaves it out. Repeated rows each get a result. Columns other than doc_id and text are ignored.
    """
    documents = documents.select("doc_id", "text")
    hits = benchmark_hits(packed(documents), benchmark)
    counted = hits.select(
        "row_key", "n_words", hit_words(F.col("hits")).alias("n_hit"), F.array_sort(F.array_distinct(F.array_compact(F.col("hits.item_id")))).alias("items")
    )
    return packed(documents).select("row_key", "rest.doc_id").join(counted, "row_key").drop("row_key")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, unchanged."""
    hits = benchmark_hits(packed(documents), benchmark)
    keys = hits.where(F.size("hits") > 0).select("row_key")
    return unpacked(packed(documents).join(keys.hint("shuffle_hash"), "row_key", "left_anti"), documents)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
