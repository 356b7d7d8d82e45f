"""Joins documents whose sets of word n-grams overlap almost wholly.

Overlaps are products of the sparse table of documents by n-grams, computed in
blocks. Two bounds from the sizes of the sets keep the blocks small:

- Similar sets differ in few n-grams, so when the n-grams are dealt into half as
  many parts again, a third of the parts are equal in both. A document with fewer
  parts that any other one has is similar to none. Of the rest, only those that
  are connected by equal parts get into a block together.
- Within a block, overlap counts below what the two sizes need are discarded.

Equal sets count as one from the start. Blocks return the links that hold their
documents together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.documents import packed, read_documents, stored, unpacked

#: n-grams are told apart by 50 bits of their hash.
VALUE_BITS = 50
#: A block has at most about so many n-grams and documents in each of its two halves.
BLOCK_NGRAMS, BLOCK_DOCUMENTS = 1 << 21, 1 << 12
#: needed is twice the number of keys that a document must share, plus 1 if it was dealt for the next size class.
KEYS = "key bigint, number bigint, needed int"
#: Keys are shuffled in 2^BUCKET_BITS buckets, with arrays of the three columns above; about FULL keys are dealt out at a time.
BUCKETS, BUCKET_BITS, FULL = "bucket int, keys binary, numbers binary, needed binary", 14, 1 << 21
#: How often documents with more empty parts than there are spare ones are dealt anew.
DEALS = 4


def ngram_sets(texts: T.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, by row and value; a shorter text is one n-gram."""
    words = T.words(texts)
    hashes, found = T.SpanHasher(texts.data)(words.starts, words.ends), []
    for n in range(1, size + 1):
        at = T.windows_inside(words, n)
        row = words.rows[at]
        if n < size:
            whole = words.counts[row] == n
            at, row = at[whole], row[whole]
        found.append(row.astype(np.uint64) << np.uint64(VALUE_BITS) | T.window_hashes(hashes, n)[at] >> np.uint64(64 - VALUE_BITS))
    both = T.distinct(np.concatenate(found))
    return (both >> np.uint64(VALUE_BITS)).astype(np.int64), both & np.uint64((1 << VALUE_BITS) - 1)


@lru_cache
def size_classes(percent: int, most: int = 1 << 31) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each class of set sizes begins, into how many parts its sets are dealt, and how many of these are spare.

    Sets at least ``percent`` similar are in the same class or in adjacent ones.
    """
    begins = [1, 2]
    while begins[-1] < most:
        begins.append(max((begins[-1] - 1) * 100 // percent + 1, begins[-1] + 1))
    largest = np.array(begins[1:]) - 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = 2 + differing // 2
    return np.array(begins), np.where(differing > 0, differing + 1 + spare, 0), spare


def part_keys(rows: np.ndarray, values: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and key of each part of each set, and how many of the keys dealt with it two similar sets share at least.

    A document is dealt for its own class and for the next one. Equal empty
    parts say little; they are left out unless both documents may have more of
    them than there are spare parts, and those documents are dealt once more.
    """
    begins, parts, spare = size_classes(percent)
    own = np.searchsorted(begins, np.bincount(rows, minlength=count), side="right") - 1
    out = []
    for step in (0, 1):
        group = own + step
        dealt = np.where(own >= 0, parts[group], 0)
        for deal in range(DEALS):
            mine = dealt[rows] > 0
            row, value = rows[mine], T.mix(values[mine] + np.uint64(deal << VALUE_BITS))
            first = np.cumsum(dealt) - dealt
            cell = first[row] + ((value >> np.uint64(32)) * dealt[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            sums = np.append(np.uint64(0), np.cumsum(T.mix(value[order])))
            bounds = np.append(0, np.cumsum(np.bincount(cell, minlength=dealt.sum())))
            owner = np.repeat(np.arange(count), dealt)
            tag = (group[owner] << 40) + (deal << 36) + np.arange(len(owner)) - first[owner]
            keys = T.mix(sums[bounds[1:]] - sums[bounds[:-1]] + T.mix(tag.astype(np.uint64)))
            empty = np.diff(bounds) == 0
            missing = np.bincount(owner[empty], minlength=count)
            sparse = missing > spare[group]
            needed = np.where(sparse | (deal > 0), 1, 1 + spare[group] - missing) * 2 + step
            use = ~empty | (sparse[owner] & (deal == DEALS - 1))
            out.append((owner[use], keys[use], needed[owner[use]]))
            dealt = np.where(sparse, dealt, 0)
            if not dealt.any():
                break
    return tuple(np.concatenate(x) for x in zip(*out))


def set_hashes(rows: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two hashes of each set; equal sets have all three in common."""
    n = np.bincount(rows, minlength=count)
    first = np.append(0, np.cumsum(n))
    return n, *(np.diff(np.append(np.uint64(0), np.cumsum(T.mix(values + np.uint64(i << 60))))[first]) for i in (1, 2))


def set_features(documents: DataFrame, size: int) -> DataFrame:
    """Per document: number, doc_id, n (set size) and two hashes of the whole set."""
    declared = "number bigint, doc_id bigint, n bigint, set1 bigint, set2 bigint"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(2)):
                part = rows.slice(texts.first_row, len(texts))
                yield T.batch(schema, part.column(0), part.column(1), *set_hashes(*ngram_sets(texts, size), len(texts)))

    return documents.select("number", "doc_id", "text").mapInArrow(features, declared)


def in_buckets(keys: np.ndarray, numbers: np.ndarray, needed: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket. The first bits of a key choose its bucket, the last 32 tell it apart there."""
    bucket = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts)
    bounds = np.append(0, np.cumsum(counts[used]))
    columns = []
    for values in (keys.astype(np.uint32), numbers.astype(np.int64), needed.astype(np.int32)):
        offsets = (bounds * values.itemsize).astype(np.int32)
        columns.append(pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]))
    return T.batch(T.arrow_schema(BUCKETS), used, *columns)


def dealt_parts(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Buckets with key, number and needed for each part of each set. Of equal sets close together, only the first document's is dealt."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                number = np.asarray(rows.column(0).slice(texts.first_row, len(texts)))
                row, value = ngram_sets(texts, size)
                order = np.lexsort((number, *(same := set_hashes(row, value, len(texts)))))
                new = np.append(True, np.any([x[order][1:] != x[order][:-1] for x in same], axis=0))
                use = np.zeros(len(texts), dtype=bool)
                use[order[new]] = True
                owner, keys, needed = part_keys(row[use[row]], value[use[row]], len(texts), percent)
                waiting.append((keys, number[owner], needed))
                count += len(keys)
                if count >= FULL:
                    yield in_buckets(*(np.concatenate(x) for x in zip(*waiting)))
                    waiting, count = [], 0
        if count:
            yield in_buckets(*(np.concatenate(x) for x in zip(*waiting)))

    return documents.select("number", "text").mapInArrow(deal, BUCKETS)


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, number and needed of the parts whose key another part has too. Rows come by bucket."""
    schema = T.arrow_schema(KEYS)
    for rows in T.whole_groups(batches, "bucket"):
        lengths, keys = T.unpacked_values(rows.column(1), np.uint32)
        bucket = np.repeat(np.asarray(rows.column(0)).astype(np.uint64), lengths)
        keys = bucket << np.uint64(32) | keys
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        shared = order[np.append(False, same) | np.append(same, False)]
        numbers, needed = (T.unpacked_values(rows.column(i), kind)[1][shared] for i, kind in ((2, np.int64), (3, np.int32)))
        yield T.batch(schema, keys[shared], numbers, needed)


def candidate_links(dealt: DataFrame) -> DataFrame:
    """Links that connect the documents with equal parts, without documents that share too few."""
    shared = stored(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(shared_keys, KEYS), "shared-parts")
    enough = shared.groupBy("number", "needed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.shiftright("needed", 1))
    kept = shared.join(enough.select("number", "needed"), ["number", "needed"]).select("key", "number")
    return kept.repartition("key").sortWithinPartitions("key", "number").mapInArrow(first_with_key, "a bigint, b bigint")


def first_with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each document to the first one with the same key. Rows come by key, then number."""
    schema, last_key, last_first = T.arrow_schema("a bigint, b bigint"), None, None
    for rows in batches:
        if not rows.num_rows:
            continue
        key, number = (np.asarray(x) for x in rows.columns)
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = number[head].copy()
        if key[0] == last_key:
            first[0] = last_first
        last_key, last_first = key[-1], first[-1]
        first = np.repeat(first, np.diff(np.append(head, len(key))))
        order = np.lexsort((number, first))
        first, number = first[order], number[order]
        new = np.append(True, (first[1:] != first[:-1]) | (number[1:] != number[:-1])) & (first != number)
        yield T.batch(schema, first[new], number[new])


def block_links(sizes: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of a block that connect all sets at least ``percent`` similar.

    One row of the product gives a set's overlap with all others. Sets linked to
    it need no row of their own: by the triangle inequality, what is similar to
    them is at most twice as far from it, and sets in that ring get a row.
    """
    count = len(sizes)
    first = np.append(0, np.cumsum(sizes))
    _, column = np.unique(values, return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders = np.repeat(np.arange(count), sizes)[order]
    bounds = np.append(0, np.cumsum(np.bincount(column)))
    label, done, near, ring, links = np.arange(count), np.zeros(count, bool), np.zeros(count, bool), np.zeros(count, bool), []
    todo = list(range(count))
    for one in todo:
        if done[one] or near[one] and not ring[one]:
            continue
        done[one] = True
        mine = column[first[one] : first[one + 1]]
        overlap = np.bincount(holders[T.gathered(bounds[mine], bounds[mine + 1] - bounds[mine])], minlength=count)
        union = sizes + sizes[one] - overlap
        linked = 100 * overlap >= percent * union
        around = ~linked & (100 * overlap >= (2 * percent - 100) * union) & ~ring & ~done
        near |= linked
        ring |= around
        todo.extend(np.flatnonzero(around[:one]).tolist())
        new = np.flatnonzero(linked & (label != label[one]))
        if len(new):
            joined, which = np.unique(label[new], return_index=True)
            links += [(one, int(other)) for other in new[which]]
            label[np.isin(label, joined)] = label[one]
    return links


def blocks(features: DataFrame, components: DataFrame) -> DataFrame:
    """number and the blocks it goes to. Large components are cut into slices, and each two slices meet in a block."""
    members = features.select("number", "n").join(components.withColumnRenamed("node", "number"), "number")
    sizes = members.groupBy("component").agg(F.greatest(F.sum("n") / BLOCK_NGRAMS, F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("size"))
    sliced = members.join(sizes.select("component", F.ceil("size").cast("int").alias("slices")), "component")
    mine, slices = F.pmod(F.xxhash64("number"), F.col("slices")).cast("int"), F.col("slices")
    others = F.when(slices == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), slices - 1), mine))
    both = F.transform(others, lambda other: F.xxhash64("component", F.least(mine, other), F.greatest(mine, other)))
    return sliced.select("number", both.alias("blocks")).dropDuplicates(["number"])


def similar_pairs(documents: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) from the product of each block."""
    declared = "block bigint, number bigint, ngrams array<bigint>"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema(declared)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                part = rows.slice(texts.first_row, len(texts))
                row, value = ngram_sets(texts, size)
                sets = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))).astype(np.int32)), pa.array(value.view(np.int64))
                )
                times = np.asarray(part.column(2).value_lengths())
                for turn in range(times.max()):  # one block of each document at a time bounds the batch
                    some = np.flatnonzero(times > turn)
                    at = np.asarray(part.column(2).offsets)[some] + turn
                    yield T.batch(schema, part.column(2).values.take(pa.array(at)), part.column(0).take(pa.array(some)), sets.take(pa.array(some)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = T.arrow_schema("a bigint, b bigint")
        for rows in T.whole_groups(batches, "block"):
            block, number = (np.asarray(rows.column(i)) for i in (0, 1))
            sizes = np.asarray(rows.column(2).value_lengths(), dtype=np.int64)
            values, first = np.asarray(rows.column(2).flatten()), np.append(0, np.cumsum(sizes))
            heads = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
            links = [(a + i, a + j) for a, b in zip(heads, heads[1:]) for i, j in block_links(sizes[a:b], values[first[a] : first[b]], percent)]
            yield T.batch(schema, *number[np.array(links, dtype=np.int64).reshape(-1, 2)].T)

    texts = documents.select("number", "text").join(placed.hint("shuffle_hash"), "number")
    return texts.mapInArrow(spread, declared).repartition("block").sortWithinPartitions("block").mapInArrow(multiply, "a bigint, b bigint")


def linked_documents(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """number, doc_id, n (how many n-grams) and component, the smallest number reachable by links.

    ``documents`` has number, doc_id and text. Rows with one number are linked.
    """
    documents = documents.withColumn("text", F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    features = stored(set_features(documents, size), "ngram-sets")
    same = features.where("n > 0").groupBy("n", "set1", "set2").agg(F.min("number").alias("first"))
    members = features.join(same, ["n", "set1", "set2"], "left").select("number", "doc_id", "n", F.coalesce("first", "number").alias("first"))
    members = stored(members, "equal-sets")
    firsts = members.where("n > 0 AND number = first")
    placed = stored(blocks(firsts, connected_components(candidate_links(dealt_parts(documents, size, percent)))), "blocks")
    links = similar_pairs(documents, placed, size, percent).union(members.where("number != first").select("number", "first"))
    found = connected_components(links).withColumnRenamed("node", "number")
    return members.join(found, "number", "left").select("number", "doc_id", "n", F.coalesce("component", "number").alias("component"))


def similar_groups(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link if ``percent`` % of the ``size``-word n-grams that either
    has are in both. Words are cut at white space, A-Z in lower case. Texts
    without words, null ones too, have no n-grams and link with nothing. Rows
    that share a doc_id are linked with each other; so are rows with a null one.
    Other columns are ignored.
    """
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("number")
    return linked_documents(documents.select(number, "doc_id", "text"), size, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")
    )


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar texts, that with the smallest doc_id, and all texts without words.

    Rows are told apart by doc_id and text, so ids may repeat or be null. Of
    rows equal in both, one stays.
    """
    rows = packed(documents)
    linked = linked_documents(rows.select(F.col("row_key").alias("number"), "rest.doc_id", "text"), size, percent).where("n > 0")
    keys = linked.groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.min("component").alias("component"), F.count(F.lit(1)).alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number", "times")).alias("first")
    firsts = stored(keys.groupBy("component").agg(first).select(F.col("first.number").alias("row_key"), "first.times"), "group-firsts")
    gone = keys.select(F.col("number").alias("row_key")).join(firsts.where("times = 1"), "row_key", "left_anti")
    repeated = stored(firsts.where("times > 1").select("row_key"), "repeated-firsts")  # few as a rule, then found without a shuffle
    once = rows.join(gone.hint("shuffle_hash"), "row_key", "left_anti")
    return unpacked(once.union(rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])), documents)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 90 % of their three-word shingles in common."""
    return similar_groups(read_documents(spark, data_dir), 3, 90)
