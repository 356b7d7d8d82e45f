"""Counts greedy longest-match word pieces without building them.

The pieces form a trie. Where the trie can't follow the text any further, the
longest piece so far is popped, and perhaps more, and reading goes on in the state
that what is left leads to. Both that state and the number of popped pieces are
known beforehand for each state, so every byte is read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import read_documents
from ledgerlens.llm.packing import default_tokenizer


class LongestMatch:
    """Automaton over the bytes of words. Every single byte is a piece, so any word can be cut up."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in sorted({*pieces, *(bytes([i]) for i in range(256))} - {b""}):
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    whole.append(False)
                state = children[state][byte]
            whole[state] = True
        rest, popped, at_end = [0] * len(children), [0] * len(children), [0] * len(children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, state in children[parent].items():
                waiting.append(state)
                if whole[state]:
                    rest[state], popped[state] = 0, 1
                else:
                    left, count = rest[parent], popped[parent]
                    while byte not in children[left]:
                        left, count = rest[left], count + popped[left]
                    rest[state], popped[state] = children[left][byte], count
                at_end[state] = popped[state] + at_end[rest[state]]
        steps = sorted((state << 8 | byte, to) for state, follow in enumerate(children) for byte, to in follow.items())
        self.keys, self.next = (np.array(x) for x in zip(*steps))
        self.rest, self.popped, self.at_end = np.array(rest), np.array(popped), np.array(at_end)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word, all words read side by side."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        starts, lengths = starts[order], (ends - starts)[order]
        state, count = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        going = len(order)
        for place in range(int(lengths[0]) if len(lengths) else 0):
            going = int(np.searchsorted(-lengths[:going], -place, side="left"))
            open_words = np.arange(going)
            byte = data[starts[:going] + place].astype(np.int64)
            while len(open_words):
                key = state[open_words] << 8 | byte[open_words]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                state[open_words[found]] = self.next[at[found]]
                open_words = open_words[~found]
                count[open_words] += self.popped[state[open_words]]
                state[open_words] = self.rest[state[open_words]]
        out = np.empty_like(count)
        out[order] = count + self.at_end[state]
        return out


def vocabulary_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes, without end-of-word marks.

    Such files write printable Latin-1 bytes as themselves and number the others
    from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [i for i in range(256) if i not in plain]
    byte_of = {chr(i): i for i in plain} | {chr(0x100 + k): i for k, i in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model.get("end_of_word_suffix") or ""
    pieces = (piece.removesuffix(end) for piece in model["vocab"])
    return [bytes(byte_of[x] for x in piece) for piece in pieces if all(x in byte_of for x in piece)]


@lru_cache(maxsize=2)
def longest_match(path: str) -> LongestMatch:
    """One automaton for all tasks of a worker process."""
    return LongestMatch(vocabulary_pieces(path))


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_words, n_tokens (greedy pieces of all words) and longest_word (most pieces of one word).

    Words are cut at white space, with A-Z in lower case. Null and empty texts
    have no words. Repeated rows are counted one by one. Columns other than
    doc_id and text are ignored.
    """
    declared = "doc_id bigint, n_words bigint, n_tokens bigint, longest_word bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, automaton = T.arrow_schema(declared), longest_match(tokenizer_path)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                data, words = T.ASCII_LOWER[texts.data], T.words(texts)
                _, first, which = np.unique(T.SpanHasher(data)(words.starts, words.ends), return_index=True, return_inverse=True)
                each = automaton.counts(data, words.starts[first], words.ends[first])[which]
                total = np.diff(np.append(0, np.cumsum(each))[words.first])
                most = np.zeros(len(texts), dtype=np.int64)
                np.maximum.at(most, words.rows, each)
                yield T.batch(schema, rows.column(0).slice(texts.first_row, len(texts)), words.counts, total, most)

    return documents.select("doc_id", "text").mapInArrow(count, declared)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and piece counts of every document, and pieces per word."""
    counts = count_tokens(read_documents(spark, data_dir), default_tokenizer())
    return counts.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
