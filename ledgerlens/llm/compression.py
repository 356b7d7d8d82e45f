"""Quality rules from compression: text that packs far too well repeats itself,
text that hardly packs at all is noise.

Every document is compressed with zstandard as a whole and in fixed chunks.
A ratio is compressed size over text size; short texts pack worse than long
ones, so the limits depend on the length. A few plain counts (symbols,
repeated lines, repeated phrases) come with the verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import text as T
from ledgerlens.llm.documents import read_documents

#: Bytes, and the lowest and highest ratio of a text of that length. Between two lengths
#: the limits go straight with the logarithm of the length. They lie some 3 % outside the
#: ratios of texts labelled good; another kind of text may need limits of its own.
#: Below 130 bytes zstandard packs good text no better than noise.
LIMITS = (
    (1, 0.0, 10.0),
    (20, 0.0, 1.5),
    (60, 0.70, 1.20),
    (100, 0.65, 1.12),
    (150, 0.60, 0.985),
    (200, 0.58, 0.88),
    (300, 0.565, 0.80),
    (500, 0.545, 0.75),
    (700, 0.505, 0.70),
    (1_000, 0.468, 0.645),
    (1_500, 0.452, 0.61),
    (2_000, 0.446, 0.58),
    (4_000, 0.428, 0.53),
    (8_000, 0.408, 0.49),
    (16_000, 0.392, 0.465),
    (32_000, 0.370, 0.455),
    (128_000, 0.340, 0.43),
)
LOG_BYTES, LOWEST, HIGHEST = np.log([n for n, _, _ in LIMITS]), [low for _, low, _ in LIMITS], [high for _, _, high in LIMITS]
CHUNK_BYTES = 8_192
PHRASE_WORDS = 5
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, where, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[where] > 1


def again(values: np.ndarray) -> np.ndarray:
    """Which values occurred before."""
    out = np.ones(len(values), dtype=bool)
    out[np.unique(values, return_index=True)[1]] = False
    return out


def sums_by_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def text_counts(texts: T.Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    words, lines, hasher = T.words(texts), T.lines(texts), T.SpanHasher(texts.data)
    symbol, letter = np.zeros(256, dtype=bool), ~T.WHITE_SPACE
    symbol[list(SYMBOLS)] = True
    letter[0x80:0xC0] = False  # later bytes of a code point
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_keys = T.mix(hasher(lines.starts, lines.ends) + lines.rows.astype(np.uint64))
    at = T.windows_inside(words, PHRASE_WORDS)
    phrases = T.window_hashes(hasher(words.starts, words.ends), PHRASE_WORDS)[at]
    at = at[repeated(T.mix(phrases + words.rows[at].astype(np.uint64)))]
    in_phrase = T.covered(at, at + PHRASE_WORDS, len(words.starts))
    return {
        "n_words": words.counts,
        "word_chars": sums_by_row(letter[texts.data], texts.offsets),
        "n_symbols": sums_by_row(symbol[texts.data], texts.offsets),
        "n_dup_lines": sums_by_row(again(line_keys) & has_word, lines.first),
        "n_repeat_words": sums_by_row(in_phrase, words.first),
    }


def outside(ratio: float, size: int) -> bool:
    at = math.log(size)
    return not np.interp(at, LOG_BYTES, LOWEST) <= ratio <= np.interp(at, LOG_BYTES, HIGHEST)


def ratios(packer: zstandard.ZstdCompressor, data: bytes) -> tuple[float, float, bool]:
    """Ratio of the whole text, the share of its bytes in chunks outside their limits, and whether it passes."""
    if not data:
        return 1.0, 0.0, True
    whole = len(packer.compress(data)) / len(data)
    if len(data) <= CHUNK_BYTES:
        bad = float(outside(whole, len(data)))
    else:
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        bad = sum(len(x) for x in chunks if outside(len(packer.compress(x)) / len(x), len(x))) / len(data)
    return whole, bad, not outside(whole, len(data)) and bad <= 0.5


def compression_rules(documents: DataFrame, level: int = 3) -> DataFrame:
    """One row per document with its counts, compression ratio and verdict.

    A document is kept unless it has under ten words, over a fifth of its words
    stand in phrases that it repeats, its compression ratio lies outside the
    limits for its length, or chunks outside theirs make up over half of it.
    Null and empty texts have no words and are not kept. Repeated rows are
    judged one by one; columns other than doc_id and text are ignored.
    """
    documents = documents.select("doc_id", "text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=level)
        for rows in batches:
            for texts in T.grouped_texts(rows.column(1)):
                counts = text_counts(texts)
                data, cuts = texts.data.tobytes(), texts.offsets.tolist()
                whole, bad, passed = zip(*(ratios(packer, data[a:b]) for a, b in zip(cuts, cuts[1:])))
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                yield T.batch(
                    schema, rows.column(0).slice(texts.first_row, len(texts)), *counts.values(),
                    failed, ~failed & np.array(passed), np.array(whole), np.array(bad),
                )

    schema = T.arrow_schema(SCHEMA)
    return documents.mapInArrow(judged, SCHEMA)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of every document."""
    return compression_rules(read_documents(spark, data_dir))
