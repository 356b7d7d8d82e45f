"""Suffix sorting in two stages, for finding repeated byte strings.

Only suffixes that are smaller than the one after them are sorted by comparing
bytes. The order of all others follows from them: going through the sorted
suffixes by first byte, each one's predecessor takes the next free place in the
bucket of its own first byte.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the suffix one byte later."""
    if not len(data):
        return np.zeros(0, dtype=bool)
    ends = np.flatnonzero(np.append(data[1:] != data[:-1], True))  # of runs of equal bytes
    rising = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffix starts in the order of their first ``depth`` bytes at least."""
    rising, whole = smaller_than_next(data), data.tobytes()
    direct = np.flatnonzero(rising)
    strings = [whole[i : i + depth] for i in direct.tolist()]
    direct = direct[sorted(range(len(strings)), key=strings.__getitem__)]
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(block: np.ndarray) -> None:
        order.append(block)
        before = block[block > 0] - 1
        before = before[~rising[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for byte in np.flatnonzero(counts).tolist():
            induced[byte].append(before[ends[byte] - counts[byte] : ends[byte]])

    if len(data):
        induced[data[-1]].append(np.array([len(data) - 1]))
    for byte in range(256):
        for block in induced[byte]:  # grows while it is scanned, in runs of one byte
            scan(block)
        scan(direct[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(order)


def common_prefix(data: np.ndarray, one: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at ``one`` and ``other`` share, up to ``most``. Both have that many."""
    eights = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        eights[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(8 * i)
    shared = np.zeros(len(one), dtype=np.int64)
    going = np.arange(len(one))
    for step in range(0, most, 8):
        differ = eights[one[going] + step] ^ eights[other[going] + step]
        ended = differ != 0
        low = differ[ended] & (~differ[ended] + np.uint64(1))  # the first differing bit
        shared[going[ended]] = step + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        going = going[~ended]
    shared[going] = most
    return np.minimum(shared, most)


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the starts begin a string of ``length`` bytes that also begins at another of them."""
    wanted = np.zeros(len(data), dtype=bool)
    wanted[starts] = True
    order = suffix_array(data, length)
    order = order[wanted[order]]
    same = common_prefix(data, order[:-1], order[1:], length) == length
    found = np.zeros(len(data), dtype=bool)
    found[order[:-1][same]] = found[order[1:][same]] = True
    return found[starts]
