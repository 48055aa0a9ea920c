"""Weighted word shingles as numpy arrays: shared by near-duplicate search and its tests.

A shingle is five neighbouring words, words being parted by white space and compared
without regard to case.  A text of one to four words is a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    codes, unique = pd.factorize(np.array(words, object))
    return pd.util.hash_array(unique, categorize=False)[codes]


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all shingles of one text, in order, from its word hashes."""
    n = min(WORDS, len(words))
    if n == 0:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i:len(words) - n + 1 + i]
    return mix(total + np.uint64(n))


def shingle_sets(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(hashes, counts)`` of the distinct shingles of each text."""
    words = [(text or "").lower().split() for text in texts]
    hashed = word_hashes([w for doc in words for w in doc])
    out, begin = [], 0
    for doc in words:
        out.append(np.unique(shingle_hashes(hashed[begin:begin + len(doc)]), return_counts=True))
        begin += len(doc)
    return out


def text_blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text.

    Yields the number of the first row and the texts; only one run's texts are Python
    objects at a time, which bounds a task's memory.
    """
    texts = batch.column(column)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield begin, texts.slice(begin, end - begin).to_pylist()
        begin = end
