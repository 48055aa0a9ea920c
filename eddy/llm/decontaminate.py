"""Find benchmark items that occur in documents.

1. Slide a window of an item's own length over the documents.  Only windows that share a
   five-word shingle with the item can be similar to it, so only those are looked at.
2. Give each window a 64-bit SimHash of its weighted shingles and look it up in a
   multi-index: fingerprints are cut into blocks, and if two differ in at most ``RADIUS``
   bits, some block differs in at most ``RADIUS // BLOCKS`` bits.  No fingerprint within
   the radius is missed.
3. Verify each candidate by the weighted Jaccard similarity of window and item.

The benchmark is read in blocks of bounded size, each broadcast to all tasks, so it may
have any size; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.shingles import WORDS, mix, shingle_hashes, text_blocks, word_hashes

#: At a similarity of 0.8 two fingerprints differ in 10 of 64 bits on average, with a
#: standard deviation of 3.
RADIUS = 23
BLOCKS = 8
#: Characters of benchmark text that are broadcast at a time.
BLOCK_CHARS = 8_000_000


def simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """64 bits: for each, whether the shingles with the bit set weigh more than the others."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(weights @ (2.0 * bits - 1) > 0, bitorder="little").view("<u8")[0])


def weighted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their weights: how often they occur."""
    kinds, counts = np.unique(hashes, return_counts=True)
    return kinds, counts.astype(float)


class FingerprintIndex:
    """Multi-index over 64-bit fingerprints that finds all within ``RADIUS`` bits."""

    def __init__(self, fingerprints: list[int]):
        self.fingerprints = fingerprints
        near = [[u for u in range(256) if (u ^ v).bit_count() <= RADIUS // BLOCKS] for v in range(256)]
        self.tables = [[0] * 256 for _ in range(BLOCKS)]  # bit i of an entry stands for fingerprint i
        for block, table in enumerate(self.tables):
            holders = defaultdict(int)
            for i, x in enumerate(fingerprints):
                holders[x >> 8 * block & 255] |= 1 << i
            for value, who in holders.items():
                for u in near[value]:
                    table[u] |= who

    def within(self, fingerprint: int) -> list[int]:
        found = 0
        for block, table in enumerate(self.tables):
            found |= table[fingerprint >> 8 * block & 255]
        out = []
        while found:
            i = (found & -found).bit_length() - 1
            found &= found - 1
            if (self.fingerprints[i] ^ fingerprint).bit_count() <= RADIUS:
                out.append(i)
        return out


class ItemBlock:
    """Some benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, text.lower().split()) for item_id, text in items]
        split = [(item_id, words) for item_id, words in split if len(words) >= WORDS]
        self.ids = [item_id for item_id, _ in split]
        self.lengths = [len(words) for _, words in split]
        shingles = [shingle_hashes(word_hashes(words)) for _, words in split]
        self.sets = [weighted(x) for x in shingles]
        self.index = FingerprintIndex([simhash(*x) for x in self.sets])
        self.words = {w: i + 1 for i, w in enumerate(sorted({w for _, words in split for w in words}))}
        places = defaultdict(set)
        for i, (_, words) in enumerate(split):
            for offset, key in enumerate(self._keys(np.array([self.words[w] for w in words], np.int64))[0].tolist()):
                places[key].add((self.lengths[i], offset))
        self.keys = np.array(sorted(places), np.uint64)
        self.places = [sorted(places[k]) for k in self.keys.tolist()]

    @staticmethod
    def _keys(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and positions of the shingles that consist of known words."""
        known = np.convolve(numbers > 0, np.ones(WORDS, int), "valid") == WORDS if len(numbers) >= WORDS else np.zeros(0, bool)
        at = np.flatnonzero(known)
        keys = np.zeros(len(at), np.uint64)
        for i in range(WORDS):
            keys = mix(keys * np.uint64(31) + numbers[at + i].astype(np.uint64))
        return keys, at

    def search(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text number, item id, similarity, first word, words)`` of the best window per pair."""
        if not self.ids:
            return
        split = [(text or "").lower().split() for text in texts]
        lengths = np.array([len(words) for words in split])
        starts = np.concatenate([[0], np.cumsum(lengths + WORDS)])  # unknown words part the texts
        numbers = np.zeros(starts[-1], np.int64)
        for words, start in zip(split, starts, strict=False):
            numbers[start:start + len(words)] = [self.words.get(w, 0) for w in words]
        keys, at = self._keys(numbers)
        spot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[spot] == keys
        windows = set()
        for place, position in zip(spot[hit].tolist(), at[hit].tolist(), strict=True):
            doc = int(np.searchsorted(starts, position, "right")) - 1
            for length, offset in self.places[place]:
                first = min(max(0, position - int(starts[doc]) - offset), max(0, len(split[doc]) - length))
                windows.add((doc, first, length))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        hashed: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint64))
        for doc, first, length in sorted(windows):
            if hashed[0] != doc:
                hashed = doc, shingle_hashes(word_hashes(split[doc]))
            own = weighted(hashed[1][first:first + length - WORDS + 1])
            for i in self.index.within(simhash(*own)):
                alike = similarity(own, self.sets[i])
                if alike >= threshold and alike > best.get((doc, i), (0.0,))[0]:
                    best[doc, i] = alike, first, min(length, len(split[doc]))
        for (doc, i), (alike, first, length) in best.items():
            yield doc, self.ids[i], alike, first, length


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of about ``BLOCK_CHARS`` characters, one at a time."""
    block, chars = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, text_col)
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, words)`` for each item found in a document.

    Each pair comes once, with its best window.  Documents and items that are null or have
    fewer than five words match nothing; repeated rows give repeated results, and an empty
    table gives an empty one.  Other columns are ignored.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, words long"
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = ItemBlock(shared.value)
            for batch in batches:
                rows = [(begin + doc, *rest) for begin, texts in text_blocks(batch) for doc, *rest in block.search(texts, threshold)]
                if rows:
                    number, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(number)), *map(pa.array, columns)],
                                                     ["doc_id", "item_id", "similarity", "first_word", "words"])

        found = found.unionByName(source.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for items in item_blocks(benchmark, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = ItemBlock(shared.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for begin, texts in text_blocks(batch, text_col):
                    keep[[begin + doc for doc, *_ in block.search(texts, threshold)]] = False
                yield batch.take(np.flatnonzero(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
