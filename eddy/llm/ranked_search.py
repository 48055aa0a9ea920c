"""The best documents for each query text, by the weights of the words they share.

1. Documents are read in blocks.  A block becomes an inverted index of the words that occur
   in any query, kept as one row, so later steps never touch the texts again.
2. How many documents hold each word is summed over the blocks.
3. Each task searches its blocks one after another and keeps the best documents of each query.

The search is MaxScore with pair bounds.  Words are kept apart by how much they can add to a
score at most.  Those that together cannot lift a document over the worst one kept are only
looked up for documents that other words have found.  Frequent words add little but are in
most documents, and one document rarely has the maximum of two of them.  So a block
stores, for each pair of frequent words, the highest sum that a document with both reaches; pairs
bound a query's words more tightly than their own maxima do, and more of them can wait.

Results are those of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.shingles import text_blocks
from eddy.session import Workspace, materialize

#: Documents and text bytes after which a block ends.
BLOCK_DOCUMENTS, BLOCK_BYTES = 50_000, 64_000_000
#: Words of a block whose pairs are stored, the most frequent ones first.
PAIRED_WORDS = 48
#: Bytes of query texts that are searched together, which bounds what is broadcast.
QUERY_BYTES = 16_000_000

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))

INDEX_SCHEMA = "block long, doc_ids binary, lengths binary, starts binary, holders binary, times binary"
FOUND_SCHEMA = "query long, doc_id long, score long"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z become lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def index_blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row for each block of ``docs(doc_id, text)``: which documents hold each word, and how often.

    The holders of word ``w`` are the entries from ``starts[w]`` to ``starts[w + 1]``.
    Documents without any word are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, size = shared.value.get, len(shared.value)
        block = TaskContext.get().partitionId() << 32
        ids, lengths, keys, times, read = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            key, often = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, times))
            order = np.argsort(key % size, kind="stable") if size else key
            starts = np.searchsorted(key[order] % size, np.arange(size + 1)) if size else np.zeros(1)
            holders = key[order] // size if size else key
            columns = (np.array(ids, np.int64), np.array(lengths, np.int64), starts.astype(np.int64), holders.astype(np.uint16), often[order].astype(np.int32))
            return pa.RecordBatch.from_pydict(dict(zip(
                [c.split()[0] for c in INDEX_SCHEMA.split(", ")], ([block], *([c.tobytes()] for c in columns)), strict=True)))

        for batch in batches:
            for begin, texts in text_blocks(batch):
                names = batch.column("doc_id").slice(begin, len(texts)).to_pylist()
                found = []
                for name, text in zip(names, texts, strict=True):
                    words = words_of(text)
                    if words:
                        found.append(np.fromiter(map(find, words, repeat(-1)), np.int64, len(words)))
                        ids.append(name)
                        lengths.append(len(words))
                if found:
                    owner = np.repeat(np.arange(len(ids) - len(found), len(ids)), [len(x) for x in found])
                    known = np.concatenate(found)
                    key, often = np.unique(owner[known >= 0] * size + known[known >= 0], return_counts=True)
                    keys.append(key)
                    times.append(often)
                read += sum(map(len, filter(None, texts)))
                if len(ids) >= BLOCK_DOCUMENTS or read >= BLOCK_BYTES:
                    yield row()
                    block += 1
                    ids, lengths, keys, times, read = [], [], [], [], 0
        if ids:
            yield row()

    return docs.mapInArrow(index, INDEX_SCHEMA)


def _arrays(row: dict) -> tuple[np.ndarray, ...]:
    kinds = {"doc_ids": np.int64, "lengths": np.int64, "starts": np.int64, "holders": np.uint16, "times": np.int32}
    return tuple(np.frombuffer(row[name], kind) for name, kind in kinds.items())


def corpus_counts(index: DataFrame, words: int) -> tuple[np.ndarray, int, int]:
    """Documents that hold each word, all documents with a word, and the number of all their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words + 2, np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            lengths = np.frombuffer(row["lengths"], np.int64)
            total += np.append(np.diff(np.frombuffer(row["starts"], np.int64)), [len(lengths), lengths.sum()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(words + 2), "n": total})

    # one row for each word of the queries
    rows = index.select("lengths", "starts").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(words + 2, np.int64)
    total[rows["place"]] = rows["n"]
    return total[:-2], int(total[-2]), int(total[-1])


class BlockSearch:
    """The documents of one block, with what each word adds to their scores."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, words: int):
        self.ids, lengths, self.starts, self.holders, times = _arrays(row)
        base = 100 - 50 + 50 * lengths * documents // words
        times = times.astype(np.int64)
        self.gains = np.repeat(weights, np.diff(self.starts)) * (
            1_000_000_000 * times // (1000 * times + 20 * base[self.holders]))
        there = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        self.most[there] = np.maximum.reduceat(self.gains, self.starts[there]) if len(there) else 0
        self.pairs = self._pair_bounds(there)

    def postings(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[word], self.starts[word + 1])
        return self.holders[part], self.gains[part]

    def _pair_bounds(self, there: np.ndarray) -> dict[tuple[int, int], int]:
        """The most that two frequent words add to any one document, whether it holds one or both."""
        frequent = np.sort(there[np.argsort(-np.diff(self.starts)[there], kind="stable")[:PAIRED_WORDS]])
        table = np.zeros((len(frequent), len(self.ids)), np.int64)
        for i, word in enumerate(frequent):
            holders, gains = self.postings(word)
            table[i, holders] = gains
        return {(int(frequent[i]), int(frequent[i + 1 + j])): int(bound) for i in range(len(frequent) - 1)
                for j, bound in enumerate((table[i] + table[i + 1:]).max(1))}

    def bounds(self, words: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The words from the one that adds least, and the most that each and those before it add together.

        Each word is paired with that earlier one, not paired yet, that saves most against the
        sum of their own maxima.
        """
        order = sorted((int(w) for w in words if self.most[w]), key=lambda w: (self.most[w], w))
        free, reach, total = set(), [], 0
        for word in order:
            total += int(self.most[word])
            saving, partner = max(((int(self.most[word] + self.most[w]) - self.pairs[min(w, word), max(w, word)], w)
                                   for w in free if (min(w, word), max(w, word)) in self.pairs), default=(0, None))
            if saving:
                total -= saving
                free.remove(partner)
            else:
                free.add(word)
            reach.append(total)
        return order, np.array(reach, np.int64)

    def search(self, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that reach ``least``, which is above 0."""
        order, reach = self.bounds(words)
        waiting = int(np.searchsorted(reach, least))  # these alone stay below the least score
        scores = np.zeros(len(self.ids), np.int64)
        for word in order[waiting:]:
            holders, gains = self.postings(word)
            scores[holders] += gains
        places = np.flatnonzero(scores)
        scores = scores[places]
        for i in range(waiting - 1, -1, -1):
            near = scores + reach[i] >= least
            places, scores = places[near], scores[near]
            holders, gains = self.postings(order[i])
            at = np.minimum(np.searchsorted(holders, places), len(holders) - 1)
            scores += np.where(holders[at] == places, gains[at], 0)
        near = scores >= least
        return places[near], scores[near]


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id") -> DataFrame:
    """``(query_col, rank, doc_id, score)``: the ``size`` documents with the highest scores above 0 for each query.

    Equal scores go by ascending document id.  A null or empty text has no words and matches
    nothing; documents without an id are left out.  Repeated document rows count and rank as
    documents of their own, repeated query rows as one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    queries = queries.select(F.col(query_col).alias("item"), F.col("text")).where(F.col("text").isNotNull()).distinct()
    parts = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    results = []
    for part in range(parts):
        chosen = sorted(map(tuple, queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()), key=str)
        with Workspace(spark, "ranked-search") as work:
            found = _ranked(docs, [text for _, text in chosen], size, work)
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(chosen)], f"query long, item {dict(queries.dtypes)['item']}")
            results.append(materialize(found.join(F.broadcast(names), "query").select(
                F.col("item").alias(query_col), "rank", "doc_id", "score"), spark, "ranked-documents"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _ranked(docs: DataFrame, texts: list[str], size: int, work: Workspace) -> DataFrame:
    """``(query, rank, doc_id, score)`` for the query texts, numbered in order."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [np.array(sorted({vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)}), np.int64) for text in texts]
    index = work.store(index_blocks(docs, vocabulary), "index")
    holders, documents, words = corpus_counts(index, len(vocabulary))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    shared = spark.sparkContext.broadcast((asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            block = BlockSearch(row, weights, documents, words)
            for i, own in enumerate(asked):
                ids, scores = best[i]
                places, more = block.search(own, max(1, int(scores[-1])) if len(scores) == size else 1)
                ids, scores = np.append(ids, block.ids[places]), np.append(scores, more)
                order = np.lexsort((ids, -scores))[:size]
                best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), i), "doc_id": ids, "score": scores})

    found = index.mapInArrow(search, FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= size)
