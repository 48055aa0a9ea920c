"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence first fills whole sequences; what is left of it is a
remainder shorter than a sequence.  Remainders are packed in blocks of documents:

1. List shallow combinations: pairs and triples of lengths in the block that fill a
   sequence exactly.
2. Solve non-negative least squares for how often to use each combination, so that the
   uses match the block's histogram of lengths.
3. Round down and take as many documents as there are.
4. Lay the residual documents end to end, longest first, and cut them where a sequence is
   full.  Only the last sequence of a task can have padding.

Documents stay in the partition that reads them: packing needs no shuffle, and memory is
bounded by the block.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.shingles import text_blocks
from eddy.llm.tokens import WordCachedTokenizer

#: Tokens whose remainders are packed together.
BLOCK_TOKENS = 2_000_000
END_ID = 1

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def exact_combinations(lengths: np.ndarray, window: int, triples_per_length: int = 3) -> np.ndarray:
    """Rows ``(a, b, c)`` with ``a <= b <= c`` and ``a + b + c = window``; ``a`` is 0 in a pair."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    pairs = [(0, a, window - a) for a in lengths if 2 * a <= window and there[window - a]]
    triples = []
    for a in lengths:
        b = lengths[(lengths >= a) & (2 * lengths <= window - a)]
        b = b[there[window - a - b]]
        picked = b[np.unique(np.linspace(0, len(b) - 1, triples_per_length).astype(int))] if len(b) else b
        triples += [(a, x, window - a - x) for x in picked]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def non_negative_least_squares(combos: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Uses ``x >= 0`` of each combination that minimise ``|A x - histogram|``.

    ``A`` counts the lengths of each combination (three entries a column), so a projected
    gradient step with momentum costs a gather and a scatter.
    """
    used = (combos > 0).astype(float)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (used * x[:, None]).ravel(), len(histogram))

    degree = np.bincount(combos.ravel(), used.ravel(), len(histogram))
    step = 1.0 / np.maximum((used * degree[combos]).sum(1), 1.0)  # diagonal bound of the curvature
    x = ahead = np.zeros(len(combos))
    for k in range(steps):
        slope = (used * (lengths_of(ahead) - histogram)[combos]).sum(1)
        new = np.maximum(ahead - step * slope, 0.0)
        ahead = np.maximum(new + k / (k + 3) * (new - x), 0.0)
        x = new
    return x


def plan_block(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Exactly full groups of documents, and the residual documents, longest first."""
    histogram = np.bincount(lengths, minlength=window + 1).astype(float)
    waiting = defaultdict(list)
    for i in np.argsort(-np.arange(len(lengths))):
        waiting[int(lengths[i])].append(int(i))
    groups = []
    combos = exact_combinations(np.flatnonzero(histogram), window)
    if len(combos):
        uses = non_negative_least_squares(combos, histogram)
        for k in np.argsort(-uses, kind="stable"):
            parts = [int(x) for x in combos[k] if x]
            for _ in range(round(uses[k])):
                if any(len(waiting[x]) < parts.count(x) for x in parts):
                    break
                groups.append([waiting[x].pop() for x in parts])
    return groups, [i for x in sorted(waiting, reverse=True) for i in waiting[x]]


class _Sequences:
    """Hands out sequence ids and offsets within one task."""

    def __init__(self, task: int, window: int):
        self.next, self.window, self.rows = task << 40, window, []
        self.open_id, self.filled = -1, 0

    def put(self, doc: tuple, start: int, length: int, sequence: int, offset: int) -> None:
        doc_id, ids = doc
        self.rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset))

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def append(self, doc: tuple, start: int) -> None:
        """Lay a document's tokens from ``start`` behind what is there, cut where full."""
        total = len(doc[1]) // 4
        while start < total:
            if self.open_id < 0 or self.filled == self.window:
                self.open_id, self.filled = self.new(), 0
            length = min(self.window - self.filled, total - start)
            self.put(doc, start, length, self.open_id, self.filled)
            start, self.filled = start + length, self.filled + length

    def batches(self, size: int = 5_000) -> Iterator[pa.RecordBatch]:
        names, kinds = zip(*(c.split() for c in PIECE_SCHEMA.split(", ")), strict=True)
        kinds = [pa.binary() if kind == "binary" else pa.int64() for kind in kinds]
        for i in range(0, len(self.rows), size):
            columns = zip(*self.rows[i:i + size], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)
        self.rows = []


def pack_documents(docs: DataFrame, rank_file: str | None = None, window: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Every document ends with token 1, so a null or empty
    text is one token.  Repeated rows are packed as often as they occur, a null id stays
    null, and other columns are ignored.  ``rank_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachedTokenizer(path)
        out = _Sequences(TaskContext.get().partitionId(), window)
        end = np.array([END_ID], "<u4").tobytes()
        block, tokens = [], 0

        def flush() -> None:
            rest = []
            for doc in block:
                total = len(doc[1]) // 4
                for start in range(0, total - window + 1, window):
                    out.put(doc, start, window, out.new(), 0)
                if total % window:
                    rest.append((doc, total - total % window))
            lengths = np.array([len(doc[1]) // 4 - start for doc, start in rest], np.int64)
            groups, residual = plan_block(lengths, window)
            for group in groups:
                sequence, offset = out.new(), 0
                for i in group:
                    out.put(*rest[i], int(lengths[i]), sequence, offset)
                    offset += int(lengths[i])
            for i in residual:
                out.append(*rest[i])
            block.clear()

        for batch in batches:
            for begin, texts in text_blocks(batch):
                coded = tokenizer.encode([text or "" for text in texts])
                for doc_id, ids in zip(batch.column("doc_id").slice(begin, len(texts)).to_pylist(), coded, strict=True):
                    block.append((doc_id, ids + end))
                    tokens += len(ids) // 4 + 1
                if tokens >= BLOCK_TOKENS:
                    flush()
                    tokens = 0
                    yield from out.batches()
        flush()
        yield from out.batches()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECE_SCHEMA)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
