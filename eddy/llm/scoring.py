"""Score documents with the byte model and with smoothed word frequencies.

The vocabulary grows with the corpus and is never broadcast.  Documents are read in blocks;
each block sends every different word once to be counted, and gets the count back.  So what is shuffled are the different words of each block, not all tokens.

The byte model's contexts are handled in the same way: a block sends each of its different
grams once, with its count, and gets the gram's log probability back.  Grams meet those of
the same subtree, so neither the driver nor a worker ever holds the whole context tree.

Words and grams are dealt over parts, and those that a block has in a part travel as one
compressed row.  A row for each of them would take several times the disk of the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm import byte_model
from eddy.llm.shingles import mix, text_blocks
from eddy.session import materialize

#: Different words after which a block ends.
BLOCK_WORDS = 400_000
#: Bytes of text after which a block ends.
BLOCK_BYTES = 32_000_000
#: Parts over which words, and subtrees of grams, are dealt.
PARTS = 1024

ROW_SCHEMA = ("block long, doc_id long, held_out boolean, text binary, "
              "part long, words binary, grams binary, times binary")
RESULT_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                 "base_score double, score double")


class Numbering(dict):
    """Numbers new keys in order of appearance."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class GramCounts:
    """Different grams, sorted, and their total times.

    What is added waits until it outgrows what was found, so each gram is sorted a few times only.
    """

    def __init__(self) -> None:
        self.found, self.waiting, self.size = (np.zeros(0, np.uint64), np.zeros(0)), [], 0

    def add(self, grams: np.ndarray, times: np.ndarray) -> None:
        self.waiting.append((grams, times))
        self.size += len(grams)
        if self.size > len(self.found[0]):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        grams, times = (np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True))
        found, place = np.unique(grams, return_inverse=True)
        self.found, self.waiting, self.size = (found, np.bincount(place, times, len(found))), [], 0
        return self.found


def zipped(data: bytes) -> bytes:
    """Compressed bytes, after their full length."""
    return len(data).to_bytes(8, "big") + pa.compress(data, "zstd", asbytes=True)


def unzipped(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "big"), "zstd", asbytes=True)


def zip_numbers(x: np.ndarray) -> bytes:
    """Compress numbers with all their first bytes together, then all their second ones, and so on."""
    return zipped(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes())


def unzip_numbers(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(unzipped(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def zip_grams(grams: np.ndarray) -> bytes:
    """Compress sorted grams by the steps between them."""
    return zip_numbers(np.diff(grams, prepend=np.uint64(0)))


def unzip_grams(data: bytes) -> np.ndarray:
    return np.cumsum(unzip_numbers(data, np.uint64), dtype=np.uint64)


def dealt(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part and the places of its members, in order."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=False)


def numbered(docs: DataFrame, depth: int) -> DataFrame:
    """A row for each document, and for the words and the grams that each block has in a part."""
    types = {"block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "text": pa.binary(),
             "part": pa.int64(), "words": pa.binary(), "grams": pa.binary(), "times": pa.binary()}

    def rows(block: int, size: int, **columns) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(size, block))
        return pa.RecordBatch.from_arrays([columns[name] if name in columns else pa.nulls(size, kind)
                                           for name, kind in types.items()], list(types))

    def sent(block: int, kind: str, found: list[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(found), 128):
            part, data, times = zip(*found[i:i + 128], strict=True)
            yield rows(block, len(part), part=pa.array(part, pa.int64()), times=pa.array(times, pa.binary()), **{kind: pa.array(data, pa.binary())})

    def vocabulary(block: int, words: Numbering, times: np.ndarray, grams: GramCounts) -> Iterator[pa.RecordBatch]:
        known = list(words)
        order = pc.sort_indices(pa.array(known, pa.large_binary())).to_numpy()  # neighbours compress well
        known, times = [known[i] for i in order], times[order]
        parts = np.fromiter(map(zlib.crc32, known), np.int64, len(known)) % PARTS
        yield from sent(block, "words", [(part, zipped(b" ".join([known[i] for i in own])), zip_numbers(times[own])) for part, own in dealt(parts)])
        codes, times = grams.total()
        parts = (mix(codes >> np.uint64(8 * (depth + 1 - byte_model.TOP))) % np.uint64(PARTS)).astype(np.int64)
        yield from sent(block, "grams", [(part, zip_grams(codes[own]), zip_numbers(times[own].astype(np.int64))) for part, own in dealt(parts)])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        words, times, grams, size = Numbering(), np.zeros(0, np.int64), GramCounts(), 0
        for batch in batches:
            for begin, texts in text_blocks(batch):
                held_out = batch.column("held_out").slice(begin, len(texts))
                texts = [(text or "").encode("utf-8", "replace") for text in texts]
                found = [np.fromiter(map(words.__getitem__, text.lower().split()), np.int32) for text in texts]
                codes, starts = byte_model.text_grams(texts, depth)
                apart = np.repeat(held_out.to_numpy(zero_copy_only=False), np.diff(np.append(starts, len(codes))))
                only_scored = np.unique(codes[apart])
                grams.add(*np.unique(codes[~apart], return_counts=True))
                grams.add(only_scored, np.zeros(len(only_scored)))
                size += len(codes)
                learned = [x for x, apart in zip(found, held_out.to_pylist(), strict=True) if not apart]
                new = np.bincount(np.concatenate([np.zeros(0, np.int32), *learned]), minlength=len(words))
                new[:len(times)] += times
                times = new
                yield rows(block, len(texts), doc_id=batch.column("doc_id").slice(begin, len(texts)),
                           held_out=held_out, text=pa.array(map(zipped, texts), pa.binary()))
                if len(words) >= BLOCK_WORDS or size >= BLOCK_BYTES:
                    yield from vocabulary(block, words, times, grams)
                    block += 1
                    words, times, grams, size = Numbering(), np.zeros(0, np.int64), GramCounts(), 0
        yield from vocabulary(block, words, times, grams)

    return docs.mapInArrow(number, ROW_SCHEMA)


def word_counts(words: DataFrame) -> DataFrame:
    """``words(block, part, words, times)`` with the ``counts`` of the words in all blocks.

    One row of each part also has the part's ``tokens`` and its different words, ``kinds``.
    """
    def count(rows: pa.Table) -> pa.Table:
        number = Numbering()
        places = [np.fromiter(map(number.__getitem__, unzipped(x.as_py()).split(b" ")), np.int64) for x in rows.column("words")]
        times = [unzip_numbers(x.as_py(), np.int64) for x in rows.column("times")]
        total = np.zeros(len(number), np.int64)
        for place, n in zip(places, times, strict=True):
            total[place] += n  # a block has each word once
        others = [0] * (len(rows) - 1)
        return pa.table({"block": rows.column("block"), "words": rows.column("words"),
                         "counts": pa.array([zip_numbers(total[place]) for place in places], pa.binary()),
                         "tokens": pa.array([int(total.sum()), *others]), "kinds": pa.array([int((total > 0).sum()), *others])})

    return words.groupBy("part").applyInArrow(count, "block long, words binary, counts binary, tokens long, kinds long")


def gram_scores(grams: DataFrame, depth: int) -> DataFrame:
    """``(block, grams, logs)`` for ``grams(block, part, grams, times)``: log10 probabilities by the byte model."""
    spark = grams.sparkSession

    def counted(rows: pa.Table) -> tuple[np.ndarray, list[byte_model.Level]]:
        counts = GramCounts()
        for codes, times in zip(rows.column("grams"), rows.column("times"), strict=True):
            counts.add(unzip_grams(codes.as_py()), unzip_numbers(times.as_py(), np.int64))
        codes, times = counts.total()
        return codes, byte_model.raised(byte_model.leaves(codes[times > 0], times[times > 0]), depth - byte_model.TOP)

    def top(rows: pa.Table) -> pa.Table:
        x = counted(rows)[1][0]
        return pa.table({"code": x.codes.view(np.int64), "zeros": x.zeros, "ones": x.ones, "own": x.own, "whole": x.whole})

    # at most 2^24 rows reach the driver
    found = grams.groupBy("part").applyInArrow(top, "code long, zeros double, ones double, own double, whole double").toPandas().sort_values("code")
    lowest = byte_model.Level(found["code"].to_numpy(np.int64).view(np.uint64), *(found[c].to_numpy(float) for c in ("zeros", "ones", "own", "whole")))
    levels = byte_model.raised(lowest, byte_model.TOP)
    byte_model.predict(levels, None, last=False)
    shared = spark.sparkContext.broadcast(levels)

    def answer(rows: pa.Table) -> pa.Table:
        codes, (_, *deeper) = counted(rows)
        byte_model.predict(deeper, shared.value[-1], last=True)
        logs = byte_model.gram_logs(codes, [*shared.value, *deeper], depth).astype(np.float32)
        own = [zip_numbers(logs[np.searchsorted(codes, unzip_grams(x.as_py()))]) for x in rows.column("grams")]
        return pa.table({"block": rows.column("block"), "grams": rows.column("grams"), "logs": pa.array(own, pa.binary())})

    return grams.groupBy("part").applyInArrow(answer, "block long, grams binary, logs binary")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; a tenth of the documents, by CRC-32 of the id, is not learned from.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one end a
    document.  ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens;
    ``score`` is the byte model's log10 probability of the text.  A null text counts as an
    empty one, and a row without an id is scored but not learned from.  Repeated rows give
    repeated results; an empty table gives an empty one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    depth = byte_model.depth_for(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    rows = materialize(numbered(docs, depth), spark, "numbered-documents")
    texts = rows.where(F.col("text").isNotNull()).select("block", "doc_id", "held_out", "text")
    words = rows.where(F.col("words").isNotNull()).select("block", "part", "words", "times")
    counts = materialize(word_counts(words), spark, "word-counts")
    ends = texts.where(~F.col("held_out")).count()
    tokens, kinds = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    total, distinct = tokens + ends, kinds + (ends > 0)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        seen, codes, logs = {}, [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
        for row in known.select(["words", "counts", "grams", "logs"]).to_pylist():
            if row["words"] is not None:
                seen.update(zip(unzipped(row["words"]).split(b" "), unzip_numbers(row["counts"], np.int64).tolist(), strict=True))
            else:
                codes.append(unzip_grams(row["grams"]))
                logs.append(unzip_numbers(row["logs"], np.float32))
        codes, logs = np.concatenate(codes), np.concatenate(logs)
        order = np.argsort(codes)
        codes, logs = codes[order], logs[order]
        out = []
        log = lambda c: np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
        for text in block.column("text"):
            text = unzipped(text.as_py())
            own = np.fromiter(map(seen.__getitem__, text.lower().split()), np.int64)
            own_grams = np.sort(byte_model.text_grams([text], depth)[0])  # found faster in order
            own_score = float(logs[np.searchsorted(codes, own_grams)].sum(dtype=float))
            out.append((len(own) + 1, int((own > 0).sum()) + (ends > 0), total, float(log(own).sum() + log(ends)), own_score))
        tokens, known_tokens, all_tokens, base, scores = (pa.array(x) for x in zip(*out, strict=True))
        return pa.table({"doc_id": block.column("doc_id"), "held_out": block.column("held_out"), "n_tokens": tokens,
                         "n_known": known_tokens, "train_tokens": all_tokens, "base_score": base, "score": scores})

    logs = gram_scores(rows.where(F.col("grams").isNotNull()).select("block", "part", "grams", "times"), depth)
    answers = counts.select("block", "words", "counts").unionByName(logs, allowMissingColumns=True)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, RESULT_SCHEMA)
