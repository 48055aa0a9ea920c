"""Binary token files: the ids of all documents end to end, with compact document boundaries.

Documents are written in ascending order of their ids, one pair of files for each partition:

* ``<name>.ids``: the token ids as little-endian unsigned integers of 16 bits, or 32 if the
  vocabulary is larger;
* ``<name>.index``: where each document begins and which id it has, both as Elias-Fano
  sequences, so any document is found without reading a table of offsets.

A manifest lists the files in order with the number of ids before each.  Tasks write files of
new names, and only files that the manifest lists count, so a task can be repeated anywhere.
The folder may be on any shared storage that pyarrow can write to.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.shingles import text_blocks

END_ID = 1
#: Ids that are read at once.
READ_IDS = 4_000_000


class EliasFano:
    """Non-decreasing numbers from 0 on in about ``2 + log2(largest / count)`` bits each.

    The low bits of each number are stored as they are.  The high bits are counted in unary:
    number ``i`` sets bit ``(number >> low_bits) + i``.  The places of every 256th set bit lead
    to any number with a short scan.
    """

    STEP = 256
    HEADER = "<QQQQ"

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.places = count, low_bits, low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        largest = int(values[-1]) if count else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros((largest >> low_bits) + count + 1, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"),
                   ones[::cls.STEP].astype("<u4"))

    def select(self, begin: int, end: int) -> np.ndarray:
        """The numbers from place ``begin`` up to ``end``."""
        if begin >= end:
            return np.zeros(0, np.int64)
        first, beyond = begin // self.STEP, -(-end // self.STEP)
        start = int(self.places[first]) // 8
        stop = int(self.places[beyond]) // 8 + 1 if beyond < len(self.places) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + 8 * start
        ones = ones[ones >= self.places[first]][begin - first * self.STEP:end - first * self.STEP]
        high = ones - np.arange(begin, end)
        bits = np.unpackbits(self.low[begin * self.low_bits // 8:-(-end * self.low_bits // 8)], bitorder="little")
        bits = bits[begin * self.low_bits % 8:][:(end - begin) * self.low_bits].reshape(end - begin, self.low_bits)
        return high << self.low_bits | bits @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return b"".join((struct.pack(self.HEADER, self.count, self.low_bits, len(self.low), len(self.high)),
                         self.low.tobytes(), self.high.tobytes(), self.places.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes, start: int = 0) -> tuple[EliasFano, int]:
        """The sequence that begins at ``start``, and where it ends."""
        count, low_bits, low, high = struct.unpack_from(cls.HEADER, data, start)
        at = start + struct.calcsize(cls.HEADER)
        places = -(-count // cls.STEP)
        return cls(count, low_bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low),
                   np.frombuffer(data, "<u4", places, at + low + high)), at + low + high + 4 * places


class SpacedTokenizer:
    """Ids of whole texts by a vocabulary that drops white space, with repeated words cached.

    Such a tokenizer codes what stands between white space on its own, so each word has the
    same ids everywhere.  A full cache is emptied, which bounds memory and changes no id.
    Plain words are merged by tiktoken, which is faster, from the same vocabulary: the mark of a
    word's end becomes a character of its own.  All other words go to the tokenizer itself.
    """

    #: White space for Python's ``split`` but not for the tokenizer.
    ODD = re.compile("[\x1c-\x1f]")
    #: The parts of a word in ASCII that the tokenizer merges apart.
    PARTS = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")
    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    SUFFIX, END = "</w>", "\0"

    def __init__(self, path: str, max_words: int = 400_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the work
        self.coder = Tokenizer.from_file(path)
        self.kind = "<u2" if self.coder.get_vocab_size() <= 1 << 16 else "<u4"
        self.max_words, self.cache = max_words, {}
        byte_of = {char: byte for byte, char in byte_characters().items()}
        ranks = {}
        for token, number in self.coder.get_vocab(with_added_tokens=False).items():
            text = token.removesuffix(self.SUFFIX)
            ranks[bytes(map(byte_of.__getitem__, text)) + self.END.encode() * (text != token)] = number
        self.merger = Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[number for token, number in ranks.items() if token[1:].endswith(b"\0")]] = True

    def _plain(self, word: str) -> list[str]:
        """The parts of a word whose rules are simple, and nothing for any other word."""
        if word.isascii():
            return [] if "'" in word or "<|" in word or self.END in word else self.PARTS.findall(word.lower())
        letters = word.rstrip(self.MARKS)
        lower = letters.lower()
        if not lower.isalpha() or "\u03a3" in letters or not is_normalized("NFC", letters):
            return []
        return [lower, word[len(letters):]] if len(letters) < len(word) else [lower]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the cache."""
        parts = [self._plain(word) for word in words]
        plain = [word for word, own in zip(words, parts, strict=True) if own]
        others = [word for word, own in zip(words, parts, strict=True) if not own]
        if plain:
            ids = np.array(self.merger.encode_ordinary(self.END.join(chain(*parts, [""]))), self.kind)
            last = np.cumsum([len(own) for own in parts if own]) - 1
            cuts = (np.flatnonzero(self.ends[ids])[last] + 1) * ids.itemsize
            data = ids.tobytes()
            self.cache.update((word, data[a:b]) for word, a, b in zip(plain, [0, *cuts.tolist()], cuts.tolist()))
        if others:
            coded = self.coder.encode_batch(others, add_special_tokens=False)
            self.cache.update((word, np.array(x.ids, self.kind).tobytes()) for word, x in zip(others, coded, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [re.split("[ \t-\r]+", text) if self.ODD.search(text) else text.split() for text in texts]
        if len(self.cache) > self.max_words:
            self.cache.clear()
        self._learn(list(set(chain.from_iterable(words)).difference(self.cache)))
        return [b"".join(map(self.cache.__getitem__, own)) for own in words]


def byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte.

    Visible Latin-1 characters stand for themselves; the other bytes follow in order from
    character 256 on.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


MANIFEST = "number long, name string, width long, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents to ``folder`` in ascending order of ``id_col``; return the manifest.

    A null or empty text is the end id alone.  Repeated rows are written as often as they
    occur, rows without an id come first, an empty table gives an empty manifest, and other
    columns are ignored.  There is one pair of files for each shuffle partition.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names; every executor must have it.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        files, root = FileSystem.from_uri(folder)
        tokenizer, out = SpacedTokenizer(path), None
        width = np.dtype(tokenizer.kind).itemsize
        end, lengths, ids, nameless = np.array([END_ID], tokenizer.kind).tobytes(), [], [], 0
        for batch in batches:
            if batch.num_rows and out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}.ids")
            column = batch.column("doc_id")
            nameless += column.null_count
            ids.append(column.drop_null().to_numpy())
            for _, texts in text_blocks(batch):
                coded = tokenizer.encode([text or "" for text in texts])
                lengths.append(np.array([len(x) for x in coded], np.int64) // width + 1)
                out.write(end.join((*coded, b"")))
        if out is None:
            return
        out.close()
        starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        ids = np.concatenate(ids)
        least = int(ids[0]) if len(ids) else 0
        with files.open_output_stream(f"{root}/{name}.index") as index:
            index.write(struct.pack("<qQ", least, nameless) + EliasFano.encode(starts).to_bytes() + EliasFano.encode(ids - least).to_bytes())
        yield pa.RecordBatch.from_pydict({"number": [number], "name": [name], "width": [width],
                                          "documents": [len(starts) - 1], "tokens": [int(starts[-1])]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST)
    # one row for each pair of files
    found = sorted(written.collect())
    before = [0, *accumulate(r["tokens"] for r in found)]
    manifest = spark.createDataFrame([(i, before[i], *r[1:]) for i, r in enumerate(found)],
                                     "number long, start long, name string, width long, documents long, tokens long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, read from the files that the manifest lists.

    ``start`` is the number of ids of all documents before it, and ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{root}/{row['name']}.index") as index:
                data = index.read()
            least, nameless = struct.unpack_from("<qQ", data)
            starts, at = EliasFano.from_bytes(data, 16)
            names, _ = EliasFano.from_bytes(data, at)
            width, begin, count = row["width"], 0, row["documents"]
            step = max(1, READ_IDS * count // max(row["tokens"], 1))
            with files.open_input_file(f"{root}/{row['name']}.ids") as ids:
                while begin < count:
                    end = min(begin + step, count)
                    bounds = starts.select(begin, end + 1)
                    raw = ids.read_at(int(bounds[-1] - bounds[0]) * width, int(bounds[0]) * width)
                    wide = np.frombuffer(raw, f"<u{width}").astype("<u4")
                    cuts = bounds - bounds[0]
                    known = names.select(max(begin - nameless, 0), max(end - nameless, 0)) + least
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([None] * (end - begin - len(known)) + known.tolist(), pa.int64()),
                        "start": bounds[:-1] + row["start"],
                        "ids": pa.array([wide[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})
                    begin = end

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionById(max(manifest.count(), 1), F.col("number").cast("int")).mapInArrow(read, "doc_id long, start long, ids binary")


def document_digests(documents: DataFrame) -> DataFrame:
    """The number of ids and their CRC-32 in place of the ids."""
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
