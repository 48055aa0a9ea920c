"""Token files: ids equal the tokenizer's, files read back exactly, boundaries take little space."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eddy.llm import token_files as tf
from tests.support import data_dir

# Texts made up for the test.
ODD = ["a  b", " Lead", "x \x1c y", "tab\tnew\nline\r\n", "", " ", "a b c　d\x85e", "日本 語 12 3.4", "It's 'LL don't",
       "a<|endoftext|>b <|startoftext|>", "é ́e", "ΟΔΟΣ ΟΔΟΣ. İI", "word " * 3000, "x" * 5000, " p q​z", "no-space" * 50]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(texts):
    coded = Tokenizer.from_file(vocabulary()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*x.ids, 1] for x in coded]


def test_cached_ids_equal_the_tokenizers_ids():
    coder = tf.SpacedTokenizer(vocabulary(), max_words=3)
    assert [np.frombuffer(x, coder.kind).tolist() + [1] for x in coder.encode(ODD * 2)] == ids_of(ODD * 2)


def test_all_stored_words_and_tokens_have_the_tokenizers_ids():
    import pyarrow.parquet as pq
    texts = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet", columns=["text"]).column(0).to_pylist()
    coder = tf.SpacedTokenizer(vocabulary())
    tokens = [t.removesuffix("</w>") for t in coder.coder.get_vocab() if t.isascii()]
    words = sorted({w for t in texts for w in (t or "").split()} | set(tokens) | {t + "." for t in tokens[::7]} | {a + b for a, b in zip(tokens, tokens[5:])})
    coded = coder.coder.encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(x, coder.kind).tolist() for x in coder.encode(words)] == [x.ids for x in coded]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], list(range(0, 40_000, 3)), [0] * 700 + [10 ** 12], [7] * 600])
def test_boundaries_are_found_anywhere(values):
    values = np.array(values, np.int64)
    coded, end = tf.EliasFano.from_bytes(b"xx" + tf.EliasFano.encode(values).to_bytes(), 2)
    assert end == 2 + len(coded.to_bytes())
    assert coded.select(0, len(values)).tolist() == values.tolist()
    for begin in range(0, len(values), 97):
        for stop in (begin, begin + 1, min(begin + 300, len(values))):
            assert coded.select(begin, stop).tolist() == values[begin:stop].tolist()


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert 8 * len(tf.EliasFano.encode(ends).to_bytes()) < 100_000 * (2.3 + np.log2(1000))


def test_documents_are_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "READ_IDS", 50)
    rows = [(i * 7 % 101 - 50, text, "x") for i, text in enumerate([*ODD, None, *ODD])] + [(None, "no id", "x"), (3, "twice", "x"), (3, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    manifest = tf.write_token_files(docs, str(tmp_path / "files"))
    got = sorted(tf.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    coded = dict(zip([(i, t) for i, t, _ in rows], ids_of([t for _, t, _ in rows]), strict=True))
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids in [x for (i, _), x in coded.items() if i == r.doc_id]
        start += len(ids)
    assert start == sum(r["tokens"] for r in manifest.collect())


def test_stored_documents(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    tf.write_token_files(docs, f"file://{tmp_path}/files")
    got = {tuple(r) for r in tf.document_digests(tf.read_token_files(spark, f"file://{tmp_path}/files")).collect()}
    rows, start, want = sorted(docs.select("doc_id", "text").collect()), 0, set()
    for row, ids in zip(rows, ids_of([r.text for r in rows]), strict=True):
        want.add((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.write_token_files(docs, str(tmp_path / "files")).collect() == []
    assert tf.read_token_files(spark, str(tmp_path / "files")).collect() == []
