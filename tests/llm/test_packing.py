"""Packing: ids equal the tokenizer's, every id lies in one piece, sequences are full."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from eddy.llm.packing import exact_combinations, non_negative_least_squares, pack_documents
from eddy.llm.tokens import WordCachedTokenizer

# Texts made up for the test.
ODD = ["a  b", "  lead", " \n x \n", "trail ", "it's  'll don't", "\t tab x", "", " ", "a b c　 d",
       "x \x1c y", "日本 語 12 3.4", "a <|endoftext|> b", "no-space" * 50, "é\n\n\nè , . ;", "x" * 5000]


def ids_of(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_cached_ids_equal_the_tokenizers_ids():
    coder = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), max_words=3)
    texts = ODD + ["The quick brown fox, the lazy dog. " * 3, *ODD]
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == ids_of(texts)


def test_every_id_is_packed_once_and_offsets_have_no_gaps(spark):
    rows = [(i, f"doc {i} says " + "word another " * (i * 7 % 300)) for i in range(400)] + [
        (1000, None), (1001, ""), (None, "no id"), (7, "same id again"), (1002, "long text " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, window=256).collect()
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    expected = defaultdict(list)
    for (doc, _), ids in zip(rows, ids_of([t or "" for _, t in rows]), strict=True):
        expected[doc].append([*ids, 1])
    got = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_tokens"], p["start"])):
        got[p["doc_id"], p["doc_tokens"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert sorted((d is None, d or 0, x) for (d, _), x in got.items()) == sorted(
        (d is None, d or 0, x) for d, many in expected.items() for x in many)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        short += end < 256
    assert short <= 3  # the last sequence of each partition


def test_equal_lengths_still_fill_sequences(spark):
    docs = spark.createDataFrame([(i, "same text " * 60) for i in range(100)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, window=256).collect()
    assert len({p["sequence_id"] for p in pieces}) == -(-sum(p["length"] for p in pieces) // 256)


def test_least_squares_finds_an_exact_cover():
    combos = exact_combinations(np.array([2, 3, 5, 8]), 10)
    assert [0, 2, 8] in combos.tolist() and [2, 3, 5] in combos.tolist()
    histogram = np.zeros(11)
    histogram[[2, 8]] = 40
    uses = non_negative_least_squares(combos, histogram)
    assert round(uses[combos.tolist().index([0, 2, 8])]) == 40


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, length int")).collect() == []
