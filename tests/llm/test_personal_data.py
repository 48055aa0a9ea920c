"""Personal data against Python's regular expressions, and the classifier's judgement.

All addresses and numbers are made up for the test.
"""

import hashlib
import re

from eddy.llm.personal_data import estimate_labels, find_personal_data, personal_data_digests
from tests.support import data_dir


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
]


def expected(text):
    spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if keep(m[0])]
             for kind, pattern, keep in RULES]
    return *map(len, spans), hashlib.sha256(",".join(x for s in spans for x in s).encode()).hexdigest()


TEXTS = [
    "é😀 mail a.b%c+d@x-1.example.co.uk, x@y, @a.b, a@b.c@d.e_f@g.h. end",
    "a@b.c_x@d.e and a@b.c.x@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.0255 1.2.3", "1.2.3.4 5.6.7.8",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111", "41111111111111110000000000",
    "+1 (555) 010-0199, +12, +123456 78., +1 234 567 890 123 456 7, ++4912345678", None, "", "\n",
    "1 " * 30_000, "7" * 50_000, "a" * 100_000 + "@b.c", "1.1.1.1 " * 500,
]


def test_sure_spans_match_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r[0]: tuple(r[1:6]) for r in personal_data_digests(find_personal_data(docs)).collect()}
    assert rows == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_sure_spans_on_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = {r[0]: tuple(r[1:6]) for r in personal_data_digests(find_personal_data(docs)).collect()}
    assert rows == {r["doc_id"]: expected(r["text"]) for r in docs.select("doc_id", "text").collect()}


def test_classifier_keeps_contacts_and_leaves_other_numbers(spark):
    texts = [f"please call {200 + i} 555 {1000 + i} today" for i in range(100)]
    texts += [f"see order 11 22 {100 + i} 44 for parts" for i in range(100)]
    texts += [f"write to user{i} (at) mail (dot) com" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [r["spans"] for r in personal_data_digests(find_personal_data(docs)).orderBy("doc_id").collect()]
    assert all(s == "number:12:24" for s in spans[:100])
    assert not any(spans[100:200])
    assert all(s.startswith("written:9:") for s in spans[200:])


def test_reliable_labelers_outvote_a_random_one():
    def row(kind, *vote):
        return (f"kind={kind}", *(f"{n}={v}" for n, v in zip(("format", "gazetteer", "context", "neighbours"), vote, strict=True)))

    patterns = [(row("a", 1, 1, 1, x), 100) for x in (1, -1)] + [(row("a", -1, -1, -1, x), 100) for x in (1, -1)]
    belief = estimate_labels(patterns)
    assert min(belief[:2]) > 0.9 and max(belief[2:]) < 0.1


def test_empty_table(spark):
    assert personal_data_digests(find_personal_data(spark.createDataFrame([], "doc_id long, text string, ip int"))).collect() == []
