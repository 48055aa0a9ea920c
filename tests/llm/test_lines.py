"""Repeated-line removal against a plain Python version."""

from collections import Counter, defaultdict

from eddy.llm import lines
from eddy.llm.lines import LineRuns, drop_repeated_lines, line_rows

BLANKS = " \t\n\x0b\f\r"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

LONG, OTHER = "This line is long enough to count", "Élan vital, ÉCRIT en majuscules"
ROWS = [
    (1, f"{LONG}\nonly here, in the first document\nshort"),
    (2, f"\t{LONG.upper()}  \nshort\n{LONG}"),
    (3, f"{LONG}\n\nshort\n{OTHER}"),
    (4, f"{OTHER.lower()}\n{OTHER}"),
    (5, f"{OTHER}\nshort\r\n"),
    (6, None), (7, ""), (8, "\n\n"), (None, LONG),
    (9, "x" * 19 + "\n" + "y" * 20), (10, "x" * 19 + "\n" + "y" * 20), (11, "x" * 19 + "\n" + "y" * 20 + "\n" + "z" * 300_000),
]


def expected(rows, min_docs=3, min_chars=20):
    key = lambda line: line.translate(TO_LOWER).strip(BLANKS)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else ():
            holders[key(line)].add(doc)
    out = Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == doc]
        out[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def result(df):
    return Counter((r["doc_id"], r["text"], r["lines_before"], r["lines_dropped"]) for r in df.collect())


def test_matches_plain_version_for_any_number_of_batches(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    for batches in (1, 6):
        assert result(drop_repeated_lines(docs, batches=batches)) == expected(ROWS)


def test_runs_are_merged_by_default(spark, monkeypatch):
    levels, forget = [], LineRuns.forget

    def watched(runs):
        levels.append([len(level) for level in runs.levels])
        forget(runs)

    monkeypatch.setattr(LineRuns, "forget", watched)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert result(drop_repeated_lines(docs)) == expected(ROWS)
    monkeypatch.setattr(lines, "BATCH_DOCS", 4)
    assert result(drop_repeated_lines(docs)) == expected(ROWS)
    assert levels == [[1, 1], [0, 2]]


def test_repeated_rows_count_once(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (3, "other")]
    assert result(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, _drop int, lines_before int")
    out = drop_repeated_lines(docs)
    assert out.collect() == [] and out.columns == ["doc_id", "text", "lines_before", "lines_dropped"]


def test_runs_are_compacted_and_hold_each_key_once(spark, tmp_path):
    runs = LineRuns(spark, f"file://{tmp_path}", buckets=2)
    for n in range(5):
        rows = [(10 * n + i, f"{LONG}\nthis line is only in batch {n} of them") for i in range(3)]
        runs.add(line_rows(spark.createDataFrame(rows, "doc_id long, text string"), 20))
    assert [len(level) for level in runs.levels] == [1, 1]
    stored = [tuple(r) for run in runs.runs() for r in run.select("key_1", "key_2").collect()]
    assert len(stored) == len(set(stored)) == 6
    assert sorted(r["docs"] for r in runs.totals().collect()) == [3] * 5 + [15]
