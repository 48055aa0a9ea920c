"""Paragraph extraction, normalisation, tokens and n-gram ranking."""

import re
from collections import Counter

from eddy.functions.html import paragraph_text
from eddy.functions.text import DEFAULT_STOP_WORDS
from eddy.operators import ngrams as ng
from eddy.plans import sketches, text
from tests.support import data_dir


def test_paragraphs_html5_rules():
    html = ("<html><head><style>p{}/* </p> */</style><script>var s='<p>no</p>';</script></head>"
            "<body><div>nav</div><p class=a>one &amp; <b>two</b></p><p>three\nfour<p>five"
            "<div>six</div><!-- <p>seven</p> --><ul><li><p>eight</li></ul>nine</p><footer>ten</footer>"
            "</body></html>")
    assert paragraph_text(html) == "one & two three four five eight "
    assert paragraph_text("<p>one.</p><p>two</p>") == "one. two"
    assert paragraph_text("<div>x</div>") == ""
    assert paragraph_text("<p>a\tb\rc&#39;d") == "a b cd".replace("cd", "c'd")
    assert paragraph_text(None) is None


def test_normalize_tokenize_ngrams(spark):
    pages = spark.createDataFrame(
        [(1, "<p>Don't co-op 42. Zürich</p><p>the cat sat. on the mat</p>"), (2, "<p>a</p>"), (3, None)],
        "page_id bigint, html string")
    norm = {r.page_id: r.normalized for r in ng.normalize_text(ng.page_text(pages)).collect()}
    assert norm[1] == "dont coop . zrich the cat sat. on the mat"
    toks = {r.page_id: r.tokens for r in ng.page_tokens(pages).collect()}
    assert toks == {1: ["dont", "coop", "zrich", "cat", "sat", "mat"], 2: []}
    counts = {r.ngram: r["count"] for r in ng.count_ngrams(ng.page_ngrams(pages)).collect()}
    assert counts == {"dont coop zrich": 1, "coop zrich cat": 1, "zrich cat sat": 1, "cat sat mat": 1}
    pos = [tuple(r) for r in ng.token_positions(ng.page_tokens(pages)).orderBy("pos").collect()]
    assert pos[0] == (1, 0, "dont") and pos[-1] == (1, 5, "mat")


def _trigrams(text):
    """Plain Python version of normalising, dropping stop words and joining three words."""
    words = re.sub("[^a-z ]", "", re.sub(r"[\t\n\r\f]", " ", text).lower()).split()
    words = [w for w in words if w not in DEFAULT_STOP_WORDS]
    return [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]


def _ranked(counts, k):
    return [(i + 1, g, n) for i, (g, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k])]


def test_top_ngrams_against_brute_force(spark):
    docs = [(i, " ".join("w" + "abcdefg"[(i * j) % 7] for j in range(40)) + " the wb wc") for i in range(30)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = [tuple(r) for r in ng.rank_top(ng.count_ngrams(ng.document_ngrams(df))).collect()]
    assert got == _ranked(Counter(g for _, text in docs for g in _trigrams(text)), 10)
    per = ng.top_ngrams_per_document(ng.document_ngrams(df, id_col="doc_id"), id_col="doc_id").collect()
    for i, text in docs:
        assert sorted((r.rank, r.ngram, r["count"]) for r in per if r.doc_id == i) == _ranked(Counter(_trigrams(text)), 3)


def test_page_trigram_jobs_against_brute_force(spark):
    base = data_dir("sf0.001")
    pages = {r.page_id: Counter(_trigrams(paragraph_text(r.html)))
             for r in spark.read.parquet(f"{base}/articles.parquet").where("html IS NOT NULL").collect()}
    total = sum(pages.values(), Counter())
    assert {r.ngram: r["count"] for r in text.ngram_counts(spark, base).collect()} == total
    assert [tuple(r) for r in text.top_ngrams(spark, base).collect()] == _ranked(total, 10)
    want = sorted((page, *row) for page, counts in pages.items() for row in _ranked(counts, 3))
    assert sorted(map(tuple, text.top_ngrams_per_page(spark, base).collect())) == want


def test_frequent_ngrams_sketch_keeps_all_frequent_ones(spark):
    base = data_dir("sf0.001")
    exact = {r.ngram: r["count"] for r in text.ngram_counts(spark, base).collect()}
    rows = [tuple(r)[:2] for r in sketches.frequent_ngrams_sketch(spark, base).collect()]
    found = dict(rows)
    assert found and all(found[g] >= exact[g] for g in found)
    least = min(found.values())
    assert {g for g, n in exact.items() if n > least} <= set(found)


def test_paragraphs_match_simple_extractor_on_pages():
    # The stored test pages only use p, div, ul/li, h1 and footer blocks: for them a
    # regular-expression extractor gives the same text and serves as a cross-check.
    import html as htmllib
    import os

    import pyarrow.parquet as pq
    pages = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "articles.parquet"),
                          columns=["html"]).column(0).to_pylist()

    def simple(h):
        h = re.sub(r"(?is)<(script|style)\b.*?</\1\s*>", "", h)
        h = re.sub(r"(?s)<!--.*?-->", "", h)
        parts = re.split(r"(?i)<p\b[^>]*>", h)[1:]
        out = []
        for part in parts:
            part = re.split(r"(?i)</?(?:p|div|ul|ol|li|h[1-6]|footer|body|html)\b", part)[0]
            out.append(htmllib.unescape(re.sub(r"<[^>]*>", "", part)))
        return re.sub(r"[\t\n\r\f]", " ", " ".join(out))

    checked = 0
    for h in pages:
        if h is None:
            continue
        assert paragraph_text(h) == simple(h)
        checked += 1
    assert checked > 0


def test_read_page_files(spark, tmp_path):
    (tmp_path / "a.html").write_text("<p>one\ntwo</p>")
    (tmp_path / "b.html").write_text("<div>x</div><p>three</p>")
    from eddy.sources.pages import read_page_files
    pages = read_page_files(spark, str(tmp_path))
    texts = sorted(r.text for r in ng.page_text(pages).collect())
    assert texts == ["one two", "three"]


def test_badly_nested_paragraphs_keep_their_text():
    assert paragraph_text("<b><p>x</b>y</p>") == paragraph_text("<span><p>x</span>y</p>") == "xy"
    assert paragraph_text("<p>a<textarea>t</textarea><noscript>n</noscript></p>") == "atn"
    assert paragraph_text("<p>a<button><p>b</p></button>c</p>") == "abc b"


def test_elements_that_hold_only_text():
    for tag in ("textarea", "title", "iframe", "noframes"):
        assert paragraph_text(f"<{tag}><p>x</p></{tag}>") == ""
        assert paragraph_text(f"<p>a<{tag}><b>x</{tag}>c</p>") == "a<b>xc"
    assert paragraph_text("<p><textarea>a &amp; b</textarea></p>") == "a & b"
    assert paragraph_text("<p>a<textarea>b") == "ab"
    assert paragraph_text("<template><p>x</p></p></template><p>y</p>") == "y"
