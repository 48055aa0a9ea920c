"""Text jobs over the ``articles`` pages and the ``documents`` corpus of a base folder."""

from __future__ import annotations

from eddy.operators import ngrams as ng
from eddy.sources.tables import read_table


def articles(spark, base_dir):
    return read_table(spark, base_dir, "articles", columns=["page_id", "html"])


def page_text(spark, base_dir):
    return ng.page_text(articles(spark, base_dir))


def normalize_text(spark, base_dir):
    return ng.normalize_text(page_text(spark, base_dir))


def tokenize(spark, base_dir):
    return ng.tokenize_text(normalize_text(spark, base_dir))


def page_tokens(spark, base_dir):
    return ng.page_tokens(articles(spark, base_dir))


def ngram_counts(spark, base_dir):
    return ng.count_ngrams(ng.page_ngrams(articles(spark, base_dir)))


def top_ngrams(spark, base_dir):
    return ng.rank_top(ng.count_ngrams(ng.page_ngrams(articles(spark, base_dir))))


def top_ngrams_per_page(spark, base_dir):
    return ng.top_ngrams_per_document(ng.page_ngrams(articles(spark, base_dir), id_col="page_id"))


def token_positions(spark, base_dir):
    return ng.token_positions(page_tokens(spark, base_dir))


def top_ngrams_documents(spark, base_dir):
    docs = read_table(spark, base_dir, "documents", columns=["text"])
    return ng.rank_top(ng.count_ngrams(ng.document_ngrams(docs)))
