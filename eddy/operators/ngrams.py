"""N-gram ranking over pages or plain-text documents.

Text flows through column expressions: paragraph text (pages only), lower-casing
and character filtering, tokens without stop words, then n-grams that never cross
a document.  Counting explodes the n-grams and groups by their text, which
combines map-side, so the frequent boilerplate n-grams shared by every page are
reduced per partition before the shuffle.  Top-k uses Spark's bounded
``TakeOrderedAndProject``; no global sort of all n-grams happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions import text as tx


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)``: paragraph text of every page with HTML."""
    return (pages.where(F.col(html_col).isNotNull())
            .select(id_col, tx.page_text(F.col(html_col)).alias("text")))


def normalize_text(texts: DataFrame, id_col: str = "page_id") -> DataFrame:
    return texts.select(id_col, tx.normalize(F.col("text")).alias("normalized"))


def tokenize_text(normalized: DataFrame, id_col: str = "page_id",
                  stop_words=tx.DEFAULT_STOP_WORDS) -> DataFrame:
    return normalized.select(id_col, tx.tokenize(F.col("normalized"), stop_words).alias("tokens"))


def page_tokens(pages: DataFrame, id_col: str = "page_id",
                stop_words=tx.DEFAULT_STOP_WORDS) -> DataFrame:
    """Tokens of every page with HTML (paragraph text, then ``functions.text.words``)."""
    return (page_text(pages, id_col)
            .select(id_col, tx.words(F.col("text"), stop_words).alias("tokens")))


def document_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    stop_words=tx.DEFAULT_STOP_WORDS) -> DataFrame:
    """Tokens of plain-text documents (white space to spaces, then as for pages)."""
    return (docs.where(F.col(text_col).isNotNull())
            .select(id_col, tx.words(F.col(text_col), stop_words).alias("tokens")))


def token_positions(tokens: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per token with its 0-based position in its document."""
    return tokens.select(id_col, F.posexplode("tokens").alias("pos", "token"))


def page_ngrams(pages: DataFrame, n: int = 3, id_col: str | None = None,
                stop_words=tx.DEFAULT_STOP_WORDS) -> DataFrame:
    """One row per n-gram occurrence of every page, straight from the HTML.

    String functions do all the work (see ``functions.text.word_string``).
    """
    cols = [id_col] if id_col else []
    words = tx.word_string(tx.page_text(F.col("html")), stop_words)
    return (pages.where(F.col("html").isNotNull())
            .select(*cols, F.explode(tx.ngram_texts(words, n)).alias("ngram")))


def document_ngrams(docs: DataFrame, n: int = 3, text_col: str = "text",
                    stop_words=tx.DEFAULT_STOP_WORDS, id_col: str | None = None) -> DataFrame:
    """One row per n-gram occurrence of every plain-text document (optionally with its id)."""
    cols = [id_col] if id_col else []
    words = tx.word_string(F.col(text_col), stop_words)
    return (docs.where(F.col(text_col).isNotNull())
            .select(*cols, F.explode(tx.ngram_texts(words, n)).alias("ngram")))


def count_ngrams(occurrences: DataFrame) -> DataFrame:
    """Occurrences per distinct n-gram text."""
    return occurrences.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def rank_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent n-grams: count descending, ties by text; rank 1..k."""
    order = [F.desc("count"), F.asc("ngram")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ngram", "count")


def top_ngrams_per_document(occurrences: DataFrame, id_col: str = "page_id",
                            k: int = 3) -> DataFrame:
    """The ``k`` most frequent n-grams of each document (rank 1..k within it).

    ``occurrences`` holds one row per n-gram occurrence with its document id.
    """
    counts = (occurrences.groupBy(id_col, "ngram")
              .agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("count"), F.asc("ngram")))
    return (counts.select(id_col, rank.cast("int").alias("rank"), "ngram", "count")
            .where(F.col("rank") <= k))
