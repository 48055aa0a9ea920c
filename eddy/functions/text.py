"""Column functions of the n-gram job: paragraph text, normalisation, tokens, n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.html import paragraph_text

#: Stop words removed before n-grams form (n-grams then bridge the gaps).
DEFAULT_STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "for", "on", "with", "as", "by", "an",
    "be", "have", "it", "that", "was", "are", "from", "at", "this", "or", "not", "but", "which",
)


@F.udf(T.StringType(), useArrow=False)
def page_text(html: str | None) -> str | None:
    """Paragraph text of each HTML page (see ``functions.html``); null for null pages.

    Pages are long, and an Arrow batch would hold ten thousand of them at once.  Here a
    worker gets a hundred at a time.
    """
    return paragraph_text(html)


def whitespace_to_spaces(text: Column) -> Column:
    """Tab, newline, carriage return and form feed become spaces."""
    return F.translate(text, "\t\n\r\f", "    ")


def normalize(text: Column) -> Column:
    """Lower-case, then delete every character other than a-z, full stop and space."""
    return F.regexp_replace(F.lower(text), "[^a-z. ]", "")


def tokenize(normalized: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Words of normalised text in order: full stops deleted, split on spaces, stop words out."""
    words = F.split(F.regexp_replace(normalized, "\\.", ""), " +")
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None
    if stop is None:
        return F.filter(words, lambda w: w != F.lit(""))
    return F.filter(words, lambda w: (w != F.lit("")) & ~F.array_contains(stop, w))


def words(text: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Tokens straight from raw text, in one pass: the same result as ``tokenize(normalize(
    whitespace_to_spaces(text)))``.

    Lower-casing, one deletion of every run of characters other than a-z and white
    space (full stops included), and one split on white-space runs replace the
    step-by-step chain, which rewrote every document three times.
    """
    cleaned = F.regexp_replace(F.lower(text), "[^a-z \t\n\r\f]+", "")
    parts = F.split(cleaned, "[ \t\n\r\f]+")
    if not stop_words:
        return F.filter(parts, lambda w: w != F.lit(""))
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(parts, lambda w: (w != F.lit("")) & ~F.array_contains(stop, w))


def word_string(text: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """The tokens of ``words`` as one string, separated by single spaces.

    Everything here is a built-in string function that runs in generated code:
    lower-case, delete all but letters and white space, delete stop words as whole
    words, then squeeze white-space runs into single spaces.
    """
    s = F.regexp_replace(F.lower(text), "[^a-z \t\n\r\f]+", "")
    if stop_words:
        s = F.regexp_replace(s, "\\b(?:" + "|".join(stop_words) + ")\\b", "")
    return F.trim(F.regexp_replace(s, "[ \t\n\r\f]+", " "))


def ngram_texts(words_text: Column, n: int = 3) -> Column:
    """All runs of ``n`` adjacent words of a single-spaced word string.

    A zero-width look-ahead at every word start captures that word and the next
    ``n - 1``, so overlapping n-grams come out of one regular-expression scan,
    without an intermediate array per n-gram.
    """
    pattern = "(?<![a-z])(?=([a-z]+(?: [a-z]+){%d}))" % (n - 1)
    return F.regexp_extract_all(words_text, F.lit(pattern), 1)
