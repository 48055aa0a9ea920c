"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model over character 4-grams.  The models
are stored together: one sorted array of n-gram keys per order, with the log probability
of every language beside each key.  A text is scored by binary search of its n-grams, and
the language with the lowest cross-entropy per character wins.  Texts that no language
explains well are marked as rejected; the limits are calibrated on labelled texts that the
models did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Characters scored at a time; bounds the memory for long texts.
BLOCK_CHARS = 1_000_000
UNDETERMINED = "und"


def _character_map() -> np.ndarray:
    """Lower-case letter for each 16-bit character, and a space for everything else."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([ord(x.lower()[0]) if x.isalpha() else 32 for x in chars], np.uint64)


def letters(text: str, table: np.ndarray) -> np.ndarray:
    """The text's letters in lower case, words parted by one space, a space at each end.

    Characters beyond the 16-bit plane share a code if they are letters.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    mapped = table[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        mapped[high] = [0xFFFF if chr(c).isalpha() else 32 for c in codes[high]]
    mapped = np.concatenate([[np.uint64(32)], mapped, [np.uint64(32)]])
    blank = mapped == 32
    return mapped[~(blank & np.concatenate([[False], blank[:-1]]))]


def ngram_keys(chars: np.ndarray, n: int) -> np.ndarray:
    """The 64-bit key of the n-gram that ends at each character from the ``n``-th on."""
    keys = np.zeros(max(0, len(chars) - n + 1), np.uint64)
    for i in range(n):
        keys = (keys << np.uint64(16)) | chars[i:len(chars) - n + 1 + i]
    return keys


@dataclass
class LanguageModels:
    """Sorted keys and per-language natural log probabilities for each order.

    ``contexts`` and ``backoff`` hold, for orders 1 to 3, what a language multiplies a
    lower-order probability with when the longer n-gram is unknown everywhere.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float = -14.0
    limits: np.ndarray | None = None

    def _find(self, table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Rows of log probabilities for n-gram keys of ``order``, one column a language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.floor, np.float32)
        at, known = self._find(self.keys[order - 1], keys)
        out = self.logs[order - 1][at]
        rest = np.flatnonzero(~known)
        if len(rest):
            out[rest] = self.log_probabilities(keys[rest] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            if order > 1:
                at, seen = self._find(self.contexts[order - 2], keys[rest] >> np.uint64(16))
                out[rest] += np.where(seen[:, None], self.backoff[order - 2][at], np.float32(0))
        return out

    def cross_entropy(self, text: str, table: np.ndarray) -> tuple[np.ndarray | None, int]:
        """Nats per character under each language, and the characters scored; None without letters."""
        total, count, found = np.zeros(len(self.languages)), 0, False
        for begin in range(0, len(text), BLOCK_CHARS):
            chars = letters(text[max(0, begin - ORDER):begin + BLOCK_CHARS], table)
            if len(chars) < 3:
                continue
            found = True
            keys = ngram_keys(np.concatenate([np.full(ORDER - 2, 32, np.uint64), chars]), ORDER)
            total -= self.log_probabilities(keys).sum(0, dtype=float)
            count += len(keys)
        return (total / count, count) if found else (None, 0)


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Kneser-Ney models from ``(lang, key, count)`` of character 4-grams.

    Lower orders use the number of different characters before an n-gram.
    """
    languages = sorted(counts["lang"].unique())
    keys_by_order, logs, contexts, backoffs = [], [], [], []
    tables = {lang: (np.array(g["key"], np.int64).view(np.uint64), np.array(g["count"], float))
              for lang, g in counts.groupby("lang")}
    by_order = {ORDER: tables}
    for n in range(ORDER - 1, 0, -1):
        mask = np.uint64((1 << 16 * n) - 1)
        by_order[n] = {lang: tuple(x.astype(t) for x, t in zip(np.unique(k & mask, return_counts=True), (np.uint64, float), strict=True))
                       for lang, (k, _) in by_order[n + 1].items()}
    models = LanguageModels(languages, keys_by_order, logs, contexts, backoffs)
    for n in range(1, ORDER + 1):
        union = np.unique(np.concatenate([k for k, _ in by_order[n].values()]))
        heads = np.unique(union >> np.uint64(16))
        own, weight = np.zeros((len(union), len(languages))), np.zeros((len(heads), len(languages)))
        for j, lang in enumerate(languages):
            keys, found = by_order[n][lang]
            once, twice = (found == 1).sum(), (found == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            head = np.searchsorted(heads, keys >> np.uint64(16))
            total = np.bincount(head, found, len(heads))
            kinds = np.bincount(head, minlength=len(heads))
            own[np.searchsorted(union, keys), j] = np.maximum(found - discount, 0) / total[head]
            weight[:, j] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if n == 1:
            lower = np.full(own.shape, 1.0 / 0x400)
        else:
            lower = np.exp(models.log_probabilities(union & np.uint64((1 << 16 * (n - 1)) - 1), n - 1))
            contexts.append(heads)
            backoffs.append(np.log(np.maximum(weight, 1e-9)).astype(np.float32))
        mixed = own + weight[np.searchsorted(heads, union >> np.uint64(16))] * lower
        keys_by_order.append(union)
        logs.append(np.log(np.maximum(mixed, 1e-12)).astype(np.float32))
    return models


def _sampled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled rows of each language, chosen by a hash of the id.

    Only the number of rows of each language is counted first, so no row is moved.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled.select("lang", "text", F.lit(False).alias("apart"))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return (labelled.where(place < share[F.col("lang")])
            .select("lang", "text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("apart")))


def train(docs: DataFrame, per_language: int = 2_000) -> LanguageModels:
    """Fit the models on labelled ``(doc_id, text, lang)`` rows.

    About ``per_language`` whole documents of each language are used, chosen by a hash of
    their id.  A fifth of them is kept apart to calibrate rejection.  All that
    reaches the driver are n-gram counts and one figure for each document kept apart.
    """
    table = _character_map()
    sample = _sampled(docs, per_language)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                keys = [ngram_keys(np.concatenate([np.full(ORDER - 2, 32, np.uint64), letters(x, table)]), ORDER) for x in texts]
                found, times = np.unique(np.concatenate(keys), return_counts=True)
                yield pd.DataFrame({"lang": lang, "key": found.view(np.int64), "count": times})

    counts = (sample.where(~F.col("apart")).select("lang", "text").mapInPandas(count, "lang string, key long, count long")
              .groupBy("lang", "key").agg(F.sum("count").alias("count"))).toPandas()
    if counts.empty:
        return LanguageModels([], [], [], [], [], limits=np.zeros((2, 0)))
    models = fit_models(counts)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                entropy, chars = shared.value.cross_entropy(text, table)
                if entropy is not None and lang in shared.value.languages:
                    rows.append((lang, float(entropy[shared.value.languages.index(lang)]), chars))
            yield pd.DataFrame(rows, columns=["lang", "entropy", "chars"])

    apart = sample.where("apart").select("lang", "text").mapInPandas(measure, "lang string, entropy double, chars long").toPandas()
    models.limits = calibrate(apart, models.languages)
    return models


def calibrate(apart: pd.DataFrame, languages: list[str], deviations: float = 8.0) -> np.ndarray:
    """Mean and allowed excess of the cross-entropy for each language.

    The excess is ``deviations`` standard deviations, at least one nat per character.
    """
    limits = np.array([[3.0], [4.0]]) * np.ones((2, len(languages)))
    for j, lang in enumerate(languages):
        own = apart[apart["lang"] == lang]["entropy"]
        if len(own) >= 20:
            limits[:, j] = own.median(), max(1.0, deviations * 1.4826 * (own - own.median()).abs().median())
    return limits


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, the columns in ``keep``, ``lang_pred``, ``score`` (0 to 1: how far the
    best language leads, lower for unusual texts) and ``rejected``.  A text that is null
    or has no letter is ``und``, with score 0, and rejected; so is every text when there
    was nothing to learn from.  A text is also rejected if its cross-entropy is beyond the
    calibrated limit, which is wider for texts of a few characters.
    """
    table = _character_map()
    shared = docs.sparkSession.sparkContext.broadcast(models)
    columns = [id_col, *keep]
    source = docs.select(*columns, *([] if text_col in columns else [text_col]))  # the text is sent once
    text_at = source.columns.index(text_col)
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def predict(frames: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in frames:
            rows = [classify(text.as_py(), shared.value, table) for text in batch.column(text_at)]
            langs, scores, rejected = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                [*columns, "lang_pred", "score", "rejected"])

    return source.mapInArrow(predict, schema)


def classify(text: str | None, models: LanguageModels, table: np.ndarray) -> tuple[str, float, bool]:
    entropy, chars = models.cross_entropy(text, table) if text and models.languages else (None, 0)
    if entropy is None:
        return UNDETERMINED, 0.0, True
    best = int(np.argmin(entropy))
    odds = np.exp(-(entropy - entropy[best]) * min(chars, 100))
    usual, excess = models.limits[:, best]
    allowed = excess + 10.0 / np.sqrt(chars)
    over = max(0.0, entropy[best] - usual) / allowed
    return models.languages[best], float(1 / odds.sum() / (1 + over)), bool(over > 1)


def learning_part(id_col: Column) -> Column:
    """False for the fifth of the documents, by CRC-32 of the id, that is held out."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 != 0
