"""Language identification by known words, with back-off to character n-grams.

A word seen in training scores by its log frequency in each language.  For an
unseen word, every position scores by the longest known n-gram that starts
there: four characters, then three, two and one.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

LONGEST_GRAM = 4
MEMO_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class LanguageModel:
    """Per-language scores of words and of character n-grams."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """``counts``: language -> word -> occurrences."""
        self.languages = sorted(counts)
        grams: dict[int, dict[str, Counter]] = {n: defaultdict(Counter) for n in range(1, LONGEST_GRAM + 1)}
        for language, words in counts.items():
            for word, times in words.items():
                padded = f"^{word}$"
                for n, table in grams.items():
                    for at in range(len(padded) - n + 1):
                        table[padded[at:at + n]][language] += times
        words = defaultdict(dict)
        for language, own in counts.items():
            for word, times in own.items():
                words[word][language] = times
        self.words = self._scores(words)
        self.grams = {n: self._scores(table) for n, table in grams.items()}

    def _scores(self, table) -> dict[str, tuple[float, ...]]:
        totals = Counter()
        for times in table.values():
            totals.update(times)
        floor = {x: math.log(0.5 / (totals[x] + 1)) for x in self.languages}
        return {key: tuple(math.log(times[x] / totals[x]) if times.get(x) else floor[x] for x in self.languages)
                for key, times in table.items()}

    def word_score(self, word: str) -> tuple[float, ...]:
        """Log-likelihood of one lower-case word in each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        padded, parts = f"^{word}$", []
        for at in range(len(padded)):
            for n in range(LONGEST_GRAM, 0, -1):
                part = self.grams[n].get(padded[at:at + n]) if at + n <= len(padded) else None
                if part is not None:
                    parts.append(part)
                    break
        return tuple(map(sum, zip(*parts))) if parts else (0.0,) * len(self.languages)


def fit_languages(labelled: DataFrame, max_rows: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows where neither is null.

    The fit reads about ``max_rows`` rows of each language, chosen by a hash of the
    text, and all rows of a language with fewer; this bounds the size of the model,
    whatever the size of the table.  All their words count.
    """
    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1_000_000))))
    totals = rows.groupBy("lang").agg(F.count("*").alias("total"), F.min("place").alias("first"))
    # copies of a text are all chosen or not, so the first text is always taken
    chosen = (F.col("place") * F.col("total") < 1_000_000 * max_rows) | (F.col("place") == F.col("first"))
    words = (rows.join(totals, "lang").where(chosen)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word")))
    table: dict[str, dict[str, int]] = defaultdict(dict)
    for row in words.groupBy("lang", "word").agg(F.count("*").alias("times")).toLocalIterator():
        table[row.lang][row.word] = row.times
    return LanguageModel(table)


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = []
    for word in _WORD.findall((text or "").lower()):
        if word.isalpha():
            found.append(word)
        else:  # signs such as a raised 2 count as word characters, but not as letters
            found += "".join(c if c.isalpha() else " " for c in word).split()
    return found


class _Scorer:
    """Scores texts with one row of a growing table per distinct word."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, len(self._model.languages)))

    def _add(self, word: str) -> None:
        if len(self._rows) == len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        self._table[len(self._rows)] = self._model.word_score(word)
        self._rows[word] = len(self._rows)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self._model.languages:
            return UNKNOWN, 0.0
        if len(self._rows) > MEMO_WORDS:
            self._clear()
        rows = self._rows
        for word in words:
            if word not in rows:
                self._add(word)
        total = self._table[[rows[w] for w in words]].sum(axis=0)
        best = int(total.argmax())
        return self._model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the share of the chosen language in the likelihood of all.  A
    null text, or one without letters, is ``und`` with score 0.  Of equally likely
    languages, the first in the alphabet is chosen.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
