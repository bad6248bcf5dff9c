"""Quality rules learned as an ordered decision list.

Text statistics are DataFrame expressions.  From labelled statistics,
sequential covering grows one rule at a time, a conjunction of thresholds that
singles out low-quality texts, prunes it on rows kept aside, and takes the rows
it covers away.  The finished list is one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"([^\x20\x09-\x0D]+)"
SYMBOLS = "#*$%&|<>"
#: what the rules look at, as shares of words or characters
FEATURES = ("symbol_share", "repeat_share", "dup_line_share", "upper_share", "mark_share", "distinct_share",
            "word_length")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts of every whole text, and the shares in ``FEATURES``.

    Words end at ASCII white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` the words inside three-word
    windows found at least twice.  A null text counts as empty; shares of an
    empty text are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("*", F.regexp_extract_all("text", F.lit(_WORD)).alias("words"),
                       F.filter(F.split("text", "\n"), lambda s: s.rlike(_WORD)).alias("lines"),
                       F.regexp_replace("text", f"[^A-Z!?{SYMBOLS}]+", "").alias("special"))
    windows = F.when(F.size("words") > 3, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.xxhash64(*[F.element_at(F.col("words"), (i + k).cast("int")) for k in range(3)])))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("special"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"), _count(F.col("special"), "!?").alias("n_marks"),
        _count(F.col("special"), "A-Z").alias("n_upper"), F.size("lines").alias("n_lines"),
        windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("windows", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    twice = F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("windows", F.sort_array(F.array_distinct(F.flatten(F.filter(
        twice, lambda x: x.isNotNull())))))
    # windows that overlap share words: each adds the distance to the next one, three at most
    covered = F.aggregate("windows", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")), lambda a, at: F.struct(
        at.alias("last"), (a["words"] + F.least(F.lit(3), at - a["last"])).alias("words")), lambda a: a["words"])
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_marks", "word_chars").alias("mark_share"), share("n_distinct", "n_words").alias("distinct_share"),
        share("word_chars", "n_words").alias("word_length"))


@dataclass(frozen=True)
class Rule:
    """All conditions ``(feature, at_least, threshold)`` must hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        tests = [F.col(f) >= t if at_least else F.col(f) < t for f, at_least, t in self.conditions]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(values.values()))), dtype=bool)
        for feature, at_least, threshold in self.conditions:
            out &= values[feature] >= threshold if at_least else values[feature] < threshold
        return out


def _gain(low: np.ndarray, inside: np.ndarray, before: float) -> float:
    """FOIL's gain: low-quality rows kept, times the information won on each."""
    hits, total = int(low[inside].sum()), int(inside.sum())
    return hits * (np.log2(hits / total) - np.log2(before)) if hits else -np.inf


def _grow(values: dict[str, np.ndarray], low: np.ndarray, steps: int, most: int) -> Rule:
    conditions: tuple = ()
    inside = np.ones(len(low), dtype=bool)
    while len(conditions) < most and not low[inside].all():
        before, best = low[inside].mean(), (1e-9, None, None)
        for feature, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0, 1, steps))):
                for at_least in (True, False):
                    now = inside & (column >= threshold if at_least else column < threshold)
                    gain = _gain(low, now, before)
                    if gain > best[0]:
                        best = (gain, (feature, at_least, float(threshold)), now)
        if best[1] is None:
            break
        conditions, inside = (*conditions, best[1]), best[2]
    return Rule(conditions)


def _worth(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> float:
    """Share of right verdicts among covered rows, drawn towards a half when few."""
    inside = rule.covers(values)
    return (low[inside].sum() + 1) / (inside.sum() + 2)


def _without(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    keep = ~rule.covers(values)
    return {k: v[keep] for k, v in values.items()}, low[keep]


def learn_decision_list(values: dict[str, np.ndarray], low: np.ndarray, precision: float = 0.95, most_rules: int = 12,
                        most_conditions: int = 4, steps: int = 40) -> list[Rule]:
    """Ordered rules for low-quality rows (``low``), by sequential covering.

    Every third row is kept aside: a rule loses its last conditions while that
    doesn't make it worse there.  The list ends with the first rule that is right
    for less than ``precision`` of the rows it covers, or for less than half of
    those kept aside.
    """
    aside = np.arange(len(low)) % 3 == 2
    left = values, low
    grow, prune = (({k: v[rows] for k, v in values.items()}, low[rows]) for rows in (~aside, aside))
    rules: list[Rule] = []
    while len(rules) < most_rules and grow[1].any():
        rule = _grow(*grow, steps, most_conditions)
        while len(rule.conditions) > 1 and _worth(Rule(rule.conditions[:-1]), *prune) >= _worth(rule, *prune):
            rule = Rule(rule.conditions[:-1])
        if not rule.conditions or _worth(rule, *prune) < 0.5 or _worth(rule, *left) < precision:
            break
        rules.append(rule)
        grow, prune, left = (_without(rule, *rows) for rows in (grow, prune, left))
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options) -> list[Rule]:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) of ``docs``.

    The fit reads about ``max_rows`` labelled rows, chosen by a hash of the id.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("_quality")).where(
        "doc_id is not null and _quality is not null")
    total = labelled.count()
    if total > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    chosen = docs.select("doc_id", "text").join(F.broadcast(labelled.select("doc_id").distinct()), "doc_id", "left_semi")
    sample = sorted(text_statistics(chosen).join(F.broadcast(labelled), "doc_id")
                    .select("_quality", *FEATURES).collect())  # about max_rows rows
    if not sample:
        return []
    values = {f: np.array([row[f] for row in sample], dtype=float) for f in FEATURES}
    return learn_decision_list(values, np.array([row._quality == 0 for row in sample]), **options)


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule rejects, as one conditional expression."""
    if not rules:
        return F.lit(True)
    out = F.when(rules[0].column(), F.lit(False))
    for rule in rules[1:]:
        out = out.when(rule.column(), F.lit(False))
    return out.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    A text fails the base check with fewer than 50 words, or when more than half
    of its words repeat; others are judged by ``rules``.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_statistics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
