"""Log-probabilities of texts under an n-gram model, read off a backoff automaton.

The states of the automaton are the n-grams seen in training.  From a state, a
word leads along its own arc if the longer n-gram was seen; otherwise the failure
arc gives up the oldest word of the state, at a price.  One pass over a text
carries the state along and adds up the weights of the arcs it takes.

An n-gram ``h w`` has the probability ``(c(h w) + prior * p(w | h')) / (c(h) +
prior)``, where ``h'`` is ``h`` without its first word; a single word has
``(c(w) + 1) / (N + V + 1)``.  So every state's probabilities add up to 1, with
one share for all unseen words.

The model is never held in one place.  Texts are dealt to blocks of a few
megabytes.  Each block asks for the counts of the n-grams that it holds, packed
by ranges of their 64-bit hashes; each range is counted in one task, and the
answers go back to the blocks.  A block then builds the part of the automaton
that its texts can reach.  The counts cover all training texts, without a limit
on their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .spans import TextBlock, mix, text_blocks

BLOCK_TEXT = 8 << 20
RANGE_GRAMS = 1 << 20
_START, _END = np.uint64(0x5A17_0000_0000_0001), np.uint64(0xE4D0_0000_0000_0001)
_SPREAD = np.uint64(0x9FB21C651E98DF25)


class Grams:
    """The n-grams of a block of texts.

    Every text is a start mark, its words and an end mark.  ``keys`` holds the
    distinct n-grams in order; ``at[k]`` says which of them, of ``k + 1`` words,
    ends at each position (0 where the text is too short: an n-gram without a
    count).  ``bounds`` are the texts' positions.
    """

    def __init__(self, block: TextBlock, order: int):
        low = block.lowered()
        starts, ends, first = low.words()
        words = np.insert(low.hashes(starts, ends), np.repeat(first, 2)[1:-1], np.tile([_START, _END], len(block)))
        self.bounds = first + 2 * np.arange(len(first))
        within = np.arange(len(words)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        keys = [mix(words)]
        for k in range(1, order):
            longer = np.zeros_like(words)
            longer[1:] = mix(keys[-1][:-1] * _SPREAD + words[1:])
            keys.append(np.where(within >= k, longer, np.uint64(0)))
        everything = np.concatenate([[np.uint64(0)], *keys])
        self.keys, self.example, at = np.unique(everything, return_index=True, return_inverse=True)
        self.at = at[1:].reshape(order, len(words))
        self.order, self.starts = order, within == 0

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs in the ``chosen`` texts."""
        taken = np.repeat(chosen, np.diff(self.bounds))
        found = np.bincount(self.at[:, taken].ravel(), minlength=len(self.keys))
        found[0] = 0
        return found


class Automaton:
    """The states and arcs that the texts of ``grams`` can reach."""

    def __init__(self, grams: Grams, counts: np.ndarray, total: int, distinct: int, prior: float):
        self.grams, self.counts, n = grams, counts, grams.at.shape[1]
        chance = (counts + 1) / (total + distinct + 1)
        level, position = np.divmod(grams.example - 1, max(n, 1))
        for k in range(1, grams.order):
            own = np.flatnonzero((level == k) & (grams.keys > 0))
            shorter, state = grams.at[k - 1][position[own]], grams.at[k - 1][position[own] - 1]
            chance[own] = (counts[own] + prior * chance[shorter]) / (counts[state] + prior)
        self.seen = (counts > 0).tolist()
        self.arc = np.log10(chance).tolist()
        self.failure = np.log10(prior / (counts + prior)).tolist()

    def score(self, text: int) -> float:
        """Log10 probability of one text, its end included."""
        begin, end = self.grams.bounds[text:text + 2]
        at = self.grams.at[:, begin:end].T.tolist()
        seen, arc, failure, longest = self.seen, self.arc, self.failure, self.grams.order - 1
        before, score = at[0], 0.0
        known = min(longest, int(seen[before[0]]))  # words in the current state
        for here in at[1:]:
            while known and not seen[here[known]]:
                score += failure[before[known - 1]]
                known -= 1
            score += arc[here[known]]
            if known < longest and seen[here[known]]:
                known += 1
            before = here
        return score


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, that width first."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _wide(packed: bytes) -> np.ndarray:
    given = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, packed[0])
    values = np.zeros((len(given), 8), np.uint8)
    values[:, :packed[0]] = given
    return values.view("<u8").ravel()


def _block(table: pa.Table) -> TextBlock:
    whole = table.combine_chunks().to_batches()[0]
    return next(text_blocks([whole], block_bytes=1 << 62))[1]


def _requests(block_id: int, grams: Grams, learned: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The n-grams of a block by range, with their counts in its training texts.
    N-grams are given by their distance from the one before, the first by that from
    the start of the range."""
    counts, shift = grams.counts(learned), np.uint64(65 - ranges.bit_length())
    # a shift by all 64 bits would leave the keys as they are
    parts = grams.keys >> shift if ranges > 1 else np.zeros_like(grams.keys)
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    pairs = list(zip(cuts, cuts[1:]))
    steps = np.diff(grams.keys, prepend=np.uint64(0))
    if ranges > 1:
        steps[cuts[:-1]] = grams.keys[cuts[:-1]] - (parts[cuts[:-1]] << shift)
    return pa.record_batch({
        "block": pa.array([block_id] * len(pairs), pa.int64()),
        "part": pa.array([int(parts[a]) for a, _ in pairs], pa.int64()),
        "grams": pa.array([_narrow(steps[a:b]) for a, b in pairs], pa.binary()),
        "times": pa.array([_narrow(counts[a:b]) for a, b in pairs], pa.binary())})


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the n-grams of a range over all blocks, each request's place among
    them, and where every block's requests end."""
    grams = [np.cumsum(_wide(g), dtype=np.uint64) for g in table["grams"].to_pylist()]
    times = np.concatenate([_wide(t) for t in table["times"].to_pylist()])
    keys, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, times, len(keys)).astype(np.int64)  # exact below 2**53
    return totals, place, np.cumsum([len(g) for g in grams])


def _answers(table: pa.Table) -> pa.Table:
    totals, place, ends = _merged(table)
    parts = np.split(totals[place], ends[:-1])
    return pa.table({"block": table["block"], "part": table["part"], "times": pa.array([_narrow(p) for p in parts], pa.binary())})


def _vocabulary(table: pa.Table) -> pa.Table:
    totals = _merged(table)[0]
    return pa.table({"tokens": pa.array([int(totals.sum())]), "words": pa.array([int((totals > 0).sum())])})


def _scores(order: int, total: int, distinct: int, prior: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(_block(texts), order)
        counts = np.concatenate([_wide(t) for t in answers.sort_by("part")["times"].to_pylist()]).astype(np.int64)
        automaton = Automaton(grams, counts, total, distinct, prior)
        single = np.where(grams.starts, 0, counts[grams.at[0]])
        base = np.where(grams.starts, 0.0, np.log10((single + 1) / (total + distinct + 1)))
        begin = grams.bounds[:-1]
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_tokens": pa.array(np.diff(grams.bounds) - 1, pa.int64()),
            "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), begin)),
            "train_tokens": pa.array(np.full(len(begin), total, np.int64)),
            "base_score": pa.array(np.add.reduceat(base, begin)),
            "score": pa.array([automaton.score(i) for i in range(len(begin))], pa.float64())})
    return run


def score_texts(docs: DataFrame, learned: Column, order: int = 2, prior: float = 256.0) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row
    of ``docs`` (``doc_id``, ``text``).

    The model learns from the rows where ``learned`` is true; null counts as
    false.  Words end at ASCII white space, A-Z is lower-cased, and every text has
    an end token, also a null or empty one.  ``n_known`` counts the tokens seen in
    training and ``train_tokens`` all tokens there.  ``score`` is the log10
    probability of the text, ``base_score`` that of its tokens taken singly.
    Repeated rows each count and each get their row.  Without training texts all
    tokens are equally unknown and both scores are 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(learned, F.lit(False)).alias("learned"))
    size, trained = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1), F.count_if("learned")).first()
    size = size or 1
    request = "block long, part long, grams binary, times binary"

    def ranges(of_order: int) -> int:
        """A power of two; a word takes about six bytes."""
        return 1 << max(0, math.ceil(math.log2(size * of_order / 6 / RANGE_GRAMS)))

    word_ranges, gram_ranges = ranges(1), ranges(order)

    def ask_words(batches):
        for rows, block in text_blocks(batches, block_bytes=BLOCK_TEXT):
            yield _requests(0, Grams(block, 1), np.ones(len(rows), bool), word_ranges)

    def ask_grams(key, table):
        grams = Grams(_block(table), order)
        return pa.Table.from_batches([_requests(key[0].as_py(), grams, table["learned"].to_numpy(), gram_ranges)])

    words = (texts.where("learned").mapInArrow(ask_words, request).groupBy("part")
             .applyInArrow(_vocabulary, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first())
    # start marks are states, not tokens
    total, distinct = (words[0] or 0) - trained, (words[1] or 0) - int(trained > 0)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / BLOCK_TEXT))))
    answers = (blocks.groupBy("block").applyInArrow(ask_grams, request)
               .groupBy("part").applyInArrow(_answers, "block long, part long, times binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(order, total, distinct, prior),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
