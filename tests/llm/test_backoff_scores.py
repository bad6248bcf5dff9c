"""N-gram scores against plain Python, and as a probability distribution."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subpulse.llm import backoff_scores
from subpulse.llm.backoff_scores import Automaton, Grams, score_texts
from subpulse.llm.spans import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return ["<start>", *WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]


def counted(texts, order):
    return Counter(tuple(t[i:i + k + 1]) for t in map(tokens, texts) for k in range(order) for i in range(len(t) - k))


def expected(text, counts, order, prior):
    """Base and full score, straight from the definition."""
    single = {g[0]: n for g, n in counts.items() if len(g) == 1 and g[0] != "<start>"}
    total, distinct = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (single.get(gram[0], 0) + 1) / (total + distinct + 1)
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    t = tokens(text)
    full = sum(math.log10(chance(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(1, len(t)))
    base = sum(math.log10((single.get(w, 0) + 1) / (total + distinct + 1)) for w in t[1:])
    return len(t) - 1, sum(w in single for w in t[1:]), total, base, full


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [" ".join(rng.choice(["the", "The", "cat", "sat", "on", "mat", "é", f"w{rng.randrange(40)}"])
                     for _ in range(rng.randrange(60))) for _ in range(80)]
    texts = [*made, None, "", " \t\n", "one", made[0], made[0], "unseen words only", "x" * 5000]
    return [(i, t, i % 7 != 2) for i, t in enumerate(texts)] + [(None, "no id here", None), (0, made[0], True)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_the_definition_in_any_blocks(spark, rows, order, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BLOCK_TEXT", 700)
    monkeypatch.setattr(backoff_scores, "RANGE_GRAMS", 100)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, known boolean, block int, part int")
    got = score_texts(docs.repartition(3), F.col("known"), order, 1.5).collect()
    counts = counted([t for _, t, known in rows if known], order)
    want = sorted(((-1 if i is None else i), *expected(t, counts, order, 1.5)) for i, t, _ in rows)
    seen = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got)
    assert [r[:4] for r in seen] == [r[:4] for r in want]
    assert np.allclose([r[4:] for r in seen], [r[4:] for r in want], rtol=1e-9, atol=1e-9)


def test_without_training_or_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    got = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(got) == len(rows)
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in got} == {(0, 0, 0.0, 0.0)}
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_probabilities_of_a_state_add_up_to_one():
    train = ["a b a c", "b b a", "c a b d"]
    words = ["a", "b", "c", "d", "", "never"]  # the empty continuation is the end of the text
    tries = [f"a b {w}".strip() for w in words]
    batch = pa.record_batch({"text": pa.array(train + tries)})
    grams = Grams(next(text_blocks([batch]))[1], 3)
    counts = grams.counts(np.arange(9) < 3)
    single = counted(train, 1)
    total = sum(single.values()) - len(train)
    automaton = Automaton(grams, counts, total, len(single) - 1, 2.0)

    def last_step(i):  # the text's score without the part that all tries share, and without a later end
        begin, end = grams.bounds[i:i + 2]
        step = end - 1 if tries[i - 3] == "a b" else end - 2
        grams_kept = grams.bounds.copy()
        grams.bounds[i + 1] = step + 1
        upto = automaton.score(i)
        grams.bounds[i + 1] = step
        shared = automaton.score(i)
        grams.bounds[:] = grams_kept
        return 10 ** (upto - shared)

    assert math.isclose(sum(last_step(i) for i in range(3, 9)), 1.0, rel_tol=1e-12)


def test_word_order_helps_on_held_out_text(spark):
    rng = random.Random(1)
    follows = {w: [f"w{rng.randrange(50)}" for _ in range(3)] for w in (f"w{i}" for i in range(50))}

    def text():
        words = ["w0"]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")
    scored = score_texts(docs, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0")
    assert scored.agg(F.max(F.col("base_score") - F.col("score"))).first()[0] < 0
