"""Kept answers and labels, spreading words and community maps, against plain Python."""

import datetime as dt
import hashlib
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subpulse.functions.encoders import CallableEncoderSpec, StandInAnswers, StandInEncoder, StandInMood
from subpulse.operators.answers import PostLabels, PromptAnswers, answer_from_hits, weekly_mood
from subpulse.operators.maps import draw, map_vectors
from subpulse.operators.records import TEXT_COLUMNS
from subpulse.plans import posts, prompts
from subpulse.session import fresh_dir


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def current_texts(spark, folder):
    """(Monday, community, text) of the latest scrape of every post with a text."""
    best = {}
    for r in spark.read.parquet(f"{folder}/posts.parquet").collect():
        if r.post_id not in best or r.scraped_at > best[r.post_id].scraped_at:
            best[r.post_id] = r
    monday = lambda at: at.date() - dt.timedelta(days=at.weekday())
    return [(monday(r.created_at), r.community and r.community.lower(), r.text)
            for r in best.values() if r.text not in (None, "[deleted]")]


def test_trend_spread(spark, odd):
    used = defaultdict(lambda: defaultdict(Counter))  # word -> week -> community -> texts
    for week, community, text in current_texts(spark, odd):
        apart = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())
        for word in set(apart.split()) if community is not None else ():
            used[word][week][community] += 1
    terms = {(r.week, r["rank"]): r.word for r in posts.emerging_terms(spark, odd).collect()}
    want = {}
    for (week, rank), word in terms.items():
        now = used[word][week]
        before = {c for w, some in used[word].items() if w < week for c in some}
        want[week, rank] = (word, len(now), len(now.keys() - before), min(now, key=lambda c: (-now[c], c), default=None))
    got = {(r.week, r["rank"]): tuple(r)[2:] for r in posts.trend_spread(spark, odd).collect()}
    assert got == want and want


def moods(rows):
    return {(r.community, r.week): (r.texts, r.positive, r.negative, r.mood) for r in rows.collect()}


def test_community_sentiment_in_any_order_of_chunks(spark, odd):
    counts, model = defaultdict(Counter), StandInEncoder()
    for week, community, text in current_texts(spark, odd):
        x = model.embed_text(text)[0]
        counts[community, week]["positive" if x > 100 else "negative" if x < -100 else "neutral"] += 1
    want = {key: (c.total(), c["positive"], c["negative"], (c["positive"] - c["negative"]) / c.total()) for key, c in counts.items()}
    assert moods(posts.community_sentiment(spark, odd)) == want and want
    labels = PostLabels(spark, fresh_dir(spark, "test-labels"), CallableEncoderSpec("stand-in-mood", StandInMood))
    rows = spark.read.parquet(f"{odd}/posts.parquet")
    parts = [rows.where(F.crc32(F.col("scraped_at").cast("string")) % 3 == n) for n in range(3)]
    for n in (2, 0, 1, 0):
        labels.add(parts[n])
    assert moods(weekly_mood(labels.read())) == want


def refusing_model():
    """A model that must not be asked.  It is defined inside, so that workers need not
    import this file."""
    class Refusing:
        def answer_texts(self, texts):
            raise AssertionError(texts)
    return lambda: Refusing()


def test_equal_texts_are_classified_once(spark):
    schema = "post_id long, scraped_at timestamp, created_at timestamp, community string, text string"
    day = lambda n: dt.datetime(2026, 11, n)
    path = fresh_dir(spark, "test-labels")
    PostLabels(spark, path, CallableEncoderSpec("mood", StandInMood)).add(
        spark.createDataFrame([(1, day(3), day(2), "r/A", "good"), (2, day(3), day(2), None, ""), (3, day(3), day(2), "r/a", "gone")], schema))
    later = PostLabels(spark, path, CallableEncoderSpec("mood", refusing_model()))
    later.add(spark.createDataFrame([(4, day(4), day(9), "r/a", "good"), (3, day(4), day(2), "r/a", "[deleted]"), (2, day(1), day(2), "r/b", None)], schema))
    assert {(r.post_id, r.community) for r in later.read().collect()} == {(1, "r/A"), (2, None), (4, "r/a")}


def test_queries_are_answered_from_their_hits(spark, odd):
    hits = defaultdict(dict)
    for r in prompts.search_stored_records(spark, odd).collect():
        hits[r.query_id][r["rank"]] = r
    texts = {r.query_id: r.text for r in spark.read.parquet(f"{odd}/search_queries.parquet").collect()}
    got = {r.query_id: r for r in prompts.answer_queries(spark, odd).collect()}
    assert got.keys() == hits.keys() == {i for i, text in texts.items() if text is not None}
    for i, r in got.items():
        assert r.names == [hits[i][k].name for k in sorted(hits[i])]
        assert r.prompt.endswith("\n" + texts[i]) and r.answer == hashlib.md5(r.prompt.encode()).hexdigest()
        assert all(name in r.prompt for name in r.names)


def test_only_changed_prompts_are_asked_again(spark):
    record = lambda name, about: tuple({"name": name, "description": about}.get(c) for c in TEXT_COLUMNS)
    schema = "query_id long, rank int, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    queries = spark.createDataFrame([(1, "same"), (2, "other")], "query_id long, text string")
    path = fresh_dir(spark, "test-answers")

    def ask(about):
        hits = spark.createDataFrame([(1, 2, *record("r/b", "fixed")), (1, 1, *record("r/c", "fixed")), (2, 1, *record("r/a", about))], schema)
        answers = PromptAnswers(spark, path, CallableEncoderSpec("md5", StandInAnswers))
        return {r.query_id: r for r in answer_from_hits(hits, queries, answers).collect()}, spark.read.parquet(path).count()
    first, stored = ask("old")
    assert stored == 2 and first[1].names == ["r/c", "r/b"] and ask("old") == (first, 2)
    changed, stored = ask("new")
    assert stored == 3 and changed[1] == first[1] and "new" in changed[2].prompt and changed[2].answer != first[2].answer


def neighbours(points, k=10):
    far = (points ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * points @ points.T
    np.fill_diagonal(far, np.inf)
    return np.argsort(far, axis=1, kind="stable")[:, :k]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 40])
def test_small_and_repeated_vectors_get_places(spark, size):
    rows = [(i, [float(i % 7 == 3), float(i % 5), 0.0]) for i in range(size)]
    table = spark.createDataFrame(rows, "vector_id long, embedding array<float>")
    for most in (1000, 6):
        got = {r.vector_id: (r.x, r.y) for r in map_vectors(table, share=4, most=most).collect()}
        assert got.keys() == {i for i, _ in rows} and all(np.isfinite(p).all() for p in got.values())


def test_map_with_more_centres_than_a_task_draws(spark):
    rng = np.random.default_rng(2)
    table = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(300)], "vector_id long, embedding array<float>")
    got = {r.vector_id: (r.x, r.y) for r in map_vectors(table, share=4, most=30).collect()}
    assert got.keys() == set(range(300)) and all(np.isfinite(p).all() for p in got.values())


def test_drawing_is_stable_at_any_scale():
    rng = np.random.default_rng(5)
    for n in (2, 13, 30, 300):
        for scale in (1e-6, 1, 1e6):
            points = rng.normal(size=(n, 8)) * scale
            points[1] = points[0] + 1e-9 * scale
            places = draw(points)
            assert np.isfinite(places).all() and np.abs(places).max() < 1e4
