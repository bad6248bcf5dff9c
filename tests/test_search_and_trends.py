"""Stored searches, their quality, and trends of posts and communities, against plain Python."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from subpulse.functions.encoders import CallableEncoderSpec, StandInEncoder
from subpulse.operators import virality
from subpulse.operators.records import TEXT_COLUMNS
from subpulse.operators.text_vectors import PostVectors, TextVectors, search_records
from subpulse.operators.trends import community_growth_trends
from subpulse.plans import posts as post_plans
from subpulse.plans import streams, vectors
from subpulse.session import fresh_dir

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows_of(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def latest_posts(spark, folder):
    best = {}
    for r in rows_of(spark, folder, "posts"):
        if r.post_id not in best or r.scraped_at > best[r.post_id].scraped_at:
            best[r.post_id] = r
    return best


def record(**given):
    return tuple(given.get(c) for c in TEXT_COLUMNS)


def stored(spark, vectors):
    return spark.read.parquet(vectors._stored.path).count()


def test_search_embeds_each_record_once(spark):
    schema = ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    table = [record(name=f"r/{i:02}", description=f"about topic{i % 7} and more", external_link="x") for i in range(30)]
    queries = spark.createDataFrame([(1, "topic3"), (2, None), (3, "topic3"), (4, "")], "query_id long, text string")
    vectors = TextVectors(spark, fresh_dir(spark, "test-vectors"))
    search = lambda rows: {(r.query_id, r["rank"]): r for r in search_records(spark.createDataFrame(rows, schema), queries, vectors).collect()}
    first = search(table)
    assert {q for q, _ in first} == {1, 3, 4} and len(first) == 15
    # no word at all is a zero vector, so all communities tie and go by name
    assert [first[4, k].name for k in range(1, 6)] == [f"r/{i:02}" for i in range(5)]
    assert stored(spark, vectors) == 30 and search(table) == first and stored(spark, vectors) == 30
    top = first[1, 1].name
    changed = [record(**{**dict(zip(TEXT_COLUMNS, r)), "description": "something else"}) if r[1] == top else r for r in table]
    changed[0] = record(**{**dict(zip(TEXT_COLUMNS, changed[0])), "external_link": "y"})  # not a part of the prompt
    fresh = TextVectors(spark, fresh_dir(spark, "test-vectors"))
    after = search(changed)
    assert stored(spark, vectors) == 31
    assert all(r.description == "something else" for r in after.values() if r.name == top)
    assert after[4, 1].external_link == "y"
    vectors = fresh
    assert search(changed) == after


def strict_model():
    """A model that refuses more texts at once than a call may get.  It is defined
    inside, so that workers need not import this file."""
    class Strict(StandInEncoder):
        def last_token_states(self, sequences):
            assert len(sequences) <= 64
            return [self.last_token_state(ids) for ids in sequences]
    return lambda: Strict()


def test_post_vectors_in_any_order_of_chunks(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    changes = [(1, 1, "old"), (1, 2, "new"), (2, 1, "gone soon"), (2, 2, "[deleted]"), (3, 1, None), (3, 2, "back"), (4, 5, "")]
    at = lambda day: dt.datetime(2027, 3, day)
    made = spark.createDataFrame([(i, at(day), text) for i, day, text in changes], "post_id long, scraped_at timestamp, text string")
    rows = posts.select("post_id", "scraped_at", "text").union(made)
    best = {}
    for r in sorted(rows.collect(), key=lambda r: r.scraped_at):
        best[r.post_id] = r.text
    model = StandInEncoder()
    want = {i: model.embed_text(t).tolist() for i, t in best.items() if t not in (None, "[deleted]")}
    parts = [rows.where(F.crc32(F.col("scraped_at").cast("string")) % 3 == n) for n in range(3)]
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        store = PostVectors(spark, fresh_dir(spark, "test-posts"), CallableEncoderSpec("strict", strict_model()))
        for n in order:
            store.add(parts[n])
        got = store.read().collect()
        assert len(got) == len(want) and {r.post_id: r.embedding for r in got} == want
        assert all(np.isclose(r.norm, np.linalg.norm(r.embedding)) for r in got)


def test_retrieval_quality(spark, odd):
    verdicts = {}
    for r in sorted(rows_of(spark, odd, "relevance_judgments"), key=lambda r: (r.judged_at, r.judgment_id)):
        if r.relevant is not None:
            verdicts[r.query_id, r.name.lower()] = r.relevant
    relevant = defaultdict(set)
    for (query, name), good in verdicts.items():
        if good:
            relevant[query].add(name)
    model = {r.query_id: r.model_id for r in rows_of(spark, odd, "search_queries")}
    want = {}
    for ranking, hits in (("cosine", vectors.topk_cosine(spark, odd)), ("scaled_dot", vectors.topk_scaled_dot(spark, odd))):
        found = defaultdict(dict)
        for r in hits.collect():
            found[r.query_id][r["rank"]] = r.name.lower()
        scores = defaultdict(list)
        for query, ranks in found.items():
            if relevant[query]:
                good = {k: n for k, n in ranks.items() if n in relevant[query]}
                n = len(set(good.values()))
                scores[model[query]].append((n / 5, n / len(relevant[query]), 1 / min(good) if good else 0))
        want |= {(ranking, m): (len(s), *np.mean(s, axis=0)) for m, s in scores.items()}
    got = {(r.ranking, r.model_id): tuple(r)[2:] for r in vectors.retrieval_quality(spark, odd).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want) and want


def test_emerging_terms(spark, odd):
    texts = defaultdict(list)
    for r in latest_posts(spark, odd).values():
        if r.text not in (None, "[deleted]"):
            day = r.created_at.date()
            apart = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in r.text.lower())
            texts[day - dt.timedelta(days=day.weekday())].append(set(apart.split()))
    want = []
    for week, own in texts.items():
        if before := texts.get(week - dt.timedelta(days=7)):
            now, then = (Counter(w for words in some for w in words) for some in (own, before))
            rises = {w: Fraction(n, len(own)) - Fraction(then[w], len(before)) for w, n in now.items()}
            top = sorted((-rise, w) for w, rise in rises.items() if rise > 0)[:20]
            want += [(week, k + 1, w, now[w], float(-rise)) for k, (rise, w) in enumerate(top)]
    got = sorted(tuple(r) for r in post_plans.emerging_terms(spark, odd).collect())
    assert [r[:4] for r in got] == [r[:4] for r in sorted(want)] and want
    assert np.allclose([r[4] for r in got], [r[4] for r in sorted(want)], rtol=1e-12)


def test_growth_trends(spark, odd):
    sizes = defaultdict(dict)
    for r in rows_of(spark, odd, "community_files"):
        day = re.search(r"(?:^|/)(\d{4}-\d\d-\d\d)/", r.source_file)
        if r.name and day and re.fullmatch(r"(\d{1,3}(,\d{3})+|\d+)(\.0)?", r.subscribers or ""):
            n = int(r.subscribers.replace(",", "").removesuffix(".0"))
            own, day = sizes[r.name.lower()], dt.date.fromisoformat(day[1])
            own[day] = max(n, own.get(day, 0))
    want = {name: own for name, own in sizes.items() if len(own) >= 3}
    got = {r.name: r for r in community_growth_trends(spark.read.parquet(f"{odd}/community_files.parquet")).collect()}
    assert got.keys() == want.keys() and want
    for name, own in want.items():
        days, r = sorted(own), got[name]
        slope = np.polyfit([(d - days[0]).days / 7 for d in days], [own[d] for d in days], 1)[0]
        mean = sum(own.values()) / len(own)
        assert (r.runs, r.first_run, r.last_run) == (len(own), days[0], days[-1])
        assert np.isclose(r.weekly_change, slope, rtol=1e-6, atol=1e-6 * mean)
        assert np.isclose(r.weekly_change_pct, 100 * slope / mean, rtol=1e-6, atol=1e-4) if mean else r.weekly_change_pct is None
        assert len(set(own.values())) > 1 or r.weekly_change == 0


def test_activity_counts_every_row_once(spark):
    week = virality.WEEK
    times = [t for base in (0, 5, week - 1, week, week + 5, 2 * week, 2 * week + 6, 4 * week) for t in (base, base, base + 3)]
    rows = spark.createDataFrame([(i, "comment" if i % 4 == 1 else "post", "r/A" if i % 2 else "r/a", t) for i, t in enumerate(times)],
                                 "post_id long, kind string, community string, at long")
    found = virality.activity_before(rows.withColumn("created_at", F.timestamp_micros("at")))
    assert {r.post_id: r.activity for r in found.collect()} == {
        i: sum(t - week <= other < t for other in times) for i, t in enumerate(times) if i % 4 != 1}
    # a frame with two moving ends is counted anew for every row
    assert f"RangeFrame, -{week}" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_post_features(spark, odd):
    posts, week = latest_posts(spark, odd), dt.timedelta(days=7)
    runs = defaultdict(lambda: defaultdict(int))
    for r in rows_of(spark, odd, "community_files"):
        if r.name and re.fullmatch(r"(\d{1,3}(,\d{3})+|\d+)(\.0)?", r.subscribers or ""):
            day = dt.date.fromisoformat(re.search(r"(\d{4}-\d\d-\d\d)/", r.source_file)[1])
            own = runs[r.name.lower()]
            own[day] = max(own[day], int(r.subscribers.replace(",", "").removesuffix(".0")))
    times = defaultdict(list)
    for r in posts.values():
        times[(r.community or "").lower()].append(r.created_at)
    want = {}
    for r in posts.values():
        if r.kind == "post":
            name, at = (r.community or "").lower(), r.created_at
            past = [d for d in runs[name] if d < at.date()] if name else []
            want[r.post_id] = (None if r.text in (None, "[deleted]") else len(r.text), at.isoweekday(), at.hour,
                               runs[name][max(past)] if past else None,
                               sum(at - week <= t < at for t in times[name]) if name else None)
    got = {r.post_id: tuple(r)[1:] for r in post_plans.post_features(spark, odd).collect()}
    assert got == want


def thread_comments(posts):
    """Creation times of the comments in the week after each post."""
    found = defaultdict(list)
    for r in posts.values():
        above, steps = r, 0
        while above is not None and above.kind == "comment" and steps < 1000:
            above, steps = posts.get(above.parent_id), steps + 1
        if r.kind == "comment" and above is not None and above.kind == "post":
            if above.created_at <= r.created_at <= above.created_at + dt.timedelta(days=7):
                found[above.post_id].append(r.created_at)
    return found


def test_viral_posts_are_tracked_as_rows_arrive(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    posts = latest_posts(spark, folder)
    want = {i: (posts[i].community, posts[i].created_at, sorted(at)[1], len(at)) for i, at in thread_comments(posts).items() if len(at) > 1}
    root = fresh_dir(spark, "test-viral")
    for _ in range(2):  # a restart reads nothing twice
        got = {r.post_id: tuple(r)[1:] for r in streams.track_viral_posts(spark, folder, root).collect()}
        assert got == want and want
    assert spark.read.parquet(f"{root}/rows").count() == spark.read.parquet(f"{folder}/posts.parquet").count()


def test_estimates_use_no_later_row(spark, data_root):
    posts = spark.read.parquet(os.path.join(data_root, "sf0.01", "posts.parquet"))
    cutoff, end = "2026-12-01 00:00:00", dt.datetime(2026, 12, 15)
    model, share = virality.fit_virality(posts.where(F.col("created_at") < end), cutoff)
    again, _ = virality.fit_virality(posts, cutoff)
    assert np.allclose(model.stages[-1].coefficients.toArray(), again.stages[-1].coefficients.toArray())
    early, late = ({r.post_id: r.probability for r in virality.predict_virality(rows, model, cutoff).where("probability is not null").collect()}
                   for rows in (posts.where(F.col("created_at") < end), posts))
    assert early and early.keys() < late.keys() and all(np.isclose(late[i], p) for i, p in early.items())
    assert 0 < share < 1
