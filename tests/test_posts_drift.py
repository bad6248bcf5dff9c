"""Threads of comments, and the drift between archive and harvest."""

import datetime as dt

from subpulse.operators.posts import post_engagement
from subpulse.operators.records import drift_since_archive

DAY = dt.datetime(2026, 10, 1)


def test_threads_with_long_chains_and_loops(spark):
    """Made-up ids: a chain of 20 under post 1, a loop with a tail, a missing and a null parent."""
    parents = {100 + i: 99 + i if i else 1 for i in range(20)}
    parents |= {200: 201, 201: 200, 202: 200, 203: 203, 300: 999, 301: None, 302: 100}
    rows = [(p, "post", "r/a", 2 if p == 1 else None) for p in (1, 2)] + [(c, "comment", None, p) for c, p in parents.items()]
    rows = [(*r, DAY + dt.timedelta(hours=r[0]), DAY) for r in rows]
    posts = spark.createDataFrame(
        rows, "post_id long, kind string, community string, parent_id long, created_at timestamp, scraped_at timestamp")
    got = {r.post_id: tuple(r)[2:] for r in post_engagement(posts).collect()}
    assert got == {1: (1, 21, 20, DAY + dt.timedelta(hours=100)), 2: (0, 0, 0, None)}


def test_drift(spark):
    old = spark.createDataFrame([("r/Cats", DAY.date(), "1,000", "7.0"), ("r/dogs", DAY.date(), None, "3"),
                                 ("r/gone", DAY.date(), "5", "5")],
                                "name string, run_date date, subscribers string, ranking string")
    new = spark.createDataFrame([("r/cats", 900, 9, DAY, 1), ("r/CATS", 1200, 5, DAY, 2), ("r/dogs", 4, 3, DAY, 3),
                                 ("", 1, 1, DAY, 4), (None, 1, 1, DAY, 5)],
                                "name string, subscribers long, ranking long, detail_fetched_at timestamp, detail_fetch_id long")
    got = sorted((r.name, r.subscribers_change, r.ranking_change) for r in drift_since_archive(old, new).collect())
    assert got == [("r/CATS", 200, -2), ("r/dogs", None, 0)]
