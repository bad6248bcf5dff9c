"""PCA and K-Means against NumPy; harvest accounting."""

import os

import numpy as np

from subpulse.operators import harvest as H


def test_harvest_accounting(spark, data_root):
    d = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{d}/fetched_pages.parquet")
    classes = spark.read.parquet(f"{d}/size_classes.parquet")
    accepted, rejects = H.harvest(pages, classes)
    report = {(r.size_class, r.outcome): r.n for r in H.fetch_rejects_report(pages, classes).collect()}
    assert sum(n for (_, o), n in report.items() if o == "accepted") == accepted.count()
    assert accepted.select("url").distinct().count() == accepted.count()
    listed = H.item_per_url(H.listed_items(pages, classes)).count()
    assert accepted.count() + rejects.count() == listed
