"""Benchmark passages inside documents.

Each document is read in windows as long as the benchmark items; a document
shorter than an item is one window.  Windows and items are looked up by the
smallest of their shingle hashes: two bags that share enough shingles always
have one of those in common, so no similar pair is missed.  Candidates are then
compared exactly, by the weighted overlap of their word shingles.

A window can only be similar to an item if most of its shingles come from items
of that length.  Documents are first tested against a bitmap of those shingles.
The bitmap has a fixed size; a larger benchmark fills it further, which lets
more windows through but never loses one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .spans import TextBlock, mix, shingle_hashes, text_blocks

SHINGLE = 5
FILTER_BITS = 22
_WINDOWS = "id long, start int, n_words int, keys array<long>, shingles array<long>"


def lookup_keys(shingles: np.ndarray, width: int, similarity: float) -> np.ndarray:
    """The hashes by which a bag of shingles meets similar items of ``width`` shingles.

    Similar bags share at least ``similarity * width`` shingles.  All but that
    many, and one more, are taken in the order of their hashes: if two bags had
    none of these in common, they would share too few.
    """
    shared = max(1, math.ceil(similarity * width - 1e-9))
    return np.unique(np.sort(shingles)[:max(0, len(shingles) - shared + 1)])


def _places(shingles: np.ndarray, n_words) -> np.ndarray:
    """Bitmap positions of shingles of items with ``n_words`` words; 0 words
    stands for items of any length."""
    own = np.uint64(0x9E3779B97F4A7C15 * n_words % 2**64)
    return (mix(shingles + own) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _width(n_words: int) -> int:
    """Number of shingles of an item."""
    return max(1, n_words - SHINGLE + 1)


def _rows(found: list[tuple], similarity: float) -> pa.RecordBatch:
    ids, starts, sizes, runs = zip(*found) if found else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
         pa.array([lookup_keys(r, _width(n), similarity).astype(np.int64) for n, r in zip(sizes, runs)],
                  pa.list_(pa.int64())),
         pa.array([r.astype(np.int64) for r in runs], pa.list_(pa.int64()))],
        names=["id", "start", "n_words", "keys", "shingles"])


def _hashed(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    low = block.lowered()
    starts, ends, first = low.words()
    return low.hashes(starts, ends), first


def _items(similarity: float):
    def run(batches):
        for rows, block in text_blocks(batches):
            words, first = _hashed(block)
            runs, begins = shingle_hashes(words, first, SHINGLE)
            yield _rows([(i, 0, int(n), runs[a:b]) for i, n, a, b in zip(
                rows.column("id").to_pylist(), np.diff(first), begins[:-1], begins[1:]) if n], similarity)
    return run


def _bitmap_places(batches):
    for batch in batches:
        for row in batch.to_pylist():
            runs = np.array(row["shingles"], dtype=np.int64).astype(np.uint64)
            places = np.concatenate([_places(runs, row["n_words"]), _places(runs, 0)])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(places))], names=["place"])


def _windows(bitmap, sizes: list[int], similarity: float):
    def run(batches):
        known = np.unpackbits(bitmap.value).view(bool)
        for rows, block in text_blocks(batches):
            words, first = _hashed(block)
            ids, found = rows.column("id").to_pylist(), []
            for shingle in sorted({min(SHINGLE, n) for n in sizes}):
                runs, begins = shingle_hashes(words, first, shingle)
                hit = known[_places(runs, 0)]
                for doc in np.unique(np.searchsorted(begins, np.flatnonzero(hit), "right") - 1):
                    if first[doc + 1] - first[doc] < shingle:
                        continue
                    own, some = runs[begins[doc]:begins[doc + 1]], hit[begins[doc]:begins[doc + 1]]
                    at = np.flatnonzero(some)
                    for n in sizes:
                        width = _width(n)
                        if min(SHINGLE, n) != shingle or len(own) < similarity * width:
                            continue
                        fits = np.zeros(len(own) + 1, dtype=np.int64)
                        fits[at[known[_places(own[at], n)]] + 1] = 1
                        np.cumsum(fits, out=fits)
                        size = min(width, len(own))  # a shorter document is one window
                        for s in np.flatnonzero(fits[size:] - fits[:-size] >= similarity * width).tolist():
                            found.append((ids[doc], s, n, own[s:s + size]))
            if found:
                yield _rows(found, similarity)
    return run


def _weighted_overlap(batches):
    for batch in batches:
        scores = []
        for a, b in zip(batch.column("shingles").to_pylist(), batch.column("item_shingles").to_pylist()):
            x, n = np.unique(np.array(a), return_counts=True)
            y, m = np.unique(np.array(b), return_counts=True)
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            both = int(np.minimum(n[i], m[j]).sum())
            scores.append(both / (len(a) + len(b) - both))
        yield batch.select(["id", "item_id", "start", "n_words"]).append_column("similarity", pa.array(scores, pa.float64()))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, start, n_words``: every benchmark item
    that a document holds, with its most similar window (in words).

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Similarity is the shared weight of five-word shingles over their
    joint weight, A-Z counting as a-z; an item with fewer words is one shingle.
    Null or empty texts match nothing.  Rows that repeat an id count as one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = [t.select(F.col(i).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
             for t, i in ((docs, "doc_id"), (benchmark, "item_id"))]
    items = texts[1].where("id is not null").mapInArrow(_items(similarity), _WINDOWS)
    sizes = sorted(r.n_words for r in items.select("n_words").distinct().collect())  # one row per item length
    places = items.mapInArrow(_bitmap_places, "place long").distinct().toArrow()  # 2 ** FILTER_BITS rows at most
    bitmap = np.zeros(1 << FILTER_BITS, dtype=bool)
    bitmap[places.column("place").to_numpy()] = True
    windows = texts[0].where("id is not null").mapInArrow(
        _windows(spark.sparkContext.broadcast(np.packbits(bitmap)), sizes, similarity), _WINDOWS)
    index = items.select(F.col("id").alias("item_id"), "n_words", F.col("shingles").alias("item_shingles"),
                         F.explode("keys").alias("key"))
    pairs = (windows.withColumn("key", F.explode("keys")).join(index, ["n_words", "key"])
             .dropDuplicates(["id", "start", "n_words", "item_id"])
             .withColumn("n_words", F.least("n_words", F.size("shingles") + F.lit(SHINGLE - 1))))
    scored = pairs.select("id", "item_id", "start", "n_words", "shingles", "item_shingles").mapInArrow(
        _weighted_overlap, "id long, item_id long, start int, n_words int, similarity double")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return (scored.where(F.col("similarity") >= similarity).groupBy(F.col("id").alias("doc_id"), "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.n_words"))
