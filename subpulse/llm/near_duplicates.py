"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Under each hash permutation both
the smallest and the largest value are kept: each equals that of another
document with probability equal to their Jaccard similarity, so half as many
permutations give a signature of the same length.  Documents that agree on a
whole band of the signature are candidates; links are confirmed on full sets.

How skew is handled:

* documents with equal sets are one class from the start, found by a minimum
  that is combined before the shuffle; only one member per class goes on;
* a bucket is never expanded into all its pairs.  Every member is paired with
  the bucket's most central members (those that meet most other documents),
  picked by a ranking that is cut before the shuffle;
* each document first checks its most similar candidate.  The candidates left
  between different components are then all checked, so a group of copies costs
  one comparison per member;
* a bucket with more members than its central ones can vouch for, and in which
  some are still apart, is compared in full, in tiles of bounded size that only
  links between components leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .components import connected_components
from .spans import mix, shingle_sets, text_blocks

BANDS, ROWS = 24, 5
CENTRES = 8
#: a tile holds members of about this many shingles, each member counting as some more
TILE_WEIGHT, ROW_WEIGHT = 1_000_000, 500
_SEEDS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS // 2, dtype=np.uint64) | np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _signature(values: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a set under every permutation."""
    low = np.empty(len(_SEEDS), dtype=np.uint64)
    high = np.empty(len(_SEEDS), dtype=np.uint64)
    for at, seed in enumerate(_SEEDS):
        turned = values * seed
        turned ^= turned >> np.uint64(32)
        turned *= seed
        low[at], high[at] = turned.min(), turned.max()
    return np.concatenate([low, high])


def _sketch(shingle: int):
    spread = np.random.default_rng(8).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
    salt = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def run(batches):
        for rows, block in text_blocks(batches):
            sizes, a, b, bands, signatures = [], [], [], [], []
            for values in shingle_sets(block, shingle):
                sizes.append(len(values))
                a.append(int(values.sum(dtype=np.uint64).astype(np.int64)))
                b.append(int(np.bitwise_xor.reduce(values * _SEEDS[0] >> np.uint64(1)).astype(np.int64)))
                if len(values):
                    signature = _signature(values)
                    keys = ((signature.reshape(BANDS, ROWS) * spread).sum(axis=1, dtype=np.uint64) ^ salt)
                    bands.append(keys.astype(np.int64))
                    # the first bits of minima and maxima are the same for all large sets, so they are mixed first
                    signatures.append((mix(signature) >> np.uint64(56)).astype(np.uint8).tobytes())
                else:
                    bands.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return run


def _confirm(shingle: int, percent: int):
    def run(batches):
        for batch in batches:
            for rows, left in text_blocks([batch], "text_a"):
                right = next(text_blocks([rows], "text_b", 1 << 62))[1]
                keep = []
                for x, y in zip(shingle_sets(left, shingle), shingle_sets(right, shingle)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket, doc_id, n_shingles, met``: the members of every bucket that ``met`` > 1 share."""
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    return materialize(members.join(shared, "bucket"), "near-buckets")


def _floor(percent: int) -> float:
    """Four standard deviations of the estimate below the wanted similarity."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5


def _candidates(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``a, b, likeness``: pairs of documents in a common bucket, one of them
    among the bucket's central members, whose signatures don't rule out a link."""
    central = members.groupBy("doc_id").agg(F.sum("met").alias("weight"))
    by_weight = Window.partitionBy("bucket").orderBy(F.desc("weight"), "doc_id")
    centres = (members.join(central, "doc_id").withColumn("rank", F.row_number().over(by_weight))
               .where(F.col("rank") <= CENTRES).select("bucket", F.col("doc_id").alias("centre")))
    pairs = (members.join(centres, "bucket").where("doc_id != centre")
             .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())
    sketch = classes.select("doc_id", "n_shingles", "signature")
    sides = [sketch.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                           F.col("signature").alias(f"s_{s}")) for s in "ab"]
    pairs = (pairs.join(sides[0], "a").join(sides[1], "b")
             .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    return pairs.mapInArrow(_alike(_floor(percent)), "a long, b long, likeness int")


def _alike(floor: float):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
                    for c in ("s_a", "s_b"))
            same = (x == y).sum(axis=1)
            out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(same, pa.int32())],
                                             names=["a", "b", "likeness"])
            yield out.filter(pa.array(same >= floor * x.shape[1]))
    return run


_MEMBER = ("bucket long, row long, column long, outer boolean, doc_id long, top long, n_shingles long, set_a long, "
           "bands array<long>, signature binary")


def _far_links(members: DataFrame, names: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int,
               percent: int) -> DataFrame:
    """``a, b``: links in a common bucket between components, without a central
    member.  In each bucket the members outside its largest component meet all
    others, tile by tile: first their signatures, then the full sets of those
    that may be linked.  Only links that join two components leave a tile."""
    placed = (members.where(F.col("met") > CENTRES + 1).join(names.toDF("doc_id", "top"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("top", "doc_id").alias("top"), "n_shingles"))
    parts = placed.groupBy("bucket", "top").agg(F.sum(F.col("n_shingles") + ROW_WEIGHT).alias("n"))
    tiles = lambda weight: F.ceil(weight / TILE_WEIGHT)
    mixed = (parts.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "top")).alias("main"))
             .where("all > main.n").select("bucket", F.col("main.top").alias("main"), tiles(F.col("all")).alias("columns"),
                                           tiles(F.col("all") - F.col("main.n")).alias("rows")))
    sketch = classes.select("doc_id", "n_shingles", "set_a", "bands", "signature")
    placed = materialize(placed.drop("n_shingles").join(mixed, "bucket").join(sketch, "doc_id"), "near-apart")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    about = ["doc_id", "top", "n_shingles", "set_a", "bands", "signature"]
    outer = placed.where("top != main").select("bucket", own("rows").alias("row"), every("columns").alias("column"),
                                               F.lit(True).alias("outer"), *about)
    inner = placed.select("bucket", every("rows").alias("row"), own("columns").alias("column"),
                          F.lit(False).alias("outer"), *about)
    tile = ["bucket", "row", "column"]
    close = materialize(outer.union(inner).groupBy(*tile).applyInArrow(_close_members(percent), _MEMBER), "near-close")
    sets = (texts.join(close.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(_sets(shingle), "doc_id long, set_a long, shingles binary"))
    return (close.join(sets, ["doc_id", "set_a"]).groupBy(*tile)
            .applyInArrow(_tile_links(percent), "a long, b long").distinct())


def _sets(shingle: int):
    def run(batches):
        for rows, block in text_blocks(batches):
            sets = shingle_sets(block, shingle)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([int(v.sum(dtype=np.uint64).astype(np.int64)) for v in sets], pa.int64()),
                 pa.array([v.tobytes() for v in sets], pa.binary())], names=["doc_id", "set_a", "shingles"])
    return run


def _meetings(x: pa.Table, y: pa.Table, percent: int):
    """Row numbers ``i, j`` of members of two components that may be linked.  A
    pair with several common buckets meets in the first of them only."""
    column = lambda t, c: t.column(c).to_numpy()
    bands = [column(t, "bands") for t in (x, y)]
    bands = [np.stack(b) if len(b) else np.zeros((0, BANDS), dtype=np.int64) for b in bands]
    signatures = [np.frombuffer(b"".join(t.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS)
                  for t in (x, y)]
    (tops, others), (n, m) = ([column(t, c) for t in (x, y)] for c in ("top", "n_shingles"))
    for at in range(0, len(x), 64):
        some = slice(at, at + 64)
        fits = ((tops[some, None] != others)
                & (100 * np.minimum(n[some, None], m) >= percent * np.maximum(n[some, None], m)))
        for k in range(int(np.argmax(bands[0][0] == x.column("bucket")[0].as_py()))):
            fits &= bands[0][some, k, None] != bands[1][:, k]
        i, j = np.nonzero(fits)
        alike = (signatures[0][i + at] == signatures[1][j]).sum(axis=1) >= _floor(percent) * BANDS * ROWS
        yield i[alike] + at, j[alike]


def _halves(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile.column("outer")), tile.filter(pc.invert(tile.column("outer")))


def _close_members(percent: int):
    def run(tile: pa.Table) -> pa.Table:
        x, y = _halves(tile)
        met = list(_meetings(x, y, percent))
        if not met:
            return tile.slice(0, 0)
        i, j = (np.unique(np.concatenate(side)) for side in zip(*met))
        return pa.concat_tables([x.take(i), y.take(j)])
    return run


def _tile_links(percent: int):
    def run(tile: pa.Table) -> pa.Table:
        x, y = _halves(tile)
        raw = [np.frombuffer(v.as_py(), dtype=np.uint64) for t in (x, y) for v in t.column("shingles")]
        _, codes = np.unique(np.concatenate(raw), return_inverse=True)
        sets = np.split(codes, np.cumsum([len(v) for v in raw])[:-1])
        here, links = np.zeros(len(codes), dtype=bool), []
        ids = [t.column("doc_id").to_pylist() for t in (x, y)]
        names, tops = np.unique(np.concatenate([t.column("top").to_numpy() for t in (x, y)]), return_inverse=True)
        tops, others = tops[:len(x)], tops[len(x):]
        group = np.arange(len(names))  # components joined so far in this tile
        for i, j in _meetings(x, y, percent):
            for a in np.unique(i):
                near = j[i == a]
                near = near[group[others[near]] != group[tops[a]]]
                if not len(near):
                    continue
                here[sets[a]] = True
                found = [sets[len(x) + b] for b in near]
                sizes = np.array([len(v) for v in found])
                both = np.add.reduceat(here[np.concatenate(found)].astype(np.int64), np.cumsum(sizes) - sizes)
                here[sets[a]] = False
                for b in near[100 * both >= percent * (len(sets[a]) + sizes - both)]:
                    if group[others[b]] != group[tops[a]]:
                        group[group == group[others[b]]] = group[tops[a]]
                        links.append((ids[0][a], ids[1][b]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when the shared part of their sets of ``shingle``-word
    shingles is at least ``percent`` of the union; A-Z count as a-z.  A text
    with fewer words is one shingle; an empty or null text has none and is
    linked with nothing.  ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document of that id.  Rows that repeat an id are
    returned as often as they occur; a row without an id is kept, alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = materialize(texts.mapInArrow(_sketch(shingle), _SKETCH), "near-sketch")

    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    # one row per distinct set; an id that occurs with several texts has several
    classes = materialize(
        filled.join(first.withColumnRenamed("first_id", "doc_id"), [*same_set, "doc_id"])
        .dropDuplicates([*same_set, "doc_id"]), "near-classes")
    members = _buckets(classes)
    pairs = materialize(_candidates(members, classes, percent), "near-pairs")

    best = (pairs.select("a", "b", "likeness").union(pairs.select("b", "a", "likeness"))
            .groupBy("a").agg(F.max_by("b", F.struct("likeness", -F.col("b"))).alias("b")))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_linked(best, texts, shingle, percent), "near-links")
    names = connected_components(links)
    apart = (pairs.join(best, ["a", "b"], "left_anti")
             .join(names.toDF("a", "top_a"), "a", "left").join(names.toDF("b", "top_b"), "b", "left")
             .where("not coalesce(top_a = top_b, false)").select("a", "b"))
    # what is joined already goes on as one link per node, which takes few rounds to join again
    names = connected_components(names.toDF("a", "b").union(_linked(apart, texts, shingle, percent)))
    links = names.toDF("a", "b").union(_far_links(members, names, classes, texts, shingle, percent))

    # ids that share a set, or one id with several sets, belong together as well
    ties = filled.join(first, same_set).select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    names = connected_components(links.union(ties)).toDF("doc_id", "top")
    out = sketch.select("doc_id", "n_shingles").join(names, "doc_id", "left")
    top = F.coalesce("top", "doc_id")
    return out.select("doc_id", "n_shingles", top.alias("component_id"),
                      F.coalesce(top == F.col("doc_id"), F.lit(True)).alias("kept"))


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(a, "a").join(b, "b").mapInArrow(_confirm(shingle, percent), "a long, b long")
