"""Two-dimensional maps of vectors on which neighbours stay neighbours.

A map of many vectors is drawn from the coarse to the fine.  Some vectors, a fixed
share of all, are drawn first, by the same method if they are still many.  Every vector
then belongs to the nearest of these, and each such group is drawn on its own with
t-SNE, inside a circle around its centre that no other group's circle touches.  So each
task draws a bounded number of vectors, however large the table is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import norm
from ..session import materialize, ship_package
from .retrieval import block_topk

STEPS = 250


def _squared_distances(points: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)
    return np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)


def _affinities(points: np.ndarray, neighbours: float) -> np.ndarray:
    """How much each point is drawn to each other one: a normal density, as wide as it
    takes to reach about ``neighbours`` others, averaged over both directions."""
    far = _squared_distances(points)
    np.fill_diagonal(far, np.inf)
    far -= far.min(axis=1, keepdims=True)
    typical = np.maximum(np.median(far, axis=1), 1e-300)
    low, high = 1e-6 / typical, 1e9 / typical
    for _ in range(50):
        sharpness = np.sqrt(low * high)
        share = np.exp(-far * sharpness[:, None])
        share /= share.sum(axis=1, keepdims=True)
        entropy = -(share * np.log(np.maximum(share, 1e-300))).sum(axis=1)
        wide = entropy > np.log(neighbours)
        low, high = np.where(wide, sharpness, low), np.where(wide, high, sharpness)
    return (share + share.T) / (2 * len(points))


def draw(points: np.ndarray, neighbours: int = 20) -> np.ndarray:
    """Places of distinct points by t-SNE, started from their principal plane, so that
    equal input gives equal maps.  A dozen points or fewer stay on that plane."""
    centred = points - points.mean(axis=0)
    centred = centred / max(np.abs(centred).max(), 1e-300)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    places = np.zeros((len(points), 2))
    places[:, :len(axes)] = centred @ axes.T
    if len(points) <= 12:
        return places
    pull = _affinities(centred, min(neighbours, len(points) / 4))
    places *= 0.01 / places.std()
    speed, rate = np.zeros_like(places), max(len(points) / 12, 10)
    for step in range(STEPS):
        early = step < STEPS * 0.4  # groups form first, under a stronger pull
        near = 1 / (1 + _squared_distances(places))
        np.fill_diagonal(near, 0)
        force = (pull * (12 if early else 1) - near / near.sum()) * near
        speed = speed * (0.5 if early else 0.8) - 4 * rate * (force.sum(axis=1)[:, None] * places - force @ places)
        places = places + speed
    return places


def _draw_group(group: pd.DataFrame) -> pd.DataFrame:
    """Places within the unit circle, and the radius of the free circle around each."""
    points, which = np.unique(np.stack(group["vec"]).astype(np.float64), axis=0, return_inverse=True)
    places, room = np.zeros((1, 2)), np.ones(1)
    if len(points) > 1:
        places = draw(points)
        places -= places.mean(axis=0)
        places /= max(np.sqrt((places ** 2).sum(axis=1)).max(), 1e-300)
        gaps = np.hypot(*(places[:, None] - places).transpose(2, 0, 1))
        gaps[gaps == 0] = np.inf
        room = np.minimum(gaps.min(axis=1) / 2, 1)
    which = which.ravel()
    return pd.DataFrame({"id": group["id"].to_numpy(), "centre": group["centre"].to_numpy(),
                         "x": places[which, 0], "y": places[which, 1], "room": room[which]})


def _nearest(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """``id, centre``: the centre at the smallest Euclidean distance from each row.  It has
    the largest dot product less half its own square, which one more component adds."""
    def side(vectors: DataFrame, last) -> DataFrame:
        longer = vectors.select("id", F.lit("").alias("model_id"), F.concat("vec", F.array(last)).alias("vec"))
        return longer.withColumn("norm", norm("vec"))
    half_square = -F.pow(norm("vec"), 2) / 2
    found = block_topk(side(rows, F.lit(1.0)).withColumn("scale", F.lit(1.0)), side(centres, half_square), 1, "scaled_dot")
    return found.select(F.col("left_id").alias("id"), F.col("right_id").alias("centre"))


def _map(rows: DataFrame, share: int, most: int, level: int = 0) -> DataFrame:
    """``id, x, y, room`` of ``id, vec``.  Each level deals ids by another hash: by that of
    the level before, all of its centres would be centres again."""
    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit(level)), n)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, centre {rows.schema['id'].dataType.simpleString()}, x double, y double, room double"
    if rows.limit(most + 1).count() <= most:
        whole = rows.withColumn("centre", F.lit(None).cast(rows.schema["id"].dataType))
        return whole.groupBy("centre").applyInPandas(_draw_group, schema).drop("centre")
    distinct = rows.groupBy("vec").agg(F.min("id").alias("id"))
    spread = lambda one_in: distinct.where(dealt(F.lit(one_in)) == 0)
    one_in = share
    while one_in > 1 and spread(one_in).limit(4).count() < 4:  # small tables may have few by chance
        one_in //= 2
    centres = materialize(spread(one_in), "map-centres")
    drawn = _map(centres, share, most, level + 1).select(F.col("id").alias("centre"), F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("room").alias("around"))
    members = materialize(rows.join(_nearest(rows, centres), "id"), "map-members")
    parts = members.groupBy("centre").agg(F.ceil(F.count("*") / most).alias("parts"))  # a crowded group is drawn in parts, one over another
    tasks = members.count() // (4 * most) + 8  # drawing takes seconds a group, so few groups share a task, however small they are
    placed = (members.join(parts, "centre").withColumn("part", dealt(F.col("parts")))
              .repartition(tasks, "centre", "part").groupBy("centre", "part").applyInPandas(_draw_group, schema))
    at = lambda c: (F.col(f"c{c}") + F.col("around") * F.col(c)).alias(c)
    return placed.join(drawn, "centre").select("id", at("x"), at("y"), (F.col("around") * F.col("room")).alias("room"))


def map_vectors(vectors: DataFrame, key: str = "vector_id", share: int = 250, most: int = 1000) -> DataFrame:
    """``key, x, y``: a place for every vector.  Equal vectors of a group share one.

    One distinct vector in ``share`` becomes the centre of a group, and a task draws
    about ``most`` vectors at once.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(vectors.select(F.col(key).alias("id"), F.col("embedding").cast("array<double>").alias("vec")), "map-vectors")
    return _map(rows, share, most).select(F.col("id").alias(key), "x", "y")
