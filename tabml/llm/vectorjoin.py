"""Near-duplicate vectors by an exact range join on cosine similarity.

On unit vectors a cosine bound is a distance bound, so a metric join applies.
Pivots split the vectors into cells by the nearest pivot. The triangle
inequality tells which vectors of other cells can lie within the distance of a
cell's vectors; only those are copied into it. Cells are compared on their own,
in blocks of bounded size, and no pair within the bound is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.components import connected_components
from tabml.session import ensure_checkpoint_dir

#: Allowance for rounding in the single-precision product; closer calls are decided in double precision.
MARGIN = 1e-5
#: Components of the vectors in a block, unless its size is given.
COMPONENTS = 1 << 20
#: Pairs whose cosine is worked out at a time.
PAIRS = 1 << 23


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(vector: str) -> F.Column:
    """True for vectors with a direction: all components finite and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near(left: np.ndarray, right: np.ndarray, right_single: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors, left and right, whose cosine is at least ``bound`` in double precision.

    The product of all pairs is taken in single precision and read once; only
    pairs near the bound or above it are looked at again.
    """
    cosine = (left.astype(np.float32) @ right_single.T).ravel()
    found = np.flatnonzero(cosine >= np.float32(bound - MARGIN))
    i, j = np.divmod(found, len(right))
    keep, close = np.ones(len(found), bool), np.flatnonzero(cosine[found] <= np.float32(bound + MARGIN))
    keep[close] = np.einsum("ij,ij->i", left[i[close]], right[j[close]]) >= bound
    return i[keep], j[keep]


class Forest:
    """Nodes joined by links, of which only those are kept that join two trees."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def _root(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def join(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        """The links from a to b that are needed to connect whatever all of them connect.

        Each round tries one link of every node on either side, so a group in
        which all are linked with all is settled by the first.
        """
        kept = []
        while len(a):
            tried = np.unique(np.concatenate([np.unique(side, return_index=True)[1] for side in (a, b)]))
            for x, y in zip(a[tried].tolist(), b[tried].tolist(), strict=True):
                roots = self._root(x), self._root(y)
                if roots[0] != roots[1]:
                    self.parent[max(roots)] = min(roots)
                    kept.append((x, y))
            nodes = np.unique(np.concatenate([a, b]))
            tree = np.zeros(int(nodes[-1]) + 1, np.int64)
            tree[nodes] = [self._root(n) for n in nodes.tolist()]
            still = tree[a] != tree[b]
            a, b = a[still], b[still]
        return kept


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 block: int | None = None) -> DataFrame:
    """Each vector's key with ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine is at least ``cosine``; vectors of
    different length never do. Vectors that are null or zero or hold null or
    non-finite components link with nothing and are kept, as are those without a key. ``component_id`` is
    the smallest key reachable by links. Equal vectors are compared once, as
    one class. There is a pivot for about every ``block`` classes (by default as
    many as have a million components), so a task holds two blocks of vectors at
    most and returns fewer links than it has vectors. In many dimensions without clusters
    most vectors lie near every boundary, and the join then compares them all.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(key).alias("id"), F.when(F.col(key).isNotNull(), F.col(vector).cast("array<double>")).alias("v"))
    classes = rows.where(comparable("v")).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    found = _compare(classes, cosine, block).checkpoint()
    counts = found.where("other is null").groupBy("id").agg((F.sum("near") - 1).alias("n_links"))
    parts = connected_components(found.where("other is not null"), "id", "other")
    known = classes.join(counts, "id").join(parts, F.col("id") == F.col("node"), "left").select(
        "v", "n_links", F.coalesce("component", "id").alias("component"))
    return rows.join(known, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def _compare(classes: DataFrame, cosine: float, block: int | None) -> DataFrame:
    """Rows (id, near, null) with the vectors near a class, copies counted, and rows (id, null, other) with spanning links."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    pivots, sizes = {}, {r[0]: r[1] for r in classes.groupBy(F.size("v")).count().collect()}
    block = block or COMPONENTS // max(sizes, default=1) + 1
    for length, count in sizes.items():
        chosen = classes.where(F.size("v") == length).orderBy(F.xxhash64(F.lit("pivot"), "id")).limit(-(-count // block))
        pivots[length] = unit_rows(chosen.toPandas()["v"])
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def cells(batches):
        """Each vector's nearest pivot, and the cells whose vectors it may lie near."""
        for frame in batches:
            for length, part in frame.groupby(frame["v"].map(len)):
                units, own = unit_rows(part["v"]), shared.value[length]
                far = np.sqrt(np.maximum(0, 2 - 2 * units @ own.T))
                home = far.argmin(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * own @ own.T))[home]
                # Distance to the border between two cells, a lower bound for every vector beyond it.
                border = (far**2 - far[np.arange(len(home)), home][:, None] ** 2) / np.maximum(2 * apart, 1e-12)
                close = (border <= reach) | (apart == 0)
                yield part.assign(length=length, home=home, cells=[np.flatnonzero(c) for c in close])

    placed = classes.mapInPandas(cells, "v array<double>, id long, copies long, length int, home int, cells array<int>").checkpoint()
    members = placed.withColumn("cell", F.explode("cells"))
    homes = {(r.length, r.home): -(-r[2] // block) for r in placed.groupBy("length", "home").count().collect()}
    parts = {(r.length, r.cell): -(-r[2] // block) for r in members.groupBy("length", "cell").count().collect()}
    grid = classes.sparkSession.createDataFrame(
        [(*cell, n, parts[cell]) for cell, n in homes.items()], "length int, cell int, n_home int, n_member int")
    asked = placed.withColumnRenamed("home", "cell").join(F.broadcast(grid), ["length", "cell"]).select(
        "length", "cell", F.pmod(F.xxhash64("id"), "n_home").alias("i"),
        F.explode(F.expr("sequence(0L, n_member - 1L)")).alias("j"), F.lit(True).alias("asks"), "id", "copies", "v")
    asked_of = members.join(F.broadcast(grid), ["length", "cell"]).select(
        "length", "cell", F.explode(F.expr("sequence(0L, n_home - 1L)")).alias("i"),
        F.pmod(F.xxhash64("id"), "n_member").alias("j"), F.lit(False).alias("asks"), "id", "copies", "v")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["asks"]], group[~group["asks"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "near": [], "other": []}, dtype="Int64")
        ids, places = np.unique(np.concatenate([left["id"], right["id"]]), return_inverse=True)
        own, others, copies = unit_rows(left["v"]), unit_rows(right["v"]), right["copies"].to_numpy()
        single, forest, counts, links = others.astype(np.float32), Forest(len(ids)), np.zeros(len(left), np.int64), []
        step = max(1, PAIRS // len(right))
        for k in range(0, len(left), step):
            i, j = near(own[k : k + step], others, single, cosine)
            counts[k : k + step] = np.bincount(i, copies[j], len(own[k : k + step]))
            links += forest.join(places[k + i], places[len(left) + j])
        ends = ids[np.array(links, np.int64).reshape(-1, 2)]
        return pd.concat([pd.DataFrame({"id": left["id"].to_numpy(), "near": counts, "other": None}),
                          pd.DataFrame({"id": ends[:, 0], "near": None, "other": ends[:, 1]})]).astype("Int64")

    return asked.unionByName(asked_of).groupBy("length", "cell", "i", "j").applyInPandas(compare, "id long, near long, other long")

