"""Nearest neighbours by a forest of random-projection trees.

Each tree splits the vectors by the plane half-way between two centres, which start
from two random vectors, until a leaf holds few.  A query goes down all trees through one
priority queue: the next branch taken, in whichever tree, is the one whose
border lies nearest the query.  The vectors in the leaves it reaches are then
ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.session import materialize

SAMPLE_ROWS = 50_000  # vectors that the trees are grown on, about
TREES = 8
LEAF_ROWS = 64
RECALL = 0.95  # share of the true nearest vectors to find, measured on the sample
TRIAL_QUERIES = 100
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 256
CENTRE_ROWS = 200  # vectors that place a plane
CENTRE_STEPS = 8


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of nodes; a negative child ``c`` is the leaf ``-c - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_rows: np.ndarray  # expected rows of each leaf

    def leaves(self, vectors: np.ndarray, root: int) -> np.ndarray:
        """Leaf of each vector in the tree below ``root``."""
        at = np.full(len(vectors), root)
        inside = np.flatnonzero(at >= 0)
        while len(inside):
            node = at[inside]
            above = np.einsum("ij,ij->i", vectors[inside], self.normals[node]) > self.offsets[node]
            at[inside] = self.children[node, above.astype(int)]
            inside = inside[at[inside] >= 0]
        return -at - 1

    def search(self, query: np.ndarray, rows: float) -> list[int]:
        """Leaves nearest to the query that hold ``rows`` vectors together, or all leaves."""
        queue, found = [(-np.inf, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and rows > 0:
            border, at = heapq.heappop(queue)
            while at >= 0:
                side = float(self.normals[at] @ query - self.offsets[at])
                heapq.heappush(queue, (max(border, abs(side)), int(self.children[at, int(side <= 0)])))
                at = int(self.children[at, int(side > 0)])
            found.append(-at - 1)
            rows -= self.leaf_rows[-at - 1]
        return found


def grow_forest(sample: np.ndarray, total: int, seed: int = 5) -> Forest:
    """Trees over unit vectors that stand for ``total`` ones."""
    rng, scale = np.random.default_rng(seed), total / max(1, len(sample))
    normals, offsets, children, roots, sizes = [], [], [], [], []
    for _ in range(TREES):
        todo = [(np.arange(len(sample)), None, 0)]
        while todo:
            rows, parent, side = todo.pop()
            above = None
            if len(rows) * scale > LEAF_ROWS and len(rows) > 3:
                for _ in range(5):  # a plane that leaves one side almost empty is drawn anew
                    near = sample[rng.choice(rows, min(len(rows), CENTRE_ROWS), replace=False)]
                    one, other = near[0], near[1]
                    for _ in range(CENTRE_STEPS):
                        nearer = near @ (one - other) > (one + other) @ (one - other) / 2
                        if nearer.all() or not nearer.any():
                            break
                        one, other = near[nearer].mean(axis=0), near[~nearer].mean(axis=0)
                    normal = one - other
                    if not (length := np.linalg.norm(normal)):
                        continue
                    offset = float((one + other) @ normal / 2 / length)
                    above = sample[rows] @ (normal / length) > offset
                    if 0.05 < above.mean() < 0.95:
                        break
            if above is None or above.all() or not above.any():
                at = -len(sizes) - 1
                sizes.append(max(1.0, len(rows) * scale))
            else:
                at = len(normals)
                normals.append(normal / length)
                offsets.append(offset)
                children.append([0, 0])
                todo += [(rows[~above], at, 0), (rows[above], at, 1)]
            if parent is None:
                roots.append(at)
            else:
                children[parent][side] = at
    return Forest(np.array(normals, np.float32).reshape(len(normals), sample.shape[1]), np.array(offsets),
                  np.array(children, np.int64).reshape(-1, 2), roots, np.array(sizes))


def search_share(forest: Forest, sample: np.ndarray, total: int, k: int) -> float:
    """Part of all vectors that a search must meet, repeats included, to reach ``RECALL``.

    Found by searching for some vectors of the sample and comparing with all of it.
    Clustered vectors need a small part; vectors without structure a large one.
    """
    trial = sample[:TRIAL_QUERIES]
    exact = trial @ sample.T
    exact[np.arange(len(trial)), np.arange(len(trial))] = -2
    least = -np.partition(-exact, min(k, len(sample)) - 1, axis=1)[:, min(k, len(sample)) - 1]
    leaf_of = np.stack([forest.leaves(sample, root) for root in forest.roots])
    for share in (0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 1.2, 1.6, 2.4):
        found = 0
        for query, scores, border in zip(trial, exact, least):
            near = np.flatnonzero(scores >= border)[:k]
            found += np.isin(leaf_of[:, near], forest.search(query, share * total)).any(axis=0).sum()
        if found >= RECALL * k * len(trial):
            return share
    return float(len(forest.roots))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def cosines(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    some, others = some.astype(np.float64), others.astype(np.float64)
    lengths = np.sqrt((some * some).sum(axis=1)) * np.sqrt((others * others).sum(axis=1))
    return (some * others).sum(axis=1) / lengths


def _nearest_per_query(queries: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best distinct keys of each query."""
    order = np.lexsort((keys, -scores, queries))
    queries, keys, scores = queries[order], keys[order], scores[order]
    new = np.append(True, (queries[1:] != queries[:-1]) | (keys[1:] != keys[:-1]))
    queries, keys, scores = queries[new], keys[new], scores[new]
    starts = np.flatnonzero(np.append(True, queries[1:] != queries[:-1]))
    place = np.arange(len(queries)) - np.repeat(starts, np.diff(np.append(starts, len(queries))))
    return queries[place < k], keys[place < k], scores[place < k]


def _nearest_of_block(asked: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray,
                      k: int) -> tuple[np.ndarray, ...]:
    """(query, key, cosine) of the ``k`` nearest of a block to each of some queries.

    A matrix product finds them; those, and any as near within rounding, are
    then measured one by one.
    """
    queries, vectors = queries.reshape(len(asked), -1), vectors.reshape(len(keys), -1)
    rough = _unit(queries).astype(np.float64) @ _unit(vectors).astype(np.float64).T
    least = -np.partition(-rough, min(k, len(keys)) - 1, axis=1)[:, min(k, len(keys)) - 1]
    i, j = np.nonzero(rough >= least[:, None] - 1e-6)
    return _nearest_per_query(asked[i], keys[j], cosines(queries[i], vectors[j]), k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of largest cosine for every query row, itself left out.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score; equal scores rank by vec_id.  Vectors without a direction
    take no part.  Equal vectors are searched for and compared once, and
    only their ``k + 1`` smallest ids can be among the nearest.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(
        rows.withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.min("vec_id").alias("key"), F.array_sort(F.collect_set("vec_id")).alias("ids")),
        "vectors")
    queries = rows.where(is_query).join(distinct.select("embedding", "key"), "embedding") \
        .select(F.col("vec_id").alias("query_id"), "key").distinct()
    total = distinct.count()
    if not total:
        return distinct.select(F.col("key").alias("query_id"), F.lit(1).alias("rank"), F.col("key").alias("vec_id"),
                               F.lit(0.0).alias("score"))
    drawn = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))
    sample = distinct.where(drawn).select("embedding").toArrow()["embedding"].to_pylist()
    sample = np.array(sample or [distinct.first().embedding], np.float32)
    grown = grow_forest(_unit(sample), total)
    reach = max(20.0 * k * TREES, total * search_share(grown, _unit(sample), total, k))
    forest = vectors.sparkSession.sparkContext.broadcast(grown)

    def index(rows: Iterator[tuple]) -> Iterator[tuple]:
        trees = forest.value
        while held := list(islice(rows, BLOCK_ROWS)):
            keys, table = np.array([r[0] for r in held], np.int64), np.array([r[1] for r in held], np.float32)
            units = _unit(table)
            for root in trees.roots:
                leaf = trees.leaves(units, root)
                order = np.argsort(leaf, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                    yield int(leaf[own[0]]), keys[own].tobytes(), table[own].tobytes()

    def probe(rows: Iterator[tuple]) -> Iterator[tuple]:
        trees = forest.value
        while held := list(islice(rows, BLOCK_ROWS)):
            keys, table = np.array([r[0] for r in held], np.int64), np.array([r[1] for r in held], np.float32)
            asking: dict[int, list[int]] = {}
            for i, unit in enumerate(_unit(table)):
                for leaf in trees.search(unit, reach):
                    asking.setdefault(leaf, []).append(i)
            for leaf, own in asking.items():
                yield leaf, keys[own].tobytes(), table[own].tobytes()

    def rank(rows: Iterator[tuple]) -> Iterator[tuple]:
        best, held = [], 0
        for asked, queries, keys, table in rows:
            found = _nearest_of_block(*(np.frombuffer(x, t) for x, t in (
                (asked, np.int64), (queries, np.float32), (keys, np.int64), (table, np.float32))), k + 1)
            best.append(found)
            held += len(found[0])
            if held > 500_000:
                best = [_nearest_per_query(*map(np.concatenate, zip(*best)), k + 1)]
                held = len(best[0][0])
                if held > 250_000:
                    yield from zip(*(x.tolist() for x in best[0]))
                    best, held = [], 0
        if best:
            yield from zip(*(x.tolist() for x in _nearest_per_query(*map(np.concatenate, zip(*best)), k + 1)))

    searched = distinct.select("key", "embedding").join(queries.select("key").distinct(), "key", "left_semi")
    # Fewer, fuller partitions make fewer blocks to join; neither needs a shuffle.
    searched = searched.coalesce(-(-searched.count() // BLOCK_QUERIES) or 1)
    indexed = map_rows(distinct.select("key", "embedding").coalesce(-(-total // BLOCK_ROWS)), index, "leaf int, keys binary, vectors binary")
    probes = map_rows(searched, probe, "leaf int, asked binary, queries binary")
    met = probes.join(indexed, "leaf").select("asked", "queries", "keys", "vectors")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    near = (map_rows(met, rank, "query long, key long, score double").distinct()
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .join(distinct.select("key", "ids"), "key")
            .select("query", "score", F.explode("ids").alias("vec_id")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(near.withColumnRenamed("query", "key"), "key").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
