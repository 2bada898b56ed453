"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two texts are linked when their sets of n-grams overlap enough.  If all sets are
put in one order, rare n-grams first, two such sets must already share an
n-gram in a short prefix; and if the prefixes are longer by one, they
must share one more.  Each document takes the length that costs least by the
estimated frequency of its n-grams (adaptive multi-match prefixes), and a
pair is compared in full only if it shares as many as the shorter one asks for.

Copies don't multiply the work.  Documents with equal sets become one node.
Of documents that share an n-gram, each is first compared with the most typical
of them, which joins nearly all copies of a text.  After that only pairs whose
components still differ are compared, so groups aren't expanded into all
pairs, and yet no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.llm.rows import map_rows
from aerowx.llm.shingles import Shingler, Similarity, linked_pairs
from aerowx.session import materialize

SKETCH_BITS = 20  # 4 MB of counters, for any corpus
MOST_MATCHES = 8  # longest extension of a prefix
COMPARISON = 8.0  # cost of a full comparison, in rows of the prefix table
PARTITIONS_PER_SKETCH = 16


def _frequency_sketch(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """How many documents hold the n-grams of each of 2**20 hash classes.

    Its size doesn't depend on the corpus.  It decides the order of n-grams
    and the length of prefixes, so it affects the cost of the join only.
    """
    part = 1 << 12

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingles, counts = Shingler(rule.words), np.zeros(1 << SKETCH_BITS, np.int64)
        held, size = [], 0
        for (text,) in rows:
            held.append(shingles(text) >> np.uint64(64 - SKETCH_BITS))
            size += len(held[-1])
            if size > 1 << 18:
                counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts))
                held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts))
        if counts.any():
            for i in range(0, len(counts), part):
                yield i, counts[i:i + part]

    texts = docs.select("text")
    tasks = max(4 * docs.sparkSession.sparkContext.defaultParallelism,
                texts.rdd.getNumPartitions() // PARTITIONS_PER_SKETCH)  # each sends one sketch
    sketches = map_rows(texts.coalesce(tasks), count, "first int, counts array<long>")
    sums = (sketches.select("first", F.posexplode("counts").alias("at", "n"))
            .groupBy((F.col("first") + F.col("at")).alias("slot")).agg(F.sum("n").alias("n")).toArrow().to_pandas())
    sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
    sketch[sums.slot.to_numpy()] = np.minimum(sums.n.to_numpy(), (1 << 32) - 1)
    return sketch


def choose_prefix(estimates: np.ndarray, overlap: int) -> tuple[int, int]:
    """Matches to ask for, and the length of the prefix that guarantees them.

    ``estimates`` are the frequencies of the set's n-grams in their order.  A
    longer prefix costs the rows of its further n-grams and spares comparisons.
    """
    start = len(estimates) - overlap
    most = min(MOST_MATCHES, overlap)
    met = np.cumsum(estimates[:start + most])[start:]
    matches = int((met * (1 + COMPARISON / np.arange(1, most + 1))).argmin()) + 1
    return matches, start + matches


def prefix_table(docs: DataFrame, rule: Similarity) -> DataFrame:
    """doc_id, size, a 128-bit digest of the n-gram set, matches asked for, and the prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequency_sketch(docs, rule))

    def prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingles, sketch = Shingler(rule.words), shared.value
        usual = float(np.median(sketch))  # what chance alone puts into a class
        for doc_id, text in rows:
            grams = shingles(text)
            if not len(grams):
                yield doc_id, 0, None, None, None
                continue
            counts = sketch[grams >> np.uint64(64 - SKETCH_BITS)]
            order = np.lexsort((grams, counts))
            matches, length = choose_prefix(np.maximum(1.0, counts[order] - usual), rule.least_overlap(len(grams)))
            yield (doc_id, len(grams), xxhash.xxh3_128_digest(grams.tobytes()), matches,
                   grams[order[:length]].view(np.int64))

    return map_rows(docs.select("doc_id", "text"), prefixes,
                    "doc_id long, size long, digest binary, matches int, prefix array<long>")


def shared_grams(nodes: DataFrame) -> DataFrame:
    """gram, node, size, rest and centre for the n-grams that the prefixes of several nodes hold.

    ``rest`` counts a node's n-grams from this one on.  ``centre`` is the node (with
    its size and rest) that has the fewest rare n-grams before this one, so it is nearest
    to what all have in common.  Most n-grams have one node only, so each row is
    shuffled once, without its centre, and those are dropped before centres are sought.
    """
    grams = nodes.select("node", "size", F.posexplode("prefix").alias("place", "gram")) \
        .select("gram", "node", "size", (F.col("size") - F.col("place")).alias("rest"))
    same = Window.partitionBy("gram")
    centre = F.struct((F.col("rest") / F.col("size")).alias("share"), -F.col("node"), "node", "size", "rest")
    return (grams.repartition("gram").withColumn("n", F.count("*").over(same)).where("n > 1").drop("n")
            .withColumn("centre", F.max(centre).over(same)))


def _may_link(rule: Similarity) -> str:
    """Whether two sets can be linked if the given n-gram is the first that they share.

    ``rest`` counts a set's n-grams from that one on, and bounds the overlap.
    """
    p = rule.percent
    return (f"100 * least(size_a, size_b) >= {p} * greatest(size_a, size_b) "
            f"and {100 + p} * least(rest_a, rest_b) >= {p} * (size_a + size_b)")


def _enough(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) that share as many n-grams of their prefixes as the shorter one asks for."""
    sides = pairs.select("a", "b").distinct()
    for name in ("a", "b"):
        sides = sides.join(nodes.select(F.col("node").alias(name), F.col("matches").alias(f"matches_{name}"),
                                        F.col("prefix").alias(f"prefix_{name}")), name)
    return sides.where("size(array_intersect(prefix_a, prefix_b)) >= least(matches_a, matches_b)").select("a", "b")


def _side(rows: DataFrame, name: str) -> DataFrame:
    """The columns of ``rows`` under names that end in ``name``; ``gram`` stays."""
    return rows.select("gram", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "gram"])


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Component of every document among all links between whole texts.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that is
    reachable by links.  A document without words (NULL text too) is linked with
    nothing.  Repeated rows are copies of each other.
    """
    table = materialize(prefix_table(docs, rule), "prefixes")
    nodes = materialize(table.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("matches").alias("matches"),
        F.first("prefix").alias("prefix")), "gram-nodes")
    met = materialize(shared_grams(nodes), "shared-grams")

    centred = met.select("node", "centre.node", *[F.col(c).alias(f"{c}_a") for c in ("size", "rest")],
                         *[F.col(f"centre.{c}").alias(f"{c}_b") for c in ("size", "rest")]).toDF(
        "one", "other", "size_a", "rest_a", "size_b", "rest_b")
    pairs = centred.where("one != other").where(_may_link(rule)).select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    links = linked_pairs(_enough(pairs, nodes), docs, rule)
    groups = connected_components(links)

    placed = met.drop("centre").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low != high").select("gram")
    open_ = materialize(placed.join(mixed, "gram"), "open-grams")
    held = open_.groupBy("gram", "component", "size").agg(F.max("rest").alias("rest"))
    apart = _side(held, "a").join(_side(held, "b"), "gram").where("component_a < component_b").where(_may_link(rule)) \
        .drop("rest_a", "rest_b")
    across = (apart.join(_side(open_, "a"), ["gram", "component_a", "size_a"])
              .join(_side(open_, "b"), ["gram", "component_b", "size_b"]).where(_may_link(rule))
              .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))
    late = linked_pairs(_enough(across, nodes), docs, rule)
    if not late.isEmpty():
        groups = connected_components(links.union(late))

    first = nodes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return table.join(first, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
