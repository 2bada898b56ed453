"""Near-duplicate documents by trees of selected minwise tokens (chosen paths).

The minwise token of a set under a random order is its smallest n-gram, so two sets
have the same one with a chance equal to their similarity.  A tree deals documents
by such tokens: each node selects two orders, and a document goes to the child of its
token under each.  Documents that are alike therefore stay together on some path with a high
chance, whatever the depth, while others part quickly.  A node that has become small, or
that its children can't divide because its documents are alike, is compared
exhaustively by 128-bit sketches.  Independent trees are repeated until a pair at
the threshold is met with the chance ``recall``; every candidate is then compared by its whole text.

Copies don't multiply the work.  Documents with equal sets become one.  A first
pass compares each document with the two of its node that it is likeliest linked with, which joins
most copies; the second compares only documents whose components still differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.llm.rows import map_rows
from aerowx.llm.shingles import PRIME, Shingler, Similarity, gram_sets, linked_pairs
from aerowx.session import materialize

SMALL = 1000  # documents of a node that are compared exhaustively
SKETCHED = 64  # tokens that give two bits each to the sketch
SPARE = 24  # tokens that nodes below the roots select from
SURE = 4.5  # standard deviations by which a sketch may understate a similarity


@dataclass(frozen=True)
class Forest:
    """Numbers of trees and of branches that let a linked pair meet with a given chance."""

    similarity: float = 0.8
    recall: float = 0.9999

    @property
    def branches(self) -> int:
        """Tokens that a node selects: a linked pair shares 1.5 of them or more."""
        return math.ceil(1.5 / self.similarity)

    @property
    def trees(self) -> int:
        """Trees by the chance that a pair shares a path of any length in one of them."""
        meets = 1.0
        for _ in range(1000):
            meets = 1 - (1 - self.similarity * meets) ** self.branches
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(max(1e-9, 1 - meets))))

    @property
    def roots(self) -> int:
        return self.trees * self.branches

    @property
    def differing_bits(self) -> int:
        """Most bits in which the sketches of a linked pair may differ."""
        apart = 1 - self.similarity
        return math.ceil(SKETCHED * apart + SURE * math.sqrt(SKETCHED * (1.5 * apart - apart * apart)))


def minwise_tokens(grams: np.ndarray, count: int) -> np.ndarray:
    """32-bit codes of a set's smallest n-gram under each of ``count`` orders."""
    factors = np.random.default_rng(count).integers(1 << 63, 1 << 64, count, np.uint64) | np.uint64(1)
    least = np.full(count, ~np.uint64(0))
    for at in range(0, len(grams), 4096):
        part = grams[at:at + 4096, None] * factors
        np.minimum(least, part.min(axis=0), out=least)
    return (((least ^ (least >> np.uint64(32))) * PRIME) >> np.uint64(32)).astype(np.uint32)


def summaries(docs: DataFrame, rule: Similarity, forest: Forest) -> DataFrame:
    """doc_id, size and digest of its n-gram set, its minwise tokens and the halves of its sketch."""
    count = max(SKETCHED, forest.roots + SPARE)

    def summarize(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingles = Shingler(rule.words)
        for doc_id, text in rows:
            grams = shingles(text)
            if not len(grams):
                yield doc_id, 0, None, None, None, None
                continue
            tokens = minwise_tokens(grams, count)
            bits = np.packbits(np.concatenate([tokens[:SKETCHED] & 1, tokens[:SKETCHED] >> 1 & 1]).astype(bool))
            yield (doc_id, len(grams), xxhash.xxh3_128_digest(grams.tobytes()), tokens.view(np.int32),
                   *bits.view(np.int64).tolist())

    return map_rows(docs.select("doc_id", "text"), summarize,
                    "doc_id long, size long, digest binary, tokens array<int>, left long, right long")


def _closed_nodes(sets: DataFrame, forest: Forest) -> DataFrame:
    """(path, n, node, size, left, right): every set in every node that isn't divided further.

    A node is divided while it is large and holds at most half of its
    parent; so it at least halves from level to level, which ends the loop.
    """
    what = ["node", "size", "left", "right"]
    rows = sets.select(*what, F.posexplode(F.slice("tokens", 1, forest.roots)).alias("at", "token"))
    rows = rows.select(F.xxhash64("at", "token").alias("path"), F.lit(sets.count()).alias("above"), *what)
    closed, branches = None, forest.branches
    while True:
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        level = materialize(rows.join(sizes, "path"), "paths")
        divided = (F.col("n") > SMALL) & (2 * F.col("n") <= F.col("above"))
        done = level.where(~divided).drop("above")
        closed = done if closed is None else closed.unionByName(done)
        level = level.where(divided)
        if level.isEmpty():
            return closed
        first = forest.roots + F.pmod("path", F.lit(SPARE // branches)).cast("int") * branches + 1
        rows = level.join(sets.select("node", "tokens"), "node").select(
            *what, "path", "n", F.posexplode(F.slice("tokens", first, F.lit(branches))).alias("at", "token")) \
            .select(F.xxhash64("path", "at", "token").alias("path"), F.col("n").alias("above"), *what)


def _similar(columns: list[np.ndarray], percent: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows (i, j) of the same group whose sizes and sketches allow a link, with their differing bits.

    Each row is compared with the next one of its group, then the one after, and so
    on, for all groups at once; every part that is given holds a row at most once as i and once as j.
    """
    group, size, left, right, component = columns
    left, right = left.view(np.uint64), right.view(np.uint64)
    ends = np.searchsorted(group, group, side="right")
    rows, step = np.arange(len(group)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        other = rows + step
        apart = np.bitwise_count(left[rows] ^ left[other]) + np.bitwise_count(right[rows] ^ right[other])
        a, b = size[rows], size[other]
        fits = (apart <= most) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) \
            & (component[rows] != component[other])
        if fits.any():
            yield rows[fits], other[fits], apart[fits].astype(np.int64)
        step += 1


def _likeliest(columns: list[np.ndarray], percent: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row two others: the most similar one before it, and the most central one that it may be linked with.

    Central is what is similar to many; copies of one text have that text in common, even where
    they have become too different from each other.
    """
    n = len(columns[0])
    central, nearest, before = np.zeros(n, np.int64), np.full(n, most + 1), np.arange(n)
    for i, j, apart in _similar(columns, percent, most):
        central[i] += most + 1 - apart
        central[j] += most + 1 - apart
        closer = apart < nearest[j]
        nearest[j[closer]], before[j[closer]] = apart[closer], i[closer]
    centre = np.arange(n)
    if central.any():
        for i, j, _ in _similar(columns, percent, most):
            for one, other in ((i, j), (j, i)):
                better = central[other] > central[centre[one]]
                centre[one[better]] = other[better]
    for other in (before, centre):
        found = np.flatnonzero(other != np.arange(n))
        yield found, other[found]


def _by_blocks(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply ``compare`` to whole blocks of nodes and the numbers of the blocks that their rows are in.

    A block holds some thousand rows; those that a batch cuts off are carried over to the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            block = np.stack([table[c].to_numpy() for c in ("path", "block", "visited")])
            new = np.append(True, (block[:, 1:] != block[:, :-1]).any(axis=0))
            last = int(np.flatnonzero(new)[-1])
            held = table.slice(last)
            if last:
                yield from compare(table.slice(0, last), np.cumsum(new[:last]))
        if held is not None:
            yield from compare(held, np.zeros(len(held), np.int64))

    keys = ["path", "block", "visited"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(run, schema)


def _columns(table: pa.Table, block: np.ndarray) -> list[np.ndarray]:
    return [block, *(table[c].to_numpy() for c in ("size", "left", "right", "component"))]


def _likely_pairs(closed: DataFrame, rule: Similarity, forest: Forest) -> DataFrame:
    """Distinct pairs (a, b): each set and those of its nodes that it is likeliest linked with."""
    percent, most = rule.percent, forest.differing_bits

    def compare(table: pa.Table, block: np.ndarray) -> Iterator[pa.RecordBatch]:
        node = table["node"].to_numpy()
        for i, j in _likeliest(_columns(table, block), percent, most):
            yield pa.RecordBatch.from_pydict({"a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j])})

    block = F.pmod(F.xxhash64("node", "path"), F.ceil(F.col("n") / SMALL))
    rows = closed.withColumns({"block": block, "visited": F.lit(0), "component": F.col("node")})
    return _by_blocks(rows, compare, "a long, b long").distinct()


def _apart(closed: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the closed nodes dealt to blocks so that all members of different components meet.

    A small node is one block.  In a large one, every row has a block of its own, and rows outside the most
    frequent component also visit all blocks, some thousand of them at a time.
    """
    placed = closed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    large = materialize(placed.where(F.col("n") > SMALL), "large-nodes")
    main = large.groupBy("path", "component").agg(F.count("*").alias("held")).groupBy("path").agg(
        F.max(F.struct("held", "component")).alias("main"))
    visits = F.ceil((F.col("n") - F.col("main.held")) / SMALL)
    blocks = F.ceil(F.col("n") / SMALL)
    large = large.join(main, "path").where(visits > 0).withColumns({
        "own": F.pmod(F.xxhash64("node", "path"), blocks), "visit": F.pmod(F.xxhash64("path", "node"), visits)})
    home = F.transform(F.sequence(F.lit(0), visits - 1), lambda v: F.struct(F.col("own").alias("block"), v.alias("visited")))
    away = F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: b != F.col("own")),
                       lambda b: F.struct(b.alias("block"), F.col("visit").alias("visited")))
    cells = F.when(F.col("component") == F.col("main.component"), home).otherwise(F.concat(home, away))
    columns = [*placed.columns, "block", "visited"]
    return placed.where(F.col("n") <= SMALL).withColumns({"block": F.lit(0).cast("long"), "visited": F.lit(0).cast("long")}) \
        .unionByName(large.withColumn("cell", F.explode(cells)).select(*placed.columns, "cell.*").select(*columns))


def overlaps(starts: np.ndarray, codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets i and j, whose elements are codes from 0 on, stored one after another."""
    ends, order = np.append(starts[1:], len(codes)), np.argsort(i, kind="stable")
    found, marked = np.zeros(len(i), np.int64), np.zeros(codes.max() + 1, np.int64)
    borders = np.flatnonzero(np.append(True, np.diff(i[order]) != 0))
    for part in np.split(order, borders[1:]):
        one, others = codes[starts[i[part[0]]]:ends[i[part[0]]]], j[part]
        marked[one] = 1
        sizes = ends[others] - starts[others]
        begins = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(starts[others] - begins, sizes)
        found[part] = np.add.reduceat(marked[codes[places]], begins)
        marked[one] = 0
    return found


def _late_links(closed: DataFrame, groups: DataFrame, docs: DataFrame, rule: Similarity, forest: Forest) -> DataFrame:
    """Links (a, b) between documents of different components, one for each two components of a block.

    First the sketches tell which rows may have such a link at all.  Only these get their n-grams, and
    are compared by them in their block, so pairs are never written down.
    """
    percent, most = rule.percent, forest.differing_bits

    def contested(table: pa.Table, block: np.ndarray) -> Iterator[pa.RecordBatch]:
        met = np.zeros(len(table), bool)
        for i, j, _ in _similar(_columns(table, block), percent, most):
            met[i] = met[j] = True
        yield from table.filter(pa.array(met)).to_batches()

    def compare(table: pa.Table, block: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = _columns(table, block)
        met = [(i, j) for i, j, _ in _similar(columns, percent, most)]
        if not met:
            return
        i, j = map(np.concatenate, zip(*met))
        grams = table["grams"].combine_chunks()
        grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
        codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)[1]
        size, component, node = columns[1], columns[4], table["node"].to_numpy()
        linked = (100 + percent) * overlaps(np.cumsum(size) - size, codes, i, j) >= percent * (size[i] + size[j])
        i, j = i[linked], j[linked]
        _, one = np.unique(np.sort(np.stack([component[i], component[j]]), axis=0), axis=1, return_index=True)
        yield pa.RecordBatch.from_pydict({"a": node[i[one]], "b": node[j[one]]})

    what = "path long, block long, visited long, node long, size long, left long, right long, component long"
    names = [column.split()[0] for column in what.split(", ")]
    rows = materialize(_by_blocks(_apart(closed, groups).select(*names), contested, what), "contested")
    sets = gram_sets(docs, rows.select("node"), rule).toDF("node", "grams") \
        .withColumn("size", F.size("grams").cast("long")).dropDuplicates(["node", "size"])
    return materialize(_by_blocks(rows.join(sets, ["node", "size"]), compare, "a long, b long").distinct(), "linked")


def chosen_path_groups(docs: DataFrame, rule: Similarity = Similarity(), recall: float = 0.9999) -> DataFrame:
    """Component of every document among the links between whole texts.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that is reachable by
    links) and kept, which is true for that document itself.  ``recall`` is the chance to
    meet a pair that is only just similar enough; more similar ones are met more surely.

    A document without words (NULL text too) has no n-grams and is linked with nothing.
    Repeated rows are copies of each other.  Rows without doc_id are left out, as
    nothing could name them in a group.  An empty table gives no rows.  Other columns are ignored.
    """
    forest = Forest(rule.percent / 100, recall)
    table = materialize(summaries(docs.where("doc_id is not null"), rule, forest), "minwise-tokens")
    sets = materialize(table.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("size", "tokens", "left", "right")]), "sets")
    closed = _closed_nodes(sets, forest)
    links = linked_pairs(_likely_pairs(closed, rule, forest), docs, rule)
    groups = connected_components(links)
    late = _late_links(closed, groups, docs, rule, forest)
    if not late.isEmpty():
        groups = connected_components(links.union(late))

    found = sets.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return table.join(found, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"))
