"""Word n-grams of texts, and the exact comparison of candidate pairs by them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.session import materialize

BROADCAST_IDS = 2_000_000  # 16 MB of ids
KNOWN_WORDS = 50_000  # some 7 MB in each worker
PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Linked: 100 * shared n-grams >= percent * all n-grams of the two texts."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, size: int) -> int:
        """N-grams that a set of this size shares with any set it is linked to."""
        return -(-self.percent * size // 100)


class Shingler:
    """Sorted 64-bit hashes of the distinct n-grams of a text.

    A-Z count as a-z; words are runs of characters other than ASCII white space.
    A text of fewer words than an n-gram is one n-gram as a whole; one without
    words has none.
    """

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(words) < self.words:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [], np.uint64)
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.words + 1
        hashed = np.zeros(n, np.uint64)
        for i in range(self.words):
            hashed = (hashed ^ codes[i:i + n]) * PRIME
            hashed ^= hashed >> np.uint64(32)
        return np.unique(hashed)


def gram_sets(docs: DataFrame, ids: DataFrame, rule: Similarity) -> DataFrame:
    """(doc_id, grams) of the documents named in ``ids``, from their whole texts."""
    ids = ids.toDF("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingles = Shingler(rule.words)
        for doc_id, text in rows:
            yield doc_id, shingles(text).view(np.int64)

    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return materialize(map_rows(texts, sets, "doc_id long, grams array<long>"), "gram-sets")


def linked_pairs(pairs: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """Those of the pairs (a, b) that are linked, by the n-grams of their whole texts."""
    pairs = materialize(pairs, "candidates")
    stored = gram_sets(docs, pairs.select("a").union(pairs.select("b")), rule)
    common, both = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    sides = pairs.join(stored.toDF("a", "of_a"), "a").join(stored.toDF("b", "of_b"), "b")
    return materialize(sides.where((100 + rule.percent) * common >= rule.percent * both).select("a", "b"), "linked")
