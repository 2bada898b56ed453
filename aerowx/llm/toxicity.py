"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it can't serve as clean examples.
Non-negative positive-unlabelled learning subtracts their expected part, given
the share of toxic documents (the class prior), from the risk on unlabelled text,
and keeps that difference from falling below zero.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.session import materialize

CONFIRMED_ROWS = 4_000  # toxic examples at most, chosen by hash
UNLABELLED_ROWS = 12_000  # unlabelled texts, about
BUCKETS = 1 << 18
FEATURES = 1_500  # buckets that the model uses
OFTEN = 3  # distinct words that must share a letter run for its second feature
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature bucket, and the bias."""

    weights: dict[int, float]
    bias: float


def word_features(word: str) -> frozenset[int]:
    """Buckets of a lower-case word and of its runs of four to six bytes."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    if not letters:
        return frozenset()
    marked = f"^{letters}$".encode()
    return frozenset([zlib.crc32(marked) % BUCKETS, *(
        zlib.crc32(marked[i:i + n]) % BUCKETS for n in (4, 5, 6) for i in range(len(marked) - n + 1))])


known_features = functools.lru_cache(maxsize=50_000)(word_features)


def often(bucket: int) -> int:
    """Bucket that says that a feature occurs in several distinct words."""
    return (bucket * 7919 + 1) % BUCKETS


def text_features(words: Iterable[str], features: Callable[[str], Iterable[int]] = known_features) -> set[int]:
    """Buckets of a text's distinct words, and of what several of them share."""
    counts = Counter(chain.from_iterable(map(features, words)))
    return {*counts, *(often(b) for b, n in counts.items() if n >= OFTEN)}


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def _training_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Confirmed toxic and unlabelled texts of the training folds, and the class prior."""
    seen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    toxic, labelled = seen.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("*")).first()
    confirmed = (seen.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
                 .limit(CONFIRMED_ROWS).withColumn("confirmed", F.lit(True)))
    share = min(1.0, UNLABELLED_ROWS / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 30)) < int(share * (1 << 30))
    texts = (docs.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull()).select("doc_id", "text")
             .join(F.broadcast(confirmed), "doc_id", "left")  # at most CONFIRMED_ROWS ids
             .withColumn("drawn", drawn).where("confirmed or drawn")
             .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), "drawn"))
    return materialize(texts, "toxicity-sample"), min(0.9, max(1e-3, toxic / max(1, labelled)))


def _telling_buckets(texts: DataFrame) -> np.ndarray:
    """Buckets that toxic texts hold most clearly more often than unlabelled ones."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for text, confirmed, drawn in rows:
            found = [BUCKETS, *text_features(set(text.lower().split()))]
            counts[0, found] += confirmed
            counts[1, found] += drawn
        for bucket in np.flatnonzero(counts.sum(axis=0)).tolist():
            yield bucket, int(counts[0, bucket]), int(counts[1, bucket])

    sums = (map_rows(texts, count, "bucket int, toxic long, unlabelled long").groupBy("bucket")
            .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
            .where("toxic + unlabelled >= 5").toArrow().to_pandas())
    whole = sums[sums.bucket == BUCKETS]
    if whole.empty or not whole.toxic.item() or not whole.unlabelled.item():
        return np.empty(0, np.int64)
    sums = sums[sums.bucket < BUCKETS]
    p, u = sums.toxic / whole.toxic.item(), sums.unlabelled / whole.unlabelled.item()
    spread = np.sqrt((p + u) / 2 * (1 - (p + u) / 2) / whole.toxic.item()) + 1 / whole.toxic.item()
    return sums.assign(telling=(p - u) / spread).nlargest(FEATURES, ["telling", "bucket"]).bucket.to_numpy()


def fit_nonnegative_pu(rows: np.ndarray, columns: np.ndarray, width: int, confirmed: np.ndarray,
                       drawn: np.ndarray, prior: float, steps: int = 250, rate: float = 0.05,
                       decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    The texts' features are given as pairs of ``rows`` and ``columns``.
    """
    n = len(confirmed)
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    positive, other = confirmed / max(1, confirmed.sum()), drawn / max(1, drawn.sum())
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], n) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)  # loss if the text counts as clean
        clean_risk = other @ as_clean - prior * (positive @ as_clean)
        slope = (other - prior * positive) * toxic
        if clean_risk >= 0:
            slope = slope - prior * positive * (1 - toxic)
        else:
            slope = -slope  # step back from a risk that no data can have
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample; labels of the held-out fold are never read."""
    texts, prior = _training_texts(docs, labels)
    buckets = _telling_buckets(texts)
    place = {b: i for i, b in enumerate(buckets.tolist())}

    def vectors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, confirmed, drawn in rows:
            found = text_features(set(text.lower().split()))
            yield confirmed, drawn, np.array([place[b] for b in found if b in place], "<i4").tobytes()

    sample = map_rows(texts, vectors, "confirmed boolean, drawn boolean, found binary").toArrow().to_pandas()
    if not place or not len(sample):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    found = [np.frombuffer(f, "<i4") for f in sample.found]
    weights, bias = fit_nonnegative_pu(
        np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found), len(place),
        sample.confirmed.to_numpy(np.float64), sample.drawn.to_numpy(np.float64), prior)
    return ToxicityModel({b: float(weights[i]) for b, i in place.items()}, bias)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every whole text.

    Only the text counts.  A text that is NULL or has no words gets the score
    of the bias alone; repeated texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        weights, bias = shared.value.weights, shared.value.bias
        known: dict[str, frozenset[int]] = {}
        nothing: frozenset[int] = frozenset()
        bases = {b for b in range(BUCKETS) if b in weights or often(b) in weights}

        def useful(word: str) -> frozenset[int]:
            own = known.get(word)
            if own is None:
                if len(known) > 500_000:
                    known.clear()
                own = known[word] = word_features(word) & bases or nothing
            return own

        for doc_id, text in rows:
            found = text_features(set((text or "").lower().split()), useful) & weights.keys()
            margin = bias + sum(weights[b] for b in sorted(found))
            yield doc_id, float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
