"""Language identification that weighs a text against what surrounds it.

The text gives a likelihood for each language from its letter sequences.  Three
more pieces of evidence come from grouped counts over all records: how often
texts of a language declare a given language in their markup, how often
they stand under a given address suffix, and which languages their host
publishes.  A host's shares are smoothed towards those of its domain, and these
towards the whole corpus.  Bayes' rule puts them together, so a long text speaks
for itself and a short one leans on its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.session import materialize

TRAINING_ROWS = 2_000  # distinct labelled texts per language at most, chosen by hash
LEAST_ROWS = 5  # languages with fewer labelled texts aren't modelled
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
PART_CHARS = 1 << 17  # of a long text, counted at once
FREE_WORDS = 30.0  # a text speaks with the weight of so many independent words at most
SMOOTHING = 20.0  # records that a host's domain counts for, and a domain's surroundings
UNDETERMINED = "und"
LEAST_CONFIDENCE = 0.5
# A text in none of the modelled languages is this much less likely per letter sequence than one in its best
# language usually is.  Texts in the languages themselves stay above 3.1, Polish, Russian or random letters don't.
FOREIGN = 3.5
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TextModel:
    """Log-probability of each hashed letter sequence in each language."""

    languages: list[str]
    table: np.ndarray  # buckets x languages

    @property
    def usual(self) -> np.ndarray:
        """Mean log-probability of a letter sequence in the texts that each language was learned from.

        The least probability of a language is that of a sequence never seen, which has no weight here.
        """
        table = self.table.astype(np.float64)
        weights = np.exp(table) - np.exp(table.min(axis=0))
        return (weights * table).sum(axis=0) / np.maximum(weights.sum(axis=0), 1e-300)


@cache
def _kinds() -> np.ndarray:
    """For every character: 1 for letters, 2 for white space, 0 for others."""
    return np.array([1 if c.isalpha() else 2 if c.isspace() else 0 for c in map(chr, range(0x110000))], np.uint8)


def letter_sequences(text: str) -> tuple[np.ndarray, int]:
    """Buckets of the runs of one to three letters, word borders included, and the number of words.

    Only letters count: other characters are left out, and so are words without letters.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    codes = np.where(kinds == 1, codes, 0).astype(np.uint32)[kinds > 0]
    codes = codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]  # one border between words
    one = codes * _MULTIPLIER
    two = (one[:-1] ^ codes[1:]) * _MULTIPLIER
    three = (two[:-1] ^ codes[2:]) * _MULTIPLIER
    found = np.concatenate([one[codes > 0], two, three[codes[1:-1] > 0]])
    return found >> np.uint32(32 - BUCKET_BITS), int((codes == 0).sum()) - 1


def count_sequences(text: str | None) -> tuple[np.ndarray, int]:
    """How often a whole text holds the sequences of each bucket, and its number of words.

    Long texts are counted part by part; a word cut there counts as two.
    """
    counts, words = np.zeros(BUCKETS, np.int64), 0
    for start in range(0, len(text or ""), PART_CHARS):
        found, n = letter_sequences(text[start:start + PART_CHARS])
        counts += np.bincount(found, minlength=BUCKETS)
        words += n
    return counts, words


def _training_texts(labelled: DataFrame) -> DataFrame:
    """The ``TRAINING_ROWS`` distinct texts of each language that come first by hash.

    Hashes are spread evenly, so a bound on them leaves about twice as many texts
    before any are sorted.  The table of languages is as small as the model's list.
    """
    texts = labelled.where("lang is not null and lang != '' and text is not null") \
        .select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"), F.count("*").alias("texts")) \
        .where(F.col("texts") >= LEAST_ROWS).drop("texts")
    near = texts.join(F.broadcast(sizes), "lang") \
        .where((F.col("hash") / 2.0**64 + 0.5) * F.col("n") <= 2 * TRAINING_ROWS) \
        .groupBy("lang", "hash", "text").agg(F.count("*").alias("copies"))
    order = Window.partitionBy("lang").orderBy("hash", "text")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRAINING_ROWS)


def train_text_model(labelled: DataFrame) -> TextModel:
    """Learn from ``text`` and ``lang``, of at most ``TRAINING_ROWS`` distinct texts per language."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[str, np.ndarray] = {}
        for lang, text in rows:
            sums[lang] = sums.get(lang, 0) + count_sequences(text)[0]
        for lang, counts in sums.items():
            for bucket in np.flatnonzero(counts).tolist():
                yield lang, bucket, int(counts[bucket])

    sums = map_rows(_training_texts(labelled).select("lang", "text"), count, "lang string, bucket int, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(sums.lang.unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = sums[sums.lang == lang]
        table[own.bucket.to_numpy(), i] += own.n.to_numpy()
    return TextModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def text_evidence(records: DataFrame, keys: list[str], model: TextModel) -> DataFrame:
    """Add ``evidence``, a log-likelihood per language from the whole text, and ``guess``.

    Both are NULL for a text without letters, and for one that is unlikely in every language.
    """
    shared = records.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        table, usual = shared.value.table.astype(np.float64), shared.value.usual
        for *rest, text in rows:
            counts, n = count_sequences(text)
            total = counts @ table
            if not n or not len(total) or total.max() / counts.sum() < usual[total.argmax()] - FOREIGN:
                yield *rest, None, None
                continue
            total *= min(n, FREE_WORDS) / n
            yield *rest, (total - total.max()).tolist(), int(total.argmax())

    fields = [*keys, "declared", "host", "domain", "suffix"]
    types = dict(records.dtypes)
    return map_rows(records.select(*fields, "text"), score,
                    ", ".join(f"{c} {types[c]}" for c in fields) + ", evidence array<double>, guess int")


def _host(address: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(address, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*://)?([^/?#:]*)", 1))


def _counts(scored: DataFrame, by: str, languages: int) -> DataFrame:
    """Number of records per language (by text) of each value of a column."""
    return scored.where("guess is not null").groupBy(by).agg(F.array(*[
        F.count(F.when(F.col("guess") == i, 1)).cast("double") for i in range(languages)]).alias(f"of_{by}"))


def identify_languages(records: DataFrame, keys: list[str], model: TextModel) -> DataFrame:
    """Language of every record from ``text``, ``declared`` and ``address``.

    Returns the keys, declared, lang, confidence and kept.  Any of the three
    may be NULL and then says nothing.  A text without letters, or in
    none of the modelled languages, is undetermined: its lang is ``und`` and it isn't kept.  Repeated rows are
    separate records.
    """
    n = len(model.languages)
    host = _host(F.col("address"))
    prepared = records.select(
        *keys, F.lower(F.substring(F.coalesce("declared", F.lit("")), 1, 2)).alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), "text")
    scored = materialize(text_evidence(prepared, keys, model), "evidence")
    if not n:
        return scored.select(*keys, "declared", F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("confidence"),
                             F.lit(False).alias("kept"))
    totals = scored.groupBy().agg(F.array(*[
        F.count(F.when(F.col("guess") == i, 1)).cast("double") for i in range(n)])).first()[0]
    whole = [(t + 1) / (sum(totals) + n) for t in totals]
    joined = scored
    for by in ("declared", "suffix", "domain", "host"):
        joined = joined.join(_counts(scored, by, n), by, "left")

    def fused(i: int) -> Column:
        own = F.when(F.col("guess") == i, 1.0).otherwise(0.0)  # a record is no evidence for itself
        some = F.when(F.col("guess").isNotNull(), 1.0).otherwise(0.0)

        def of(by: str) -> Column:
            return F.coalesce(F.col(f"of_{by}")[i], F.lit(0.0)) - own

        def all_of(by: str) -> Column:
            return F.coalesce(F.aggregate(f"of_{by}", F.lit(0.0), lambda a, x: a + x), F.lit(0.0)) - some

        domain = (of("domain") + SMOOTHING * whole[i]) / (all_of("domain") + SMOOTHING)
        shares = (of("host") + SMOOTHING * domain) / (all_of("host") + SMOOTHING)
        says = [F.when(F.col(by) == "", 0.0).otherwise(F.log((of(by) + 1) / (totals[i] + n + 1)))
                for by in ("declared", "suffix")]
        return F.col("evidence")[i] + F.log(shares) + says[0] + says[1]

    names = F.array(*map(F.lit, model.languages))
    best = joined.withColumn("fused", F.array(*map(fused, range(n)))).withColumn("most", F.array_max("fused"))
    confidence = 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    sure = F.col("evidence").isNotNull()
    return best.select(
        *keys, "declared",
        F.when(sure, names[(F.array_position("fused", F.col("most")) - 1).cast("int")])
        .otherwise(UNDETERMINED).alias("lang"),
        F.when(sure, confidence).otherwise(0.0).alias("confidence"),
        (sure & F.coalesce(confidence >= LEAST_CONFIDENCE, F.lit(False))).alias("kept"))


def page_records(pages: DataFrame) -> DataFrame:
    """Visible text, declared markup language and address of raw web pages."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;"
    return pages.select(
        "page_id", F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1).alias("declared"),
        F.col("url").alias("address"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents with their declared language; the source takes the place of the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address"))
