"""Quality rules: fixed limits, then robust multivariate outliers.

Text statistics vary by language and source, so each such group has its own
centre and covariance; a small group is judged by those of all rows of its
language, or of all documents.  They are minimum-covariance-determinant estimates: from a
start at the medians, the half of the group that is nearest the centre
determines the next centre and covariance, and so on.  Junk therefore doesn't
widen the limits that are to catch it, even if a third of a group is copies of
one junk text.  Every step is a grouped aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

# Statistics of the outlier test, each with the spread it has in long texts at least, the variance that
# a single unit of text adds, and the column that counts these units.  Roots of counts vary by a quarter.
FEATURES = {"word_length": (0.25, 7.0, "n_words"), "symbol_rate": (0.05, 0.25, "n_words"),
            "upper_rate": (0.05, 0.25, "word_chars"), "mark_rate": (0.08, 0.25, "n_words"),
            "dup_line_rate": (0.10, 0.05, "n_lines")}
SUPPORT = 0.5  # share of a group that determines its centre and covariance
STEPS = 3
GROUP_ROWS = 200  # smaller groups are judged with their language, or with all documents
CONFIDENCE = 1 - 1e-7

_MULTIPLIERS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight that occur twice or more in the text.

    Windows are compared by 64-bit hashes of the numbers of their words.
    """
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    hashed = sum(codes[i:i + n] * _MULTIPLIERS[i] for i in range(WINDOW))
    order = np.sort(hashed)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashed, again))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text; a NULL text has none of anything.

    A word is a run of characters other than ASCII white space.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, lang, source in rows:
            data = (text or "").encode()
            words, of = data.split(), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            lines, seen, repeated = [x for x in data.split(b"\n") if x.strip(SPACES)], set(), 0
            for line in lines:
                repeated += line in seen
                seen.add(line)
            yield (doc_id, lang or "", source or "", len(words),
                   len(text or "") - int(of[list(SPACES)].sum()), int(of[list(SYMBOLS)].sum()), repeated,
                   repeated_words(words), len(lines), int(of[65:91].sum()), int(of[list(b"!?.,;:")].sum()))

    return map_rows(docs.select("doc_id", "text", "lang", "source"), count,
                    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                    "n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_marks long")


def _features() -> dict[str, Column]:
    """Rates that make texts of any length comparable; roots even out small counts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbol_rate": F.sqrt(F.col("n_symbols") / words),
            "upper_rate": F.sqrt(F.col("n_upper") / chars), "mark_rate": F.sqrt(F.col("n_marks") / words),
            "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}


def _spreads() -> dict[str, Column]:
    """Spread to expect of each rate in a text of this length: the shorter, the wider."""
    return {name: F.sqrt(least**2 + single / F.greatest(units, F.lit(1)))
            for name, (least, single, units) in FEATURES.items()}


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's ``centre``, by its ``whiten`` matrix."""
    names = list(FEATURES)
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(names)]
    rows = [sum(F.col("whiten")[i * len(names) + j] * off[j] for j in range(i + 1)) for i in range(len(names))]
    return sum(r * r for r in rows)


def _estimates(sums: DataFrame) -> DataFrame:
    """Centre and whitening matrix of each group from the sums over its support."""
    d = len(FEATURES)

    def solve(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cell, n, first, second, centre in rows:
            mean = np.array(first) / n
            cov = np.array(second).reshape(d, d) / n - np.outer(mean, mean) + np.eye(d)
            whiten = np.linalg.inv(np.linalg.cholesky(cov))
            yield cell, (np.array(centre) + mean).tolist(), whiten.ravel().tolist()

    return map_rows(sums, solve, "cell string, centre array<double>, whiten array<double>")


def _cells(stats: DataFrame) -> DataFrame:
    """Cells of each (lang, source): itself, its language and everything, as far as they are needed.

    The rows of a source count in all its cells and are judged in one, where
    ``judged`` is true: the smallest cell of ``GROUP_ROWS`` rows or more.
    """
    counts = stats.groupBy("lang", "source").count()
    by_lang = counts.groupBy("lang").agg(F.sum("count").alias("of_lang"))
    source, lang, everything = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("")
    own = materialize(counts.join(by_lang, "lang").select(
        "lang", "source", F.when(F.col("count") >= GROUP_ROWS, source)
        .when(F.col("of_lang") >= GROUP_ROWS, lang).otherwise(everything).alias("own")), "groups")
    needed = own.select(F.col("own").alias("cell")).distinct()
    return own.withColumn("cell", F.explode(F.array(source, lang, everything))).join(needed, "cell") \
        .select("lang", "source", "cell", (F.col("cell") == F.col("own")).alias("judged"))


def robust_distances(stats: DataFrame) -> DataFrame:
    """(row, distance) of each row of ``stats``: squared, scaled so that half of a normal group lies below the chi-square median."""
    names, d = list(FEATURES), len(FEATURES)
    # Stored tables have a known size, so Spark broadcasts the small ones and no large group is shuffled.
    cells = materialize(_cells(stats), "cells")
    raw = stats.join(cells, ["lang", "source"]).select("row", "cell", "judged", "n_words", "word_chars", "n_lines",
                                                        *[c.alias(n) for n, c in _features().items()])
    middle = materialize(
        raw.groupBy("cell").agg(*[F.percentile_approx(n, 0.5).alias(f"mid_{n}") for n in names]), "medians")
    rows = materialize(raw.join(middle, "cell").select("row", "cell", "judged", *[
        ((F.col(n) - F.col(f"mid_{n}")) / spread).alias(n) for n, spread in _spreads().items()]), "deviations")

    unit = [float(i == j) for i in range(d) for j in range(d)]
    model = materialize(
        rows.groupBy("cell").agg(F.array(*[F.percentile_approx(n, 0.5) for n in names]).alias("centre"))
        .withColumn("whiten", F.array(*map(F.lit, unit))), "starts")
    for _ in range(STEPS):
        near = rows.join(model, "cell").withColumn("distance", _distance())
        cut = materialize(near.groupBy("cell").agg(F.percentile_approx("distance", SUPPORT).alias("cut")), "cuts")
        off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
        sums = near.join(cut, "cell").where("distance <= cut").groupBy("cell").agg(
            F.count("*").alias("n"), F.array(*map(F.sum, off)).alias("first"),
            F.array(*[F.sum(a * b) for a in off for b in off]).alias("second"), F.first("centre").alias("centre"))
        model = materialize(_estimates(sums), "centres")
    near = rows.join(model, "cell").withColumn("distance", _distance())
    scale = materialize(near.groupBy("cell").agg(F.percentile_approx("distance", 0.5).alias("median")), "scales")
    usual = chi_square_quantile(0.5, d)
    return near.where("judged").join(scale, "cell").select(
        "row", (F.col("distance") * F.least(F.lit(1.0), usual / F.greatest("median", F.lit(1e-9))))
        .alias("distance"))


def chi_square_quantile(p: float, d: int) -> float:
    """Quantile of the chi-square distribution, by the Wilson-Hilferty approximation."""
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(p) * (2 / (9 * d))**0.5)**3


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many of them repeated),
    distance and kept.  Documents that pass the base limits are kept unless
    they lie far outside their group.  Extra columns of ``docs`` are ignored;
    NULL in lang or source counts as a group of its own.  Every row is judged
    by itself, whether its doc_id is NULL or repeated; repeated rows are judged
    alike, and an empty table gives no rows.
    """
    numbered = text_statistics(docs).withColumn("row", F.monotonically_increasing_id())
    stats = materialize(numbered, "statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    far = robust_distances(stats.where("not base_failed"))
    limit = chi_square_quantile(CONFIDENCE, len(FEATURES))
    return stats.join(far, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))
