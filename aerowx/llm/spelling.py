"""Group the spelling variants of a corpus: words that are one edit apart, each with its usual form.

Comparing all words is out of the question, and so is a table of all edits with
every letter.  Instead each letter is hashed to one of a few symbols.  Words one edit
apart are then equal or one edit apart in symbols too, and the whole one-edit
neighbourhood of a reduced word is small.  The neighbourhoods are joined with the reduced
vocabulary, and the few pairs that this leaves are verified on the words themselves.

The neighbourhood relation is symmetric, so each pair is generated from one side: a longer word gives
the deletions, of which insertions are the other side, and a lower symbol gives the replacements.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.session import materialize

SYMBOLS = 6
LETTER_RUN = "[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, word): every run of at least ``least`` letters, A-Z in lower case, once per occurrence."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER_RUN}{{{least},}}"), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _reduced(word: str) -> Column:
    """The word in symbols, one digit for each letter."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: (
        F.ascii(F.substring(F.col(word), i, F.lit(1))) % SYMBOLS).cast("string")), "")


def _neighbourhood(reduced: str) -> Column:
    """The reduced word, of its deletions, and of its replacements by a higher symbol."""
    word, places = F.col(reduced), F.sequence(F.lit(1), F.length(reduced))
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i + 1, F.length(word))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(F.array(*map(F.lit, map(str, range(SYMBOLS)))), lambda symbol: symbol > F.substring(word, i, F.lit(1))),
        lambda symbol: F.concat(before(i), symbol, after(i)))))
    return F.array_distinct(F.concat(F.array(word), deleted, replaced))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of words exactly one inserted, deleted or replaced letter apart, each pair once.

    ``words`` has distinct values in ``word`` and their counts in ``n``; those of a pair are n_a and n_b.
    """
    coded = materialize(words.select("word", "n", _reduced("word").alias("reduced"))
                        .withColumn("code", F.xxhash64("reduced")), "reduced-words")
    vocabulary = coded.select("code", "reduced").distinct()
    met = vocabulary.select("code", F.explode(_neighbourhood("reduced")).alias("other")) \
        .select("code", F.xxhash64("other").alias("other")).join(vocabulary.select(F.col("code").alias("other")), "other")
    sides = met.join(coded.select("code", F.col("word").alias("a"), F.col("n").alias("n_a")), "code").join(
        coded.select(F.col("code").alias("other"), F.col("word").alias("b"), F.col("n").alias("n_b")), "other")
    once = (F.col("code") != F.col("other")) | (F.col("a") < F.col("b"))
    return sides.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def group_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Form and root of every word that occurs in ``occurrences``, a table with one row per use of a ``word``.

    Words of fewer letters or uses than given are left out.  Two words are near if one edit
    turns one into the other.  A word's form is its most frequent near word (ties: the smallest), if that is
    at least ``ratio`` times as frequent as the word; its root is where the forms of forms end.

    Returns word, form, root, n (uses), n_near (near words) and form_n (uses of the form).  A word
    without a form has NULL there and is its own root.  NULL words are left out; other columns are ignored, and
    an empty table gives no rows.
    """
    words = materialize(occurrences.where(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word-counts")
    pairs = materialize(near_words(words), "near-words")
    near = pairs.union(pairs.select("b", "n_b", "a", "n_a")).groupBy(F.col("a").alias("word"), F.col("n_a").alias("n")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("rank"), "b")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(usual, F.col("best.b")).alias("form"),
                                   F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")

    # Each form is ``ratio`` times as frequent as the one before, which bounds the length of a chain.
    steps = math.log(max(2, words.agg(F.max("n")).first()[0] or 0), ratio)
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word-roots")
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")
