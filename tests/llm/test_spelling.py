"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from aerowx.llm.spelling import group_variants, letter_runs


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _plain_groups(uses: list[str]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in uses if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(1)  # made-up words over few letters, so that many are near each other
    words = ["".join(rng.choice("abéz") for _ in range(rng.choice([6, 7, 7, 8]))) for _ in range(500)]
    chain = ["departure"] * 900 + ["departur"] * 80 + ["depatur"] * 7 + ["aaaaaaaa"] * 40 + ["aaaaaaa"] * 3
    uses = [w for w in words for _ in range(rng.choice([1, 2, 3, 30]))] + chain + [None, "", "once only"]
    table = spark.createDataFrame([(w, 1) for w in uses], "word string, n int").repartition(4)
    found = {r.word: tuple(r)[1:] for r in group_variants(table).collect()}
    expected = _plain_groups(uses)
    assert found == expected
    assert expected["depatur"][:2] == ("departur", "departure")
    assert group_variants(table.limit(0)).isEmpty()


def test_letter_runs_are_whole_runs_in_lower_case(spark):
    docs = spark.createDataFrame(
        [(1, "Delayed again: ÀRRIVAL-delayed x1 short"), (2, None), (3, ""), (None, "delayed" * 9000)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.word) for r in letter_runs(docs, 7).collect())
    assert found == [(0, "delayed" * 9000), (1, "delayed"), (1, "delayed"), (1, "Àrrival")]
