"""Operators on documents against brute force, stated answers and held-out labels."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowx.llm import chosen_path, jaccard, language, neighbours, outliers, queries, sharding, tool_calls
from aerowx.llm.components import connected_components
from aerowx.llm.shingles import Similarity

DOCS = "doc_id long, text string, lang string, source string, size string"  # ``size`` clashes
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()


def _sets(texts, words):
    found = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    return found


@pytest.mark.parametrize("find", [jaccard.near_duplicates, chosen_path.chosen_path_groups])
@pytest.mark.parametrize("words, percent", [(1, 50), (2, 70), (2, 80), (4, 85)])
def test_near_duplicates_equal_brute_force(spark, find, words, percent):
    rng = np.random.default_rng(words)
    base = list(rng.choice(WORDS, 120))
    texts = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, " ".join(base)), (5, " ".join(base))]
    for i in range(6, 70):  # copies of one text with more and more words changed
        copy = base.copy()
        for at in rng.choice(120, i // 4, replace=False):
            copy[at] = f"w{rng.integers(40)}"
        texts.append((i, " ".join(copy)))
    sets = _sets(texts, words)
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts], DOCS).repartition(5)
    found = find(docs, Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert find(docs.limit(0)).count() == 0


def test_shared_grams_are_shuffled_once(spark):
    nodes = spark.createDataFrame([(1, 4, [10, 20, 30]), (2, 4, [20, 40]), (3, 8, [50, 20, 30]), (4, 4, [60])],
                                  "node long, size long, prefix array<long>")
    found = jaccard.shared_grams(nodes)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.gram, r.node, r.size, r.rest, r.centre.node, r.centre.size, r.centre.rest) for r in found.collect()} == {
        (20, 1, 4, 3, 2, 4, 4), (20, 2, 4, 4, 2, 4, 4), (20, 3, 8, 7, 2, 4, 4),
        (30, 1, 4, 2, 3, 8, 6), (30, 3, 8, 6, 3, 8, 6)}


def test_large_nodes_are_divided_and_compared_by_blocks(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "SMALL", 8)  # so that a small table has large nodes
    rng = np.random.default_rng(7)
    texts = []
    for base in range(12):  # made-up groups of copies, some so far apart that only chains join them
        words = [f"w{rng.integers(60)}" for _ in range(90)]
        for _ in range(5 if base else 90):
            copy = words.copy()
            for at in rng.choice(90, rng.integers(0, 6), replace=False):
                copy[at] = f"x{rng.integers(1000)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    rule = Similarity(2, 80)
    exact = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, rule).collect()}
    found = chosen_path.chosen_path_groups(docs, rule).collect()
    assert {r.doc_id: r.component_id for r in found} == exact
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and list(exact.values()).count(0) > 60


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(140, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 141)}


def test_repeated_windows():
    words = [str(i).encode() for i in range(20)]
    assert outliers.repeated_words(words) == 0
    assert outliers.repeated_words(words + words[:8]) == 16
    assert outliers.repeated_words([b"a"] * 9) == 9 and outliers.repeated_words([b"a"] * 8) == 0


def test_document_statistics(spark):
    docs = spark.createDataFrame([(1, "Äb c#\n\nÄb c#\n \x1fx", None, "s", "x"), (2, None, "en", None, "x")], DOCS)
    rows = {r.doc_id: r for r in outliers.judge_documents(docs).collect()}
    assert list(rows[1])[1:6] == [5, 10, 2, 1, 0] and list(rows[2])[1:6] == [0, 0, 0, 0, 0]
    assert rows[1].base_failed and not rows[1].kept and not rows[2].kept
    assert outliers.judge_documents(docs.limit(0)).count() == 0


def _made_up_texts(seed, count, words, symbols=0):
    """Random words with some capitals and full stops; ``symbols`` of ten words carry two symbols."""
    rng = np.random.default_rng(seed)
    return [" ".join(w.title() + "." if i % 9 == 0 else f"{w}|#" if i % 10 < symbols else w
                     for i, w in enumerate(rng.choice(WORDS, rng.integers(*words)))) for _ in range(count)]


def _kept(spark, groups):
    """Share of kept documents for each (texts, lang, source)."""
    rows = [(g, t, lang, source) for g, (texts, lang, source) in enumerate(groups) for t in texts]
    docs = spark.createDataFrame([(i, *row[1:], "x") for i, row in enumerate(rows)], DOCS)
    kept = {r.doc_id: r.kept for r in outliers.judge_documents(docs).collect()}
    return [np.mean([kept[i] for i, row in enumerate(rows) if row[0] == g]) for g in range(len(groups))]


def test_copies_of_junk_in_a_third_of_a_group_are_rejected(spark):
    junk = _made_up_texts(1, 1, (80, 81), symbols=9) * 200
    assert _kept(spark, [(_made_up_texts(2, 400, (60, 300)), "en", "a"), (junk, "en", "a")]) == [1, 0]


def test_small_groups_are_judged_with_all_rows_of_their_language(spark):
    good, junk = _made_up_texts(3, 400, (60, 300)), _made_up_texts(4, 20, (60, 300), symbols=9)
    assert _kept(spark, [(good, "en", "a"), (junk, "en", "b"), (junk[:3], "xx", "c")]) == [1, 0, 0]


def test_short_junk_is_rejected(spark):
    good, short = _made_up_texts(5, 400, (60, 300)), _made_up_texts(6, 20, (20, 50))
    junk = _made_up_texts(7, 20, (30, 40), symbols=3)
    assert _kept(spark, [(good, "en", "a"), (short, "en", "a"), (junk, "en", "a")]) == [1, 1, 0]


def test_quality_agrees_with_labels(spark, data_root):
    sample = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, sample).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.99
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.2


def test_toxicity_on_held_out_labels(spark, data_root):
    sample = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "toxic")
    scored = queries.toxicity_scores(spark, sample)
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean([[a > b for b in clean] for a in toxic]) > 0.75


def test_language_weighs_its_evidence(spark):
    model = language.TextModel(["de", "en"], np.full((language.BUCKETS, 2), -5.0, np.float32))
    for word in ("und", "ich"):
        model.table[language.letter_sequences(word)[0], 0] += 2
        model.table[language.letter_sequences(word)[0], 1] -= 2
    for word in ("the", "why"):
        model.table[language.letter_sequences(word)[0], 1] += 2
        model.table[language.letter_sequences(word)[0], 0] -= 2
    rows = [(i, "und ich und", "de", "http://a.example.de/x") for i in range(30)] + [
        (i, "why the", "en", "http://b.example.com/") for i in range(30, 60)] + [
        (60, "zz", "de", "http://a.example.de/y"), (61, "zz", "en-GB", "b.example.com"),
        (62, None, "en", None), (63, "12 !", None, ""), (64, "und ich", None, None)]
    records = spark.createDataFrame(rows, "doc_id long, text string, declared string, address string")
    found = {r.doc_id: r for r in language.identify_languages(records, ["doc_id"], model).collect()}
    assert [found[i].lang for i in (0, 30, 60, 61, 62, 63, 64)] == ["de", "en", "de", "en", "und", "und", "de"]
    assert not found[62].kept and found[61].kept and len(found) == 65


def test_letter_sequences_ignore_all_but_letters():
    def count(text):
        counts, words = language.count_sequences(text)
        return counts.tolist(), words

    assert count("Ab  c") == count(" a1b 22\nC!") and count("Ab c")[1] == 2
    assert sum(count("ab c")[0]) == 3 + 5 + 3  # letters, pairs and triples with borders
    assert count(None) == count("") == count("12 ?") == ([0] * language.BUCKETS, 0)


def test_training_texts_are_distinct_and_bounded(spark):
    rows = [(f"made up text {i}", "de") for i in range(5_000)] + [("one copied text", "en")] * 3_000 + [
        ("a rare one", "fr"), (None, "en"), ("no language", None), ("empty language", "")]
    chosen = language._training_texts(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert sorted({(r.lang, r.text) for r in chosen if r.lang != "de"}) == [("en", "one copied text")]
    assert len({r.text for r in chosen if r.lang == "de"}) == language.TRAINING_ROWS == len(chosen) - 1


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 20_000)
    for shards in (1, 7, 40):
        old, new = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert set(new[old != new]) == {shards} and abs((old != new).mean() * (shards + 1) - 1) < 0.2
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(["é", None, "é"] * 50)] + [
        (1, None, None, None, "x")], DOCS)
    rows = sharding.shard_documents(docs, 4).collect()
    assert {r.size for r in rows} == {18, 16} and len(rows) == 151
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(300)] + [[1.0] * 8] * 40
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    wide = np.array(vectors, np.float32).astype(float)
    units = wide / np.linalg.norm(wide, axis=1)[:, None]
    for query in range(0, 340, 50):
        scores = (units @ units[query]).round(12)
        order = [i for i in np.lexsort((np.arange(340), -scores)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == order
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_tool_calls(spark):
    # Invented chat turns.
    calls = ['[{"id": "b", "name": "add", "after": "a", "arguments": {"y": 2, "x": 1}}]',
             '[{"id": "a", "name": "add", "arguments": "{\\"x\\": \\"1\\"}"}, {"id": "c", "name": "none", "arguments": 3}]',
             '[{"id": "p", "name": "add", "after": "q", "arguments": {"x": 1}}, {"id": "q", "name": "add", "after": "p"}]',
             "not json", None]
    rows = [(1, i, "assistant", None, c, None) for i, c in enumerate(calls)] + [
        (1, 9, "tool", "3", None, "b"), (1, 10, "tool", "late", None, "b"), (1, 11, "tool", "?", None, "zz")]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    tools = spark.createDataFrame([("add", '{"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, '
                                           '"required": ["x"]}')], "name string, parameters string")
    rows = tool_calls.link_tool_calls(messages, tools).collect()
    more = [(r.call_id, r.turn, r.result_turn, r.status) for r in rows if r.status == "unreadable" or r.result_turn == 10]
    assert sorted(more, key=str) == [("b", None, 10, "orphan"), (None, 3, None, "unreadable")]
    found = {r.call_id: r for r in rows if (r.call_id, r.turn, r.result_turn, r.status) not in more}
    assert len(found) == len(rows) - 2
    assert {k: (r.status, r.level, r.errors) for k, r in found.items()} == {
        "a": ("unanswered", 0, ["type: x"]), "b": ("linked", 1, ["repeated result"]),
        "c": ("unanswered", 0, ["unknown tool"]),
        "p": ("unanswered", None, ["circular order"]),
        "q": ("unanswered", None, ["circular order", "not an object", "missing: x"]), "zz": ("orphan", None, [])}
    assert found["b"].record == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3"}'


def test_every_call_is_kept_where_ids_are_repeated_or_missing(spark):
    # Invented chat turns.
    again, nameless = '[{"id": "call_0", "name": "add", "after": "call_0"}]', '[{"name": "add"}, {"name": "add"}]'
    rows = [(1, 1, "assistant", None, again, None), (1, 2, "assistant", None, again, None),
            (1, 3, "tool", "second", None, "call_0"), (1, 4, "assistant", None, again, None),
            (1, 5, "tool", "third", None, "call_0"), (1, 6, "assistant", None, nameless, None),
            (1, 7, "assistant", None, "[]", None), (1, 8, "assistant", None, "null", None),
            (1, 9, "tool", "x", None, None), (1, 10, "tool", "y", None, None)]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    tools = spark.createDataFrame([("add", "{}")], "name string, parameters string")
    found = tool_calls.link_tool_calls(messages, tools).collect()
    assert sorted((r.turn or 0, r.place or 0, r.result_turn or 0, r.status) for r in found) == [
        (0, 0, 9, "orphan"), (0, 0, 10, "orphan"), (1, 0, 0, "unanswered"), (2, 0, 3, "linked"), (4, 0, 5, "linked"),
        (6, 0, 0, "unnamed"), (6, 1, 0, "unnamed")]
