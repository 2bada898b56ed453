"""Every pipeline stage on made-up documents with missing, repeated and very large ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from aerowx.llm import outliers, packing

LARGE = (1 << 60) + 1  # more than a float can hold exactly
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"
_RANDOM = random.Random(11)
ENGLISH = "the crew of a late flight waits for its gate while rain and wind keep all other planes on the ground".split()
GERMAN = "der Flug hat wegen Regen und Wind Verspätung weil alle anderen Maschinen am Boden auf ihre Freigabe warten".split()
FOREIGN = ["Погода в аэропорту сегодня плохая, и многие рейсы задерживаются на несколько часов из-за сильного снега и ветра.",
           "Pogoda na lotnisku jest dzisiaj zła i wiele lotów jest opóźnionych o kilka godzin z powodu śniegu oraz wiatru.",
           "今天机场的天气很糟糕，许多航班因为大雪和强风延误了几个小时。旅客们在候机楼里等待。",
           " ".join("".join(_RANDOM.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(30))]


def _prose(words: list[str], n: int) -> str:
    return " ".join(_RANDOM.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _prose(ENGLISH if i % 2 else GERMAN, 60), "en" if i % 2 else "de", "a.example") for i in range(80)]
    rows += [(None, rows[0][1], "de", "a.example"), rows[1], rows[1], (LARGE, _prose(ENGLISH, 9000), "en", None),
             (None, "", "en", "a.example"), (81, None, None, None), (None, "!? 12", "en", "a.example")]
    rows += [(90 + i, text, None, None) for i, text in enumerate(FOREIGN)]
    return spark.createDataFrame([(*r, 0, "clash") for r in rows], COLUMNS).repartition(3).cache()


def _ids(table) -> list:
    return sorted((r.doc_id for r in table.select("doc_id").collect()), key=lambda i: -1 if i is None else i)


def test_foreign_texts_and_texts_without_letters_go(spark, docs):
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.row for r in kept.collect()} == {"clash"}
    assert _ids(kept) == [None, 0, 1, 1, *range(1, 80), LARGE]


def test_quality_judges_rows_without_doc_id(spark, docs):
    kept = corpus_pipeline.apply_quality_rules(spark, docs, "")
    assert None in _ids(kept) and LARGE in _ids(kept) and 81 not in _ids(kept) and _ids(kept).count(None) == 1
    judged = outliers.judge_documents(docs)
    assert judged.count() == docs.count() and judged.where("doc_id is null and kept").count() == 1


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.remove_near_duplicates(spark, docs.where("length(text) > 5"), "")
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 81 + len(FOREIGN)


def test_packing_keeps_every_id(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    rows = packed.collect()
    assert {r.doc_id for r in rows} == {*range(80), 81, LARGE, None, *range(90, 94)}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        assert len(pieces) <= corpus_pipeline.CAPACITY.documents
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").isEmpty()


def test_document_limit_binds(spark):
    pieces = spark.createDataFrame([(i, 0, 0, 10, 0) for i in range(100)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack_pieces(pieces, packing.Capacity(tokens=4096, documents=8))
    assert packed.select("sequence_id").distinct().count() == 13
