"""Encoders against the public tokenizer libraries, and token files against what was written."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from aerowx.llm import bpe, packing, token_files
from aerowx.llm.vocabularies import byte_level_encoder, vocabulary_file, word_end_encoder
from aerowx.llm.words import BYTE_LEVEL_PATTERN, TextEncoder, WordMemo

# Made-up texts with odd white space, scripts and the spelling of special tokens.
_RANDOM = random.Random(3)
TEXTS = ["", " ", "\n", "a" * 5000, "two  spaces\n\n\tand tabs ", "<|endoftext|> is text", None] + [
    "".join(_RANDOM.choice("ab c.\n\t  é'sſİΣ1２ \r\x85ß漢") for _ in range(60)) for _ in range(300)]
DOCS = "doc_id long, text string, ids string"  # with a column whose name clashes


def _packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, "", "x")], DOCS).repartition(3)


@pytest.mark.parametrize("name, encoder", [
    ("byte_bpe_50k.json", byte_level_encoder), ("word_bpe_49k.json", word_end_encoder)])
def test_encoders_equal_the_library(name, encoder):
    content = open(vocabulary_file(name), encoding="utf-8").read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    expected = [_packed(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    texts = encoder(content)
    assert [texts.encode(text) for text in TEXTS] == expected
    assert list(texts.encode_rows(enumerate(TEXTS))) == list(enumerate(expected))
    assert list(texts.encode_rows([])) == [] and texts.encode_all([None, ""]) == [b"", b""]


def test_full_memory_changes_nothing():
    memo = WordMemo(str.encode, limit=2)
    assert [memo[w] for w in "abcabca"] == [w.encode() for w in "abcabca"]
    assert len(memo) <= 2


def test_full_memory_keeps_the_words_in_use():
    encoded = []
    memo = WordMemo(lambda word: encoded.append(word) or word.encode(), limit=4)
    for word in "abacadaeafagah":
        assert memo[word] == word.encode() and len(memo) + len(memo.older) <= 4
    assert encoded == [*"abcdefgh"]


def test_a_word_is_encoded_once_whatever_signs_surround_it():
    encoded = []
    texts = TextEncoder(lambda word: encoded.append(word) or word.encode("utf-32-le"))
    text = "".join(f" {word}{sign}" for word in ("house", "tree", "x1") for sign in ",.;!?")
    assert texts.encode(text) == text.encode("utf-32-le")
    assert sorted(encoded) == sorted([" house", " tree", " x", "1", *",.;!?"])


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", byte_level_encoder),
                                           ("word_bpe_49k.json", word_end_encoder)])
def test_borders_between_signs_change_no_id(name, encoder):
    content = open(vocabulary_file(name), encoding="utf-8").read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    signs = ["a", "S", "'", "s", "7", " ", "-", ".", "\n", "ll", "é", "\u0301", "\u00a0", "<", "\u0338"]
    text = [a + b + c + d for a in signs for b in signs for c in signs for d in signs[:9]]
    assert encoder(content).encode_all(text) == [
        _packed(e.ids) for e in library.encode_batch(text, add_special_tokens=False)]


def test_perfect_hash():
    keys = [str(i * i).encode() for i in range(3000)]
    found = bpe.PerfectHash(keys)
    assert [found.find(k) for k in keys] == list(range(3000))
    assert found.find(b"other") == -1 and bpe.PerfectHash([]).find(b"x") == -1


def test_byte_pairs_equal_the_library_and_decode(docs):
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(bpe.read_ranks(path))})
    rows = bpe.encoding_digests(docs, path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(_packed(ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encoding_digests(docs.limit(0), path).count() == 0


def test_token_file_round_trip():
    rng = np.random.default_rng(1)
    for high in (1, 2, 200, 50_000, 1 << 32):
        documents = [_packed(rng.integers(0, high, n, dtype=np.uint64)) for n in (0, 1, 127, 128, 129, 9000, 0)]
        documents[5] += _packed([0, (1 << 32) - 1])
        stored = token_files.TokenFile(token_files.encode_file(list(range(7)), documents))
        assert [_packed(ids) for _, _, ids in stored.documents()] == documents
        whole = np.frombuffer(b"".join(documents), "<u4")
        assert (stored.read(100, 300) == whole[100:300]).all()
    assert not list(token_files.TokenFile(token_files.encode_file([], [])).documents())


def test_stored_corpus(docs):
    path = vocabulary_file("byte_bpe_50k.json")
    encode = byte_level_encoder(open(path, encoding="utf-8").read()).encode
    rows = sorted(token_files.stored_token_digests(docs, path, end_id=2).collect(), key=lambda r: (r.start, r.doc_id))
    assert [r.doc_id for r in rows] == sorted([0, *range(len(TEXTS))])
    start = 0
    for row in rows:
        ids = encode(TEXTS[row.doc_id] or "") + _packed([2])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    assert token_files.stored_token_digests(docs.limit(0), path, end_id=2).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(2).integers(1, 400, 500))[::-1]
    room = packing.Capacity(tokens=400, documents=5, attention=90_000 + 400**2 // 2)
    bins = packing.best_fit(lengths, room, rule)
    assert np.bincount(bins, lengths).max() <= 400 and np.bincount(bins).max() <= 5
    assert np.bincount(bins, lengths**2).max() <= room.attention
    assert bins.max() + 1 <= 1.2 * max(lengths.sum() / 400, len(lengths) / 5)


def test_packed_documents(docs):
    rows = packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), 1, packing.Capacity(tokens=64)).collect()
    places: dict[int, list] = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in places.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(held)] == [0, *ends[:-1]]
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.start == 64 * r.piece for r in rows)
    assert packing.pack_documents(docs.limit(0), vocabulary_file("word_bpe_49k.json"), 1).count() == 0


def test_documents_without_id_are_stored_first(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(large, "the last"), (None, "a text without id"), (-5, None), (None, "")],
                                 "doc_id long, text string").repartition(3)
    rows = token_files.stored_token_digests(docs, vocabulary_file("byte_bpe_50k.json"), end_id=2).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, -5, large]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(4)]
