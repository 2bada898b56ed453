"""Token alignment against the tokenizer libraries and a plain count of all links."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from aerowx.llm import alignment
from aerowx.llm.vocabularies import byte_letters, vocabulary_file

BYTE_LEVEL, PIECES = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
# Made-up texts with odd white space, other scripts, signs of the vocabularies themselves and a long one.
_RANDOM = random.Random(5)
TEXTS = [None, "", " ", "a", "a ", "<s> is text, <|endoftext|> too", "the ▁ sign", "the the the cat", "the the the cat",
         "tokens of a long text " * 3000] + [
    "".join(_RANDOM.choice("ab the ,.\n\t\r  é'sß漢🙂<0x41>") for _ in range(80)) for _ in range(120)]


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([*map(len, tokens)]).tolist()
    return list(zip([0, *ends], ends))


def _plain_alignment(text, a_library, b_library):
    """Ids of A and B, groups as text and linked ids by comparing all tokens in turn."""
    if not text:
        return None
    a, b = a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)
    byte = {letter: number for number, letter in byte_letters().items()}
    of_a = [bytes(byte[c] for c in a_library.id_to_token(i)) for i in a]
    of_b = [bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i)
            else b_library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return None
    of_a, of_b = _spans(of_a), _spans(of_b)
    links, start = [], 0
    for i, (begin, end) in zip(a, of_a):
        while of_b[start][1] <= begin:
            start += 1
        at = start
        while at < len(b) and of_b[at][0] < end:
            links.append((i, b[at]))
            at += 1
    groups, low = [], 0
    for border in sorted({e for _, e in of_a} & {e for _, e in of_b}):
        inside = [",".join(str(i) for i, (_, e) in zip(ids, spans) if low < e <= border)
                  for ids, spans in ((a, of_a), (b, of_b))] if len(text) < 1000 else []
        groups.append("|".join(inside))
        low = border
    return len(a), len(b), groups, links


def test_alignment_equals_a_plain_count(spark):
    a_library = Tokenizer.from_file(BYTE_LEVEL)
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = [_plain_alignment(text, a_library, b_library) for text in TEXTS]
    counts = Counter(pair for found in plain if found for pair in set(found[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = [(None if i == 7 else i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    aligned, scores = alignment.align_tokens(docs, Path(BYTE_LEVEL).read_text("utf-8"), Path(PIECES).read_bytes())
    found = {r.doc_id: r for r in aligned.collect()}
    assert len(found) == len(TEXTS)
    for (key, text, _), want in zip(rows, plain):
        got = found[key]
        if want is None:
            assert got[1:] == (0, 0, 0, 0, 0, 0, ""), text
            continue
        n_a, n_b, groups, links = want
        assert got[1:7] == (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                            sum(counts[p] for p in links)), text
        if len(text) < 1000:
            assert got.groups_sha256 == sha256(";".join(groups).encode()).hexdigest()
    assert {(r.a, r.b): r.docs for r in scores.collect()} == counts
    aligned, scores = alignment.align_tokens(docs.limit(0), Path(BYTE_LEVEL).read_text("utf-8"), Path(PIECES).read_bytes())
    assert aligned.isEmpty() and scores.isEmpty()


def test_postings_count_documents_and_return_scores():
    rng = np.random.default_rng(2)
    pairs, slots = rng.integers(0, 9, 4000), rng.integers(0, 300, 4000)
    found, docs, begins, words = alignment.postings(pairs * alignment.CHUNK_DOCS + slots)
    assert dict(zip(found.tolist(), docs.tolist())) == {p: len(set(slots[pairs == p])) for p in set(pairs.tolist())}
    lengths = np.diff(np.append(begins, len(words)))
    best, total = alignment.returned_scores(words, np.repeat(docs, lengths), np.repeat(found % 2 == 0, lengths))
    for slot in range(300):
        held = pairs[slots == slot]
        assert best[slot] == (held % 2 == 0).sum() and total[slot] == sum(docs[held])
