"""Byte-level BPE encoding and decoding by a two-tier lookup.

Most pre-tokens of a text are entries of the vocabulary.  A minimal perfect
hash finds their id with one probe and no empty slots.  Only the others are
merged byte by byte: the parts form a linked list, and a heap gives the pair
with the lowest rank next.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.llm.words import BYTE_LEVEL_PATTERN, TextEncoder, WordMemo, pack_ids

_WORD = (1 << 64) - 1
_MIX = 0x9E3779B97F4A7C15  # odd constant of multiplicative hashing


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary of a rank file, in the order of ids (an id is its merge rank)."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    entries = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(entries) != list(range(len(entries))):
        raise ValueError(f"{path}: the ranks have gaps")
    return [entries[i] for i in range(len(entries))]


def _slot(hashed: int, shift: int, size: int) -> int:
    return (((hashed ^ shift * _MIX) * _MIX & _WORD) >> 32) % size


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings, by hash and displace.

    Keys fall into buckets.  Each bucket has the displacement that sends its
    keys to free slots; a bucket of one key stores its slot itself, as a
    negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(max(1, self.size // 3))]
        for i, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(i)
        self.shifts = [0] * len(buckets)
        self.entry: list[int] = [-1] * self.size
        free = None
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) > 1:
                hashed = [xxhash.xxh3_64_intdigest(keys[i]) for i in members]
                shift, slots = 0, []
                while len(set(slots)) < len(members) or any(self.entry[s] >= 0 for s in slots):
                    shift += 1
                    slots = [_slot(h, shift, self.size) for h in hashed]
            elif members:
                free = free or iter([s for s, e in enumerate(self.entry) if e < 0])
                slots = [next(free)]
                shift = -slots[0] - 1
            else:
                continue
            self.shifts[b] = shift
            for s, i in zip(slots, members):
                self.entry[s] = i
        self.keys = [keys[i] for i in self.entry]

    def find(self, key: bytes) -> int:
        """Number of the key in the list given, or -1."""
        if not self.size:
            return -1
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[hashed % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else _slot(hashed, shift, self.size)
        return self.entry[slot] if self.keys[slot] == key else -1


class BytePairCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: list[bytes], whole: PerfectHash):
        import regex

        self.vocabulary, self.whole = vocabulary, whole
        ids = {token: i for i, token in enumerate(vocabulary)}
        self.single = [ids[bytes((b,))] for b in range(256)]
        self.merges = {(ids[token[:cut]], ids[token[cut:]]): i for i, token in enumerate(vocabulary)
                       for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids}
        pieces = WordMemo(lambda p: pack_ids(self.encode_piece(p.encode())), limit=400_000)
        find = regex.compile(BYTE_LEVEL_PATTERN).findall
        self.texts = TextEncoder(lambda word: b"".join(map(pieces.__getitem__, find(word))))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        known = self.whole.find(piece)
        return [known] if known >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        parts: list[int | None] = [self.single[b] for b in piece]
        end, rank = len(parts), self.merges.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i in range(end - 1) if (r := rank((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j == end or rank((parts[i], parts[j])) != merged:
                continue  # one of the two has been merged otherwise meanwhile
            parts[i], parts[j] = merged, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := rank((merged, parts[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank((parts[h], merged))) is not None:
                heapq.heappush(heap, (r, h))
        return [p for p in parts if p is not None]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that packed ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODECS: dict[int, BytePairCodec] = {}


def worker_codec(shared) -> BytePairCodec:
    """The codec of a broadcast vocabulary, built once in each worker process."""
    key = hash(tuple(shared.value[0][::97]))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BytePairCodec(*shared.value)
    return _CODECS[key]


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Ids of every whole text, and the bytes that those ids decode to.

    Returns doc_id, ids (packed little-endian 32-bit integers) and decoded.
    A NULL text is an empty one: no ids, no bytes.  Strings of special tokens
    are ordinary text.  Each row is encoded by itself, so repeated rows give
    equal results and an empty table gives none.
    """
    vocabulary = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, PerfectHash(vocabulary)))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = worker_codec(shared)
        for doc_id, ids in codec.texts.encode_rows(rows):
            yield doc_id, ids, codec.decode(ids)

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded bytes, per document."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
