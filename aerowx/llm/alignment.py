"""Align the tokens of two vocabularies over a corpus by an inverted index of bitmaps.

Both tokenizers cut the same bytes.  Tokens whose bytes overlap are linked, and
how many documents hold a pair of ids linked says how well the two ids correspond.

The corpus is dealt to chunks of at most 4096 documents.  For every pair of ids
a chunk keeps one posting: bitmaps of the documents that hold the pair,
compressed to their non-empty words of 64 bits.  There is one bitmap (plane) for each binary
digit of the number of links, so OR-merging the planes gives the documents
to count, and the planes themselves give back each document's number of links.
The counts are summed per pair and joined with the postings, which return the scores to
their documents.  No table of all links is ever made.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerowx.llm.vocabularies import byte_level_encoder, byte_level_tokens
from aerowx.session import materialize

CHUNK_DOCS = 4096  # 64 words of 64 documents
CHUNK_LINKS = 4_000_000  # a chunk ends sooner when its texts are long
CHUNK_CHARS = 1 << 20  # text that is aligned at once
_WORD = np.dtype([("word", "u1"), ("plane", "u1"), ("bits", "<u8")])
_INDEX = ("chunk long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "a int, b int, docs long, words binary")

def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all tokens of two cuts of the same bytes that share a byte."""
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    first = np.searchsorted(b_ends, a_starts, side="right")
    counts = np.searchsorted(b_starts, a_ends, side="left") - first
    i = np.repeat(np.arange(len(a_ends)), counts)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)


def among(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ends are among the others; both ascend and have the same last one."""
    return others[np.searchsorted(others, ends)] == ends if len(ends) else np.zeros(0, bool)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B), many texts at a time."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece

        self.encoder, tokens = byte_level_encoder(byte_level), byte_level_tokens(byte_level)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[[*tokens.values()]] = [*map(len, tokens)]  # a letter stands for a byte
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(self.model.id_to_piece, range(len(self.model))))]
        self.b_sizes = np.array([*map(len, self.b)])
        # Every id as text, followed by the sign after it within a group, then by the one after its group's last.
        a, b = range(len(self.a_sizes)), range(len(self.b))
        self.written = [f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """(n_a, n_b, n_groups, n_links, digest) of each text, and all linked ids of A and of B, in their order."""
        b_lists = self.model.encode([text or "" for text in texts])
        spaced = [" " + text if text else "" for text in texts]
        spaced = [text if b"".join(map(self.b.__getitem__, ids)) == text.encode() else ""
                  for text, ids in zip(spaced, b_lists)]
        b_lists = [ids if text else [] for text, ids in zip(spaced, b_lists)]
        a_lists = self.encoder.encode_all(spaced)
        a, b = np.frombuffer(b"".join(a_lists), "<u4").astype(np.int64), np.array([*chain(*b_lists)], np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at_a, at_b = overlaps(a_ends, b_ends)

        a_last, b_last = among(a_ends, b_ends), among(b_ends, a_ends)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        signs = np.concatenate([a + len(self.a_sizes) * a_last, b + 2 * len(self.a_sizes) + len(self.b) * b_last])[order]

        n_a, n_b = np.array([len(ids) // 4 for ids in a_lists]), np.array([*map(len, b_lists)])
        borders = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        n_groups = np.diff(np.append(0, np.cumsum(a_last))[np.append(0, np.cumsum(n_a))])
        n_links = n_a + n_b - n_groups  # within a group, each further token adds one
        written = [*map(self.written.__getitem__, signs.tolist())]
        digests = [sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else ""
                   for i, j in zip(borders, borders[1:])]
        return [*zip(*(n.tolist() for n in (n_a, n_b, n_groups, n_links)), digests)], a[at_a], b[at_b]


@functools.lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of two vocabularies, given the contents of their files; one per process."""
    return Aligner(byte_level, pieces)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def postings(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inverted index of links, given 4096 * pair + the document's place for each.

    Returns the distinct pairs, their numbers of documents, and where in the last array, which holds the
    words of the bitmaps, each pair begins.
    """
    keys = np.sort(keys)
    first = _starts(keys)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    planes = []  # keys of 64 documents (6 bits less), then 6 bits for the plane
    for plane in range(int(times.max()).bit_length()):
        held = keys[(times >> plane & 1).astype(bool)]
        planes.append(((held & ~63) + plane, np.uint64(1) << (held & 63).astype(np.uint64)))
    places, bits = map(np.concatenate, zip(*planes))
    if len(planes) > 1:
        order = np.argsort(places, kind="stable")
        places, bits = places[order], bits[order]
    runs = _starts(places)
    places = places[runs]
    words = np.empty(len(runs), _WORD)
    words["word"], words["plane"], words["bits"] = places >> 6 & 63, places & 63, np.bitwise_or.reduceat(bits, runs)
    merged = _starts(places >> 6)
    present = np.bitwise_count(np.bitwise_or.reduceat(words["bits"], merged))
    pairs = places[merged] // CHUNK_DOCS
    begins = _starts(pairs)
    return pairs[begins], np.add.reduceat(present.astype(np.int64), begins), merged[begins], words


def _index(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Rows of two kinds: one per document, with its place in a chunk, and the postings of the chunks."""
    schema = to_arrow_schema(StructType.fromDDL(_INDEX))
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def table(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*shared.value)
        chunk, slot, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            if size:
                pairs, docs_, begins, words = postings(np.concatenate(held))
                borders = np.append(begins, len(words)) * _WORD.itemsize
                for at in range(0, len(pairs), 100_000):
                    part = slice(at, at + 100_000)
                    ends = borders[at:at + 100_001]
                    payload = words[ends[0] // _WORD.itemsize:ends[-1] // _WORD.itemsize].tobytes()
                    binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                        None, pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(payload)])
                    yield table(chunk=pa.repeat(chunk, len(binary)), a=pa.array(pairs[part] // len(tokens.b)),
                                b=pa.array(pairs[part] % len(tokens.b)), docs=pa.array(docs_[part]), words=binary)

        for ids, texts in _pieces(batches):
            if slot + len(ids) > CHUNK_DOCS or size > CHUNK_LINKS:
                yield from close()
                chunk, slot, held, size = chunk + 1, 0, [], 0
            rows, a, b = tokens.align(texts)
            slots = np.repeat(np.arange(slot, slot + len(ids)), [row[3] for row in rows])
            held.append((a * len(tokens.b) + b) * CHUNK_DOCS + slots)
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(pa.array, zip(*rows))))
            yield table(chunk=pa.repeat(chunk, len(ids)), slot=pa.array(range(slot, slot + len(ids))), doc_id=ids, **columns)
            slot, size = slot + len(ids), size + len(a)
        yield from close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Documents in pieces of at most 512 and of some million characters."""
    for batch in batches:
        ids, texts = batch.columns
        at = 0
        while at < len(texts):
            taken, chars = [], 0
            while at + len(taken) < len(texts) and len(taken) < 512 and chars < CHUNK_CHARS:
                taken.append(texts[at + len(taken)].as_py())
                chars += len(taken[-1] or "")
            yield ids.slice(at, len(taken)), taken
            at += len(taken)


def returned_scores(words: np.ndarray, counts: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per place of a chunk: links whose pair is the best of its id, and the sum of counts over links.

    ``words`` are the words of all postings; the others hold the score of each word's pair.
    """
    totals = np.zeros((2, CHUNK_DOCS // 64, 64), np.int64)
    order = np.argsort(words["word"], kind="stable")
    for at in range(0, len(order), 1 << 14):
        part = order[at:at + (1 << 14)]
        one = words[part]
        bits = np.unpackbits(np.ascontiguousarray(one["bits"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        runs = _starts(one["word"])
        for total, score in zip(totals, (best[part], counts[part])):
            weight = score.astype(np.int64) << one["plane"].astype(np.int64)
            total[one["word"][runs]] += np.add.reduceat(bits * weight[:, None], runs, axis=0)
    return totals[0].ravel(), totals[1].ravel()


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """Alignment of every document and the scores of all pairs of ids.

    ``byte_level`` is the content of a byte-level tokenizer file (A) and ``pieces`` that of a piece
    model (B).  A document is encoded as a space and its text.  The first table has one row per row of
    ``docs``: doc_id, n_a, n_b, n_groups and n_links (tokens, groups between common borders, and
    links), n_best (links whose pair is in as many documents as any of the same A id), count_sum (documents of
    the pair, summed over links) and groups_sha256, the digest of the groups' ids.  The second has a, b and docs.

    A text that is NULL or empty, or that the tokens don't give back, has no tokens: zeros and an empty digest.
    Repeated rows and rows without doc_id are documents of their own.  An empty table gives none.
    Other columns are ignored.
    """
    index = materialize(_index(docs, byte_level, pieces), "token-index")
    inverted = index.where("a is not null").select("chunk", "a", "b", "docs", "words")
    scores = materialize(inverted.groupBy("a", "b").agg(F.sum("docs").alias("docs")), "pair-scores")
    most = scores.groupBy("a").agg(F.max("docs").alias("most"))
    rated = scores.join(most, "a").select("a", "b", F.col("docs").alias("count"), (F.col("docs") == F.col("most")).alias("best"))

    # The bitmaps are moved once, to their chunk; only the ids of the pairs go to the scores and back.
    pairs = (inverted.select("chunk", "a", "b").join(rated, ["a", "b"])
             .select("chunk", "a", "b", "count", "best").toDF("chunk", "a", "b", "count", "best"))

    def give_back(held: pa.Table, scored: pa.Table) -> pa.Table:
        held, scored = (t.take(pc.sort_indices(t.select(["a", "b"]), [("a", "ascending"), ("b", "ascending")]))
                        for t in (held, scored))
        lengths = pc.binary_length(held["words"]).to_numpy() // _WORD.itemsize
        words = np.frombuffer(b"".join(held["words"].to_pylist()), _WORD)
        best, total = returned_scores(words, np.repeat(scored["count"].to_numpy(), lengths),
                                      np.repeat(scored["best"].to_numpy(), lengths))
        slots = np.flatnonzero(total)
        return pa.table({"chunk": pa.repeat(held["chunk"][0], len(slots)), "slot": pa.array(slots, pa.int32()),
                         "n_best": best[slots], "count_sum": total[slots]})

    returned = inverted.drop("docs").groupBy("chunk").cogroup(pairs.groupBy("chunk")).applyInArrow(
        give_back, "chunk long, slot int, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    aligned = index.where("a is null").join(returned, ["chunk", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
    return aligned, scores
