"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the ids of a range of documents in ascending doc_id order:

* header: ``TKPF`` and the number of documents, ids and blocks (three uint64)
* for each document its doc_id (int64) and its number of ids (uint64)
* for each block of 128 ids the place where its bytes start (uint64), and at
  last the place where the final one ends
* the blocks: minimum (uint32), bit width (uint8), number of exceptions
  (uint8), the places of the exceptions (uint8 each), their high parts
  (uint32 each), then the ids less the minimum, packed at the bit width

The width of a block is what 90 % of its ids need; what the others have above
it stands in the exceptions.  All numbers are little-endian.  The last block
is filled up with copies of its last id, which the reader drops.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.llm.vocabularies import byte_level_encoder
from aerowx.session import materialize, new_work_dir
from aerowx.sources.files import shared_filesystem, write_file

MAGIC = b"TKPF"
BLOCK = 128
COVERED = 0.9  # share of a block's ids that fit its bit width
FILE_BYTES = 32 << 20  # text per file, on average
PACKED_AT_ONCE = 4096  # blocks


def _pack(blocks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bytes of the blocks (rows of 128 ids), and the length of each."""
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    reach = np.partition(rest, int(COVERED * (BLOCK - 1)), axis=1)[:, int(COVERED * (BLOCK - 1))]
    widths = np.ceil(np.log2(reach.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> widths[:, None].astype(np.uint32)
    rows, places = np.nonzero(high)
    odd = np.bincount(rows, minlength=len(blocks))
    ends = np.cumsum(odd).tolist()
    places, above = places.astype(np.uint8).tobytes(), high[high > 0].astype("<u4").tobytes()
    lows, heads = low.astype("<u4").tobytes(), np.stack([widths, odd], axis=1).astype(np.uint8).tobytes()
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = rest[rows][:, :, None] >> np.arange(width, dtype=np.uint32) & 1
        lines = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little").tobytes()
        size = BLOCK // 8 * int(width)
        for i, row in enumerate(rows.tolist()):
            first, last = ends[row - 1] if row else 0, ends[row]
            packed[row] = b"".join((lows[4 * row:4 * row + 4], heads[2 * row:2 * row + 2], places[first:last],
                                    above[4 * first:4 * last], lines[size * i:size * i + size]))
    return b"".join(packed), np.array([len(p) for p in packed], np.uint64)


_UNNAMED = 1 << 63


def encode_file(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """The file for documents given as packed little-endian 32-bit ids.

    The highest bit of a document's count says that it has no doc_id.
    """
    counts = np.array([len(d) // 4 for d in documents], "<u8")
    ids = np.frombuffer(b"".join(documents), "<u4")
    if len(ids):
        ids = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)).astype(np.uint32)
    blocks = ids.reshape(-1, BLOCK)
    parts = [_pack(blocks[i:i + PACKED_AT_ONCE]) for i in range(0, len(blocks), PACKED_AT_ONCE)]
    lengths = np.concatenate([np.zeros(1, np.uint64), *(x[1] for x in parts)])
    head = np.array([len(documents), counts.sum(), len(blocks)], "<u8")
    return b"".join((MAGIC, head.tobytes(), np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
                     (counts | np.array([(i is None) * _UNNAMED for i in doc_ids], "<u8")).tobytes(),
                     np.cumsum(lengths).astype("<u8").tobytes(), *(x[0] for x in parts)))


class TokenFile:
    """Reader of one file; any range of ids is read from the blocks that hold it."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token file")
        self.content = memoryview(content)
        n, self.size, blocks = map(int, np.frombuffer(content, "<u8", 3, 4))
        self.doc_ids = np.frombuffer(content, "<i8", n, 28)
        counts = np.frombuffer(content, "<u8", n, 28 + 8 * n)
        self.named, self.counts = counts < _UNNAMED, (counts % _UNNAMED).astype(np.int64)
        self.starts = np.frombuffer(content, "<u8", blocks + 1, 28 + 16 * n).astype(np.int64)
        self.base = 28 + 16 * n + 8 * (blocks + 1)

    def _blocks(self, first: int, last: int) -> np.ndarray:
        """Ids of blocks ``first`` to ``last`` (exclusive), unpacked width by width."""
        out = np.empty((last - first, BLOCK), np.uint32)
        low = np.empty(last - first, np.uint32)
        lines: dict[int, tuple[list[int], list[memoryview]]] = {}
        patches = []
        for i in range(first, last):
            at, end = self.base + self.starts[i], self.base + self.starts[i + 1]
            low[i - first] = int.from_bytes(self.content[at:at + 4], "little")
            width, odd = self.content[at + 4], self.content[at + 5]
            if odd:
                places = np.frombuffer(self.content, np.uint8, odd, at + 6)
                patches.append((i - first, places, width,
                                np.frombuffer(self.content, "<u4", odd, at + 6 + odd)))
            rows, packed = lines.setdefault(width, ([], []))
            rows.append(i - first)
            packed.append(self.content[at + 6 + 5 * odd:end])
        for width, (rows, packed) in lines.items():
            bits = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8), bitorder="little")
            weights = np.uint32(1) << np.arange(width, dtype=np.uint32)
            out[rows] = (bits.reshape(len(rows), BLOCK, width) * weights).sum(axis=2, dtype=np.uint32)
        for row, places, width, high in patches:
            out[row, places] |= high << np.uint32(width)
        return (out + low[:, None]).ravel()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the file."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first = start // BLOCK
        ids = self._blocks(first, -(-stop // BLOCK))
        return ids[start - first * BLOCK:stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, place of its first id, ids) of each document, a run of blocks at a time."""
        ends = np.cumsum(self.counts)
        begins, held, held_from = ends - self.counts, np.empty(0, np.uint32), 0
        doc_ids = [i if named else None for i, named in zip(self.doc_ids.tolist(), self.named)]
        for doc_id, start, stop in zip(doc_ids, begins.tolist(), ends.tolist()):
            if stop > held_from + len(held):
                ahead = min(self.size, max(stop, start + PACKED_AT_ONCE * BLOCK))
                held, held_from = self.read(start, ahead), start
            yield doc_id, start, held[start - held_from:stop - held_from]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> DataFrame:
    """Write the ids of every whole text under ``path``; return the files' table.

    Each file takes a range of doc_ids, so the files in the order of ``shard``
    hold the corpus in ascending doc_id order.  Returns shard, file and
    n_tokens.  A file's name is that of its task's attempt, so a task
    that runs again leaves the first file unused and lists the new one.
    A NULL text is an empty document, which still gets its end id; documents
    that share a doc_id lie next to each other; rows without doc_id
    come first.  An empty table gives no files.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    ending = np.array([end_id], "<u4").tobytes()

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        from pyspark import TaskContext

        doc_ids, ids = [], []
        for doc_id, encoded in byte_level_encoder(content.value).encode_rows(rows):
            doc_ids.append(doc_id)
            ids.append(encoded + ending)
        if doc_ids:
            task = TaskContext.get()
            file = f"{path}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
            write_file(file, encode_file(doc_ids, ids))
            yield task.partitionId(), file, sum(map(len, ids)) // 4

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(int(size // FILE_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id"))
    return materialize(map_rows(ordered, write, "shard int, file string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and packed ids of each stored document."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, first in rows:
            store, inner = shared_filesystem(file)
            with store.open_input_stream(inner) as source:
                stored = TokenFile(source.read())
            for doc_id, start, ids in stored.documents():
                yield doc_id, first + start, ids.astype("<u4").tobytes()

    return map_rows(placed.repartition(max(1, files.count()), "file").select("file", "first"),
                    read, "doc_id long, start long, ids binary")


def stored_token_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the corpus as token files, read them back, and return a digest of each document.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32.
    """
    files = write_token_files(docs, tokenizer_file, end_id, new_work_dir(docs.sparkSession, "tokens"))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
