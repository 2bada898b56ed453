"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, as documents attend only to themselves).  Pieces are taken
longest first.  Each goes to the open sequence in which it fits under every
capacity and that scores best: by the smallest norm of what is left, or by the
largest dot product of the piece with the room there is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.rows import map_rows
from aerowx.llm.vocabularies import word_end_encoder
from aerowx.session import materialize

PIECES_PER_TASK = 16_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; documents and attention cost are free by default."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens**2], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm",
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> np.ndarray:
    """Sequence number of each piece; ``lengths`` must descend.

    Each piece must fit into an empty sequence.
    """
    full, weight = capacity.vector(), np.array(weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64)**2], axis=1) / full
    if len(needs) and needs.max() > 1 + 1e-12:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    smallest = needs.min(axis=0) if len(needs) else None
    chosen = np.empty(len(lengths), np.int64)
    room, names, opened, n = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    for i, need in enumerate(needs):
        left = room[:n] - need
        fits = (left >= -1e-12).all(axis=1)
        if fits.any():
            score = (left**2 @ weight) if rule == "norm" else -(room[:n] @ (need * weight))
            best = int(np.where(fits, score, np.inf).argmin())
            room[best] = left[best]
        else:
            if n == len(room):
                room, names = np.concatenate([room, room]), np.concatenate([names, names])
            best, n = n, n + 1
            room[best], names[best], opened = 1 - need, opened, opened + 1
        chosen[i] = names[best]
        if (room[best] < smallest - 1e-12).any():  # nothing fits in any more
            n -= 1
            room[best], names[best] = room[n], names[n]
    return chosen


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, most: int) -> DataFrame:
    """Ids of whole documents, cut only where a document exceeds ``most`` tokens.

    Returns doc_id, piece, start, length and ids_crc32.  A NULL text is empty
    and has its end id alone.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    ending = np.array([end_id], "<u4").tobytes()

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, encoded in word_end_encoder(content.value).encode_rows(rows):
            ids = encoded + ending
            for piece, at in enumerate(range(0, len(ids), 4 * most)):
                part = ids[at:at + 4 * most]
                yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

    return map_rows(docs.select("doc_id", "text"), cut,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: Capacity, rule: str = "norm") -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces.

    Pieces are dealt by hash into groups of about ``PIECES_PER_TASK``, each
    packed by one task; a group leaves at most a few sequences partly filled.
    Repeated rows are packed as often as they occur.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_TASK))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence = best_fit(group["length"].to_numpy(), capacity, rule)
        offset = group["length"].groupby(sequence).cumsum() - group["length"]
        return group.assign(sequence_id=(key[0] << 32) + sequence, offset=offset).drop(columns="task")

    # pandas would turn a column with a NULL into floats, which can't hold every id.
    ids = {"named": F.col("doc_id").isNotNull(), "doc_id": F.coalesce("doc_id", F.lit(0).cast("long"))}
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, named boolean, "
              "sequence_id long, offset long")
    return (pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).withColumns(ids)
            .groupBy("task").applyInPandas(pack, schema)
            .withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop("named"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int,
                   capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Tokenize all documents and pack them into as few sequences as best fit finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset (its place in the sequence, without gaps from 0).  Rows with a NULL or
    repeated doc_id are packed like all others; an empty table gives no rows.
    """
    most = min(capacity.tokens, int((capacity.attention or capacity.tokens**2)**0.5))
    pieces = tokenized_pieces(docs, tokenizer_file, end_id, most)
    return pack_pieces(materialize(pieces, "pieces"), capacity, rule)
