"""Encode whole texts by their distinct words, a batch of texts at a time.

Sub-word tokenizers split a text into pre-tokens first and never merge across
them, so the ids of a text are the joined ids of its words.  A corpus repeats
most of its words.  A batch is therefore cut into words as one array of bytes, each
distinct word is encoded once, and the ids are gathered from there.  Words already
seen stay in a bounded memory, which forgets those not met for longest; that costs
time and never changes a result.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Pre-tokens of the byte-level vocabularies (a published split pattern).
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BATCH_CHARS = 2 << 20

_SPACE, _LINE = 32, 10
# Bytes that surely begin a character other than white space.  C2 and E1 to E3 begin some
# white space too, so a word that begins with them stays joined to the one before.
_BEGINS_WORD = np.ones(256, bool)
_BEGINS_WORD[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def _ascii_borders() -> np.ndarray:
    """For 256 * byte + next byte: whether letters, digits and other signs of ASCII change there.

    An apostrophe stays with what follows, as in 's.
    """
    kinds = np.array([b > 32 and b < 127 and 1 + chr(b).isalpha() + 2 * chr(b).isdigit() for b in range(256)], np.uint8)
    before, after = kinds[:, None], kinds[None, :]
    borders = (before > 0) & (after > 0) & (before != after)
    borders[ord("'")] = False
    return borders.ravel()


_ASCII_BORDERS = _ascii_borders()


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordMemo(dict):
    """A dict that encodes a missing word and keeps about ``limit`` of them.

    When half of them are new, the older half is forgotten, except for words met again since.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 600_000):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        value = self.older.pop(word, None)
        if value is None:
            value = self.encode(word)
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its pre-tokens.

    The last white space before a word always starts a pre-token; a line break
    there is one by itself, so the word after it starts another.  So do a letter,
    a digit and another sign of ASCII after one of another kind.
    """
    follows = _BEGINS_WORD[data[1:]]
    follows[text_starts[(text_starts > 0) & (text_starts < len(data))] - 1] = False  # the next text's
    line = (data[:-1] == _LINE) & follows
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == _SPACE) & follows | line
    cut[1:-1] |= line | _ASCII_BORDERS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    cut[text_starts] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Packed 32-bit ids of whole texts, given a function that encodes one word.

    A word is any part between two places of ``_word_starts``, white space included.
    """

    def __init__(self, encode_word: Callable[[str], bytes], remembered: int = 600_000):
        self.words = WordMemo(encode_word, remembered)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a NULL text has none."""
        encoded = [(text or "").encode() for text in texts]
        ends = np.cumsum([len(e) for e in encoded])
        joined = b"".join(encoded)
        if not joined:
            return [b""] * len(texts)
        begins = np.concatenate([[0], ends])
        starts = _word_starts(np.frombuffer(joined, np.uint8), begins)
        borders = np.append(starts, len(joined)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(joined)])
        distinct = words.dictionary_encode()
        known = [*map(self.words.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False).tolist())]
        table = np.frombuffer(b"".join(known), "<u4")
        sizes = np.array([*map(len, known)], np.int64) // 4
        codes = distinct.indices.to_numpy()
        counts = sizes[codes]
        after = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - after[:-1], counts)
        places += np.arange(len(places))
        ids = table[places].tobytes()
        cuts = (4 * after[np.searchsorted(borders, begins)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """(key, ids) for rows of a key and a text, in their order."""
        keys, texts, held = [], [], 0
        for key, text in rows:
            keys.append(key)
            texts.append(text)
            held += len(text or "")
            if held > BATCH_CHARS:
                yield from zip(keys, self.encode_all(texts))
                keys, texts, held = [], [], 0
        yield from zip(keys, self.encode_all(texts))
