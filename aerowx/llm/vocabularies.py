"""Worker-side encoders over the ``tokenizers`` library, cached per process.

The tokenizer's file is read once where the job starts and sent to the
executors (a few MB, whatever the corpus), so they need no local copy.
"""

from __future__ import annotations

import functools
import os
from pathlib import Path

from aerowx.llm.words import BYTE_LEVEL_PATTERN, TextEncoder, pack_ids

# Pre-tokens of the lower-casing vocabulary with word ends.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in ascending order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class _PieceEncoder:
    """Packed 32-bit ids of pre-tokens, by the tokenizer's own merge model."""

    def __init__(self, content: str, pattern: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.find = regex.compile(pattern).findall
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")]

    def encode(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            whole = word.removeprefix(" ").isalpha()  # one piece in every pattern here
            mapped = [piece.replace(" ", self.space) for piece in ([word] if whole else self.find(word))]
        else:
            mapped = [piece.encode().decode("latin-1").translate(self.letters) for piece in self.find(word)]
        return pack_ids([token.id for piece in mapped for token in self.model.tokenize(piece)])


@functools.lru_cache(maxsize=2)
def byte_level_encoder(content: str) -> TextEncoder:
    """Encoder of whole texts for a byte-level tokenizer file.

    Strings of special tokens inside a text are ordinary text.
    """
    return TextEncoder(_PieceEncoder(content, BYTE_LEVEL_PATTERN).encode)


@functools.lru_cache(maxsize=2)
def word_end_encoder(content: str) -> TextEncoder:
    """The same for a lower-casing tokenizer with word ends, which drops white space.

    It remembers fewer words, as a pipeline's workers still hold the memory of earlier stages.
    """
    pieces = _PieceEncoder(content, WORD_END_PATTERN)
    normalize = pieces.tokenizer.normalizer.normalize_str
    return TextEncoder(lambda word: pieces.encode((word.lower() if word.isascii() else normalize(word)).lstrip(" ")),
                       remembered=240_000)


def byte_level_tokens(content: str) -> dict[str, int]:
    """Tokens of a byte-level tokenizer file, one letter for each byte, and their ids."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content).get_vocab(with_added_tokens=False)
