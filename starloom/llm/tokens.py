"""Byte-level BPE token ids of whole texts, with a cache of repeated words.

The tokenizer never joins a character with the white space after it, so a text can be cut there
and its pieces encoded apart with the same ids. Most pieces are words seen before.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: White space with the word after it. Only plain white space is cut at.
_PIECES = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: Characters on which libraries disagree whether they are white space, or rare kinds of it. A text
#: that holds one is encoded as a whole.
_ODD_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]")
#: A word and the signs after it. An apostrophe may belong to either, so it is not split off.
_WORD_AND_SIGNS = re.compile(r"(.*[^\W\d_])([^\w\s']+)", re.S)
#: Latin letters with at most one space before them: always a single word to a byte-level tokenizer.
_LATIN = [chr(c) for c in range(0x250) if chr(c).isalpha() and (c < 0x80 or c >= 0xC0)]
_ONE_WORD = re.compile(f" ?[{''.join(_LATIN)}]+")
#: Pieces kept per Python worker, and the longest piece kept.
_CACHED, _LONGEST = 1_000_000, 60


def default_tokenizer() -> str:
    """Path of the default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder(dict):
    """Maps pieces of text to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names within a text are ordinary text
        split = self.tokenizer.pre_tokenizer
        self.model = None
        if isinstance(split, ByteLevel) and split.use_regex and self.tokenizer.normalizer is None:
            # A single word needs no splitting; its merges alone take a third of the time.
            self.model = self.tokenizer.model
            spell = ByteLevel(add_prefix_space=False, use_regex=False)
            self.spelling = {ord(c): spell.pre_tokenize_str(c)[0][0] for c in [" ", *_LATIN]}

    def __missing__(self, piece: str) -> bytes:
        short = len(piece) <= _LONGEST
        if short and self.model and _ONE_WORD.fullmatch(piece):
            tokens = self.model.tokenize(piece.translate(self.spelling))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        elif short and (parts := _WORD_AND_SIGNS.fullmatch(piece)):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if short:
            if len(self) >= _CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def document_ids(text: str, path: str, end_id: int) -> np.ndarray:
    """Ids of the whole text and ``end_id`` after them."""
    return np.frombuffer(encoder(path).encode(text) + int(end_id).to_bytes(4, "little"), "<u4")
