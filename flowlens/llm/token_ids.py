"""Token ids of whole texts by a public tokenizer file of the ``tokenizers`` library.

Text is cut at spaces and line feeds, which the vocabulary drops, and each
distinct word is encoded once for a Python worker: an invented or rare word
costs one call, a frequent one a dictionary lookup.
"""

from __future__ import annotations

import os
import re
from struct import pack

#: Encoded words that a worker remembers before it starts anew (about 100 MB).
REMEMBERED = 400_000

#: Words of ASCII and West European letters, for which normalising is just taking lower case.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: How the vocabulary's own rules split such a word in lower case.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: The vocabulary writes each byte as a printable character: these bytes as those from U+0100 on.
_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class Pieces(dict):
    """Maps a piece of a word in lower case to its ids."""

    def __init__(self, tokenize):
        super().__init__()
        self.tokenize = tokenize

    def __missing__(self, piece: str) -> bytes:
        # The vocabulary writes ASCII characters as they are.
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
        tokens = self.tokenize(written)
        ids = self[piece] = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.pieces = Pieces(self.tokenizer.model.tokenize)

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            out = self.pieces[word.lower()]
        elif _SIMPLE.fullmatch(word):
            out = b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower())))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            out = pack(f"<{len(ids)}I", *ids)
        self[word] = out
        return out

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers.

        Bytes that are not UTF-8 count as U+FFFD.
        """
        if len(self) + len(self.pieces) > REMEMBERED:
            self.clear()
            self.pieces.clear()
        words = text.decode("utf-8", "replace").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for the file at ``path``, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
