"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Latin letters that lower-casing and normalisation map one to one.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
#: Marks and digits that end a word; apostrophes belong to contractions, and ``<|>`` to names of added tokens.
_MARK_AFTER_WORD = re.compile(f"[!-&(-;=?-@\\[-`{{}}~](?<=[{_LETTERS}].)")
#: Characters beyond Latin-1 and common punctuation may change when lower-cased before normalisation.
_OTHER = re.compile("[^\x00-\xff\u2010-\u2027\u2030-\u205e\u20ac]")


class WordEncoder(dict):
    """Maps a piece of text between spaces to its ids as little-endian bytes of 32-bit numbers.

    The tokenizer must lower-case, split at white space and drop it, and split words from the marks after
    them, as word-level BPE does; a text's ids are then those of its pieces in a row.  Texts repeat most of
    their words, so most pieces are looked up.  For that, whole texts are lower-cased and marks set apart
    first: a word is then one piece, however it is written.  Idle worker processes keep the cache, so it
    is small: when it holds ``limit`` pieces they become the older ones, and of these only those met again
    are kept when the next ``limit`` are full.
    """

    def __init__(self, tokenizer_path: str, limit: int = 150_000):
        super().__init__()
        self.limit = limit
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenize = self.tokenizer.model.tokenize
        self.names = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in (*range(0x61, 0x7B), *range(0xC0, 0x100))}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self._ids(piece)
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        self[piece] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):  # a single run of letters needs neither normalisation nor splitting
            word = piece.lower()
            ids = [t.id for t in self.tokenize(word if word.isascii() else word.translate(self.bytes_as_letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if text.isascii() or not _OTHER.search(text):
            lower = text.lower()
            if not any(name in lower for name in self.names):  # names of added tokens count only as they are written
                text = lower
        return b"".join(map(self.__getitem__, _MARK_AFTER_WORD.sub(r" \g<0>", text).replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
    return _encoders[tokenizer_path]
