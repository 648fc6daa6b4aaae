"""Token ids and token counts of whole texts, with what each word gives kept.

Invented, misspelt and foreign words apart, a corpus repeats its words, so most
words are looked up instead of encoded.  A tokenizer for which words do not
stand alone gets whole texts.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Words kept by one Python worker, about 45 MB; at this many it starts anew.  An executor has several workers.
#: A dict makes room for more words at 349,525.
KNOWN_WORDS = 340_000
KNOWN_LENGTH = 40

#: Marks that always end a word of letters; an apostrophe may not.
MARKS = '.,;:!?*%$#&"()'

PROBE = "It's 12 o'clock,\nsaid  Anä Émile: don't— ever\t(x) <|endoftext|> go... \n\nÁ end</s> of<s> it"


@lru_cache(maxsize=64)
def _packer(n: int):
    return struct.Struct(f"<{n}I").pack


def _packed(ids: list[int]) -> bytes:
    return _packer(len(ids))(*ids)


class _Kept(dict):
    """Word to result; a missing word is worked out and kept.

    A word made of others, as with a capital or a comma, is left out while these
    are new themselves: most such words don't come again.
    """

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, word: str):
        known = len(self)
        found = self.work(word)
        if len(self) == known and len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


class TokenIds:
    """Ids of texts by a tokenizer file of the tokenizers library, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model  # each access makes a new object
        self.kept = _Kept(self._word)
        # Words of Latin letters go straight to the model, spelt in its bytes, where that makes no difference.
        spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = (chr(c) for c in range(0xAA, 0x180) if chr(c).isalpha())
        self.spelt = {ord(c): spelling.pre_tokenize_str(c)[0][0] for c in letters}
        plain = ("Token", "unbelievableness", "DON", "zzxqy", "s", "Élève", "größe", "ÑandÚ", "œuvre", "ij")
        self.plain = all(self._whole(w) == self._plain(w.lower()) for w in plain)
        self.plain &= self._whole("Wörd. s,!! t***") == b"".join(map(self._whole, ("wörd", ".", "s", ",!!", "t", "***")))
        self.by_word = self._whole(PROBE) == self._joined(PROBE)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _plain(self, word: str) -> bytes:
        """Ids of a word of small letters."""
        return _packed([t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelt))])

    def _word(self, word: str) -> bytes:
        if self.plain and word and "İ" not in word:
            if word.isascii() and word.isalpha() and word.islower():
                return self._plain(word)
            letters = word.rstrip(MARKS)
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0180"):
                if len(letters) < len(word):
                    return self.kept[letters] + self.kept[word[len(letters) :]]
                return self._plain(word) if word.islower() else self.kept[word.lower()]
        return self._whole(word)

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.kept.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> np.ndarray:
        """Little-endian unsigned 32-bit ids of the whole text."""
        return np.frombuffer(self._joined(text) if self.by_word else self._whole(text), "<u4")


class PieceCounts:
    """Number of pieces of texts by a sentencepiece model, without begin and end."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.kept = _Kept(self._whole)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # Merges stay inside words when no piece goes on after a word has ended.
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def _whole(self, text: str) -> int:
        return len(self.model.encode(text))

    def count(self, text: str) -> int:
        """Number of pieces of the whole text."""
        words = text.split(" ")
        # Runs of spaces have pieces of their own, and the mark is the model's own sign for a space.
        if not self.by_word or "" in words or "▁" in text:
            return self._whole(text)
        return sum(map(self.kept.__getitem__, words))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this Python worker."""
    return TokenIds(path)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """The sentencepiece model of this Python worker."""
    return PieceCounts(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
