"""Token ids of whole texts by a public tokenizer file, as little-endian unsigned 32-bit bytes."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Pieces whose ids a worker remembers before it starts afresh; about 250 bytes each.
REMEMBERED = 500_000
#: A space between other white space: the tokenizers join such runs, so those texts are encoded in one go.
_RUN = r"\s \s"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: Letters and what follows them, if that can't belong to the same token: nothing, or an ASCII character that is no letter.
_WORD = re.compile(f"([{_LETTERS}]+)((?:[\0-@\\[-`{{-\x7f].*)?)", re.DOTALL)


class Encoder(dict):
    """Encodes texts piece by piece and remembers the ids of each piece.

    A piece starts at a space and ends before the next. The tokenizers used
    here (byte-level BPE with leading spaces, and BPE that drops white space)
    never form a token across such a cut, unless the space stands between
    other white space. A text with one of the tokenizer's markers is encoded in
    one go, too. So the ids equal those of the whole text at a fraction
    of the work: most pieces are repeated words.

    These tokenizers also cut after a run of letters. A new word of Latin letters
    goes straight to the tokenizer's merges, written as the tokenizer would, and what follows it is looked up.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        markers = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([_RUN, *markers]))
        self.letters = {ord(c): self._written(c) for c in filter(re.compile(f"[{_LETTERS}]").match, map(chr, range(256)))}
        self.space = self._written(" a").removesuffix(self._written("a"))
        self.endings: dict[str, bytes] = {"": b""}

    def _written(self, text: str) -> str:
        """The text as the tokenizer's merges take it."""
        normalizer = self.tokenizer.normalizer
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Ids of a space and a piece that isn't remembered."""
        if len(self) >= REMEMBERED:
            self.clear()
        if piece.isascii() and piece.isalpha():
            ids = self._merged(piece)
        elif not (word := _WORD.fullmatch(piece)):
            ids = self._ids(f" {piece}")
        else:
            ids = self[word[1]] + self._ending(word[2]) if word[2] else self._merged(piece)
        self[piece] = ids
        return ids

    def _merged(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(self.space + word.translate(self.letters))]).tobytes()

    def _ending(self, text: str) -> bytes:
        if text not in self.endings:
            if len(self.endings) >= REMEMBERED // 10:
                self.endings.clear()
            self.endings[text] = self._ids(text)
        return self.endings[text]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text; a NULL text has none."""
        encoded = []
        for text in texts:
            if not text or self.whole.search(text):
                encoded.append(self._ids(text or ""))
                continue
            first, *pieces = text.split(" ")
            encoded.append(self._ids(first) + b"".join(map(self.__getitem__, pieces)))
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process."""
    return Encoder(path)
