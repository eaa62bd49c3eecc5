"""Token counts of a greedy longest-match tokenizer, without building the tokens.

The vocabulary is a trie whose nodes have failure links, as in linear-time
word-piece tokenization: where a word can't be followed further, the link says
which node stands for the rest of what was read, and how many tokens were
popped on the way. So each character is read once, and only numbers are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Words whose counts a worker remembers before it starts afresh.
_REMEMBERED = 500_000
_WORD = re.compile(r"\s*\S+|\s+")


class LongestMatch:
    """Counts the tokens that repeated longest match cuts a byte string into.

    The vocabulary should hold every single byte; a byte that isn't in it
    counts as one token.
    """

    def __init__(self, tokens: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for token in {*tokens, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][byte]
            ends[node] = node > 0
        # Where to go on, and how many tokens that closes, when a node has no way on for a byte.
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.link[parent], self.popped[parent]
                    while at >= 0 and byte not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    self.link[node], self.popped[node] = self.next[at][byte], popped
            level = below
        self.known: dict[str, int] = {}

    def count(self, text: bytes) -> int:
        node = total = 0
        for byte in text:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
            node = self.next[node][byte]
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total

    def count_text(self, text: str | None) -> int:
        """Tokens of all words of a text; a word includes the white space before it."""
        words = _WORD.findall(text or "")
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.count(word.encode("utf-8", "replace"))
        return sum(map(self.known.__getitem__, words))


def byte_vocabulary(path: str) -> list[bytes]:
    """Tokens of a byte-level tokenizer file, as the bytes they stand for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return [bytes(letters[c] for c in token) for token in tokens if all(c in letters for c in token)]


@lru_cache(maxsize=1)
def _automaton(path: str) -> LongestMatch:
    return LongestMatch(byte_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens) for every whole text of docs (doc_id long, text string); NULL and empty texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _automaton(vocabulary_path)
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_tokens": np.array([matcher.count_text(t) for t in batch["text"]], dtype="int64")}
            )

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_tokens long")
