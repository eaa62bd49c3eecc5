"""Benchmark passages in documents, also paraphrased ones, by latent semantic search.

Passages are windows of words, weighted by inverse document frequency over the
benchmark's vocabulary, and at least by inverse frequency among its items, which
copies of an item in many documents don't change. A randomised singular value decomposition of the
items gives a few hundred latent directions, in which an item and a passage
that tells the same lie close even where words were changed. Passages close to
an item are candidates; a longest common subsequence of words and, where that
is short, the item's answer decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text import ascii_words

#: Sizes of the windows in words; each moves by a quarter of its size. An item is sought in the smallest that holds
#: it, a longer one than all by its parts in the largest.
WINDOWS = (16, 32, 64, 128)
#: Words in more than this share of the documents count only by how rare they are among the items.
COMMON = 0.05
#: Least cosine of a candidate.
CLOSE = 0.4
#: Share of an item's words, in order, that proves a copy by itself.
COPIED = 0.75
#: Share that suffices if the item's answer is there too.
PARAPHRASED = 0.5
ANSWERED = 0.8
_PLAIN = methodcaller("strip", b".,;:!?\"'()[]|*%#$&")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without the signs around them."""
    return list(filter(None, map(_PLAIN, ascii_words(text))))


@dataclass
class LatentIndex:
    """A benchmark in latent space."""

    item_ids: list[int]
    items: list[list[bytes]]
    answers: list[frozenset[bytes]]
    places: dict[bytes, int]  # of each benchmark word
    idf: np.ndarray  # by place; the last, for all other words, is 0
    directions: np.ndarray  # latent vector of each word, times its weight
    owners: np.ndarray  # item of each part; only items longer than the largest window have several
    latent: np.ndarray  # unit vector of each part
    sizes: np.ndarray  # window size for each part
    weights: np.ndarray  # sum of each part's word weights

    postings: np.ndarray  # items with each word, word after word
    posting_ends: np.ndarray

    def __post_init__(self):
        self.lengths = np.array([len(words) for words in self.items])
        #: Different words that a leak needs of each item, in any order.
        self.needed = PARAPHRASED * self.lengths - self.lengths + np.bincount(self.postings, minlength=len(self.items))

    def possible(self, at: np.ndarray) -> np.ndarray:
        """For each item, whether a text with these words has as many of its words as a leak needs, in any order."""
        present = np.unique(at[at < len(self.places)])
        ends = self.posting_ends[present]
        sizes = ends - np.where(present > 0, self.posting_ends[present - 1], 0)
        listed = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        shared = np.bincount(self.postings[listed], minlength=len(self.items))
        return shared >= self.needed

    def lookup(self, words: list[bytes]) -> np.ndarray:
        other = len(self.places)
        return np.fromiter(map(self.places.get, words, repeat(other)), dtype=np.int32, count=len(words))


def document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each word of the vocabulary, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text"):  # one text at a time: a batch of long ones is large as Python objects
                different = set(map(_PLAIN, set(ascii_words(text.as_py()))))
                seen.update(map(vocabulary.__getitem__, vocabulary.keys() & different))
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], names=["place", "n"])

    found = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = {r["place"]: r["n"] for r in found}
    return counts.pop(-1, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary))], dtype=float)


def _subspace(items: list[tuple[np.ndarray, np.ndarray]], columns: int, rank: int, rounds: int) -> np.ndarray:
    """Leading right singular vectors of the weighted items, found by randomised subspace iteration."""
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((columns, min(rank, columns))))[0]
    for _ in range(rounds):
        product = np.zeros_like(basis)
        for at, weights in items:
            product[at] += np.outer(weights, weights @ basis[at])
        basis = np.linalg.qr(product)[0]
    return basis


def _parts(words: list[bytes]) -> list[list[bytes]]:
    """Parts that fill the largest window, the last one up to the item's end; a shorter item is its own part."""
    size = WINDOWS[-1]
    return [words[i : i + size] for i in [*range(0, len(words) - size, size), max(0, len(words) - size)]]


def build_index(docs: DataFrame, benchmark: list, rank: int = 256, rounds: int = 4) -> LatentIndex | None:
    """Index benchmark rows (item_id, text and, if there is one, answer).

    Word weights come from all documents and items, the latent directions from
    all items: what a passage has outside of these doesn't bring it closer to any item. Without an answer, an item's rarest
    words stand in for it. Items without words are left out; None if no item
    has words.
    """
    rows = [(r["item_id"], plain_words(r["text"]), r.asDict().get("answer")) for r in benchmark if r["item_id"] is not None]
    rows = sorted((r for r in rows if r[1]), key=lambda r: r[0])
    if not rows:
        return None
    places = {w: i for i, w in enumerate(sorted({w for _, words, _ in rows for w in words}))}
    documents, counts = document_frequencies(docs, places)
    among_items = np.bincount([places[w] for _, words, _ in rows for w in set(words)], minlength=len(places))
    least = np.log((len(rows) + 1) / (among_items + 0.5))
    idf = np.append(np.maximum(np.log((documents + 1) / (counts + 0.5) * COMMON), least), 0.0)
    parts = [(i, part) for i, (_, words, _) in enumerate(rows) for part in _parts(words)]
    items = []
    for _, words in parts:
        at, times = np.unique([places[w] for w in words], return_counts=True)
        weights = times * idf[at]
        items.append((at, weights / np.linalg.norm(weights)))
    basis = _subspace(items, len(places), rank, rounds)
    latent = np.stack([weights @ basis[at] for at, weights in items])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True).clip(1e-9)
    directions = np.vstack([basis * idf[:-1, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
    answers = [
        frozenset(plain_words(answer) or sorted(set(words), key=lambda w: (-idf[places[w]], w))[: max(3, len(words) // 5)])
        for _, words, answer in rows
    ]
    sizes = np.array([min(w for w in WINDOWS if w >= len(words)) for _, words in parts])
    weights = np.array([idf[[places[w] for w in words]].sum() for _, words in parts])
    owners = np.array([i for i, _ in parts])
    pairs = np.array(sorted((places[w], i) for i, (_, words, _) in enumerate(rows) for w in set(words)))
    return LatentIndex(
        [r[0] for r in rows],
        [r[1] for r in rows],
        answers,
        places,
        idf,
        directions,
        owners,
        latent.astype(np.float32),
        sizes,
        weights,
        pairs[:, 1],
        np.cumsum(np.bincount(pairs[:, 0], minlength=len(places))),
    )


def common_subsequence(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence of words, with one bit for each word of the item."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _block_sums(index: LatentIndex, at: np.ndarray, size: int) -> np.ndarray:
    """Latent sums of blocks of ``size`` words, followed by enough empty blocks for windows that end after the text."""
    blocks = np.zeros((-(-len(at) // size) + 4 * WINDOWS[-1] // WINDOWS[0], index.directions.shape[1]), dtype=np.float32)
    for i in range(size):
        words = at[i::size]
        blocks[: len(words)] += index.directions[words]
    return blocks


def _candidates(index: LatentIndex, at: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Windows close to each item or a part of it.

    Items that the text lacks too many words of, and windows with too little
    weight to hold half of any part, are passed over."""
    wanted = index.possible(at)[index.owners]
    if not wanted.any():
        return {}
    total = np.concatenate([[0.0], np.cumsum(index.idf[at])])
    blocks = None
    found: dict[int, list[tuple[int, int]]] = {}
    for window in WINDOWS:  # of four blocks each; twice the window has twice the blocks
        parts, step = np.flatnonzero(wanted & (index.sizes == window)), window // 4
        if blocks is not None:
            blocks = pairs[::2]
        elif len(parts):
            blocks = _block_sums(index, at, step)
        else:
            continue
        pairs = blocks[:-1] + blocks[1:]
        if not len(parts):
            continue
        starts = np.arange(0, max(1, len(at) - window // 2), step)
        ends = np.minimum(starts + window, len(at))
        heavy = np.flatnonzero(total[ends] - total[starts] >= 0.5 * index.weights[parts].min())
        for i in range(0, len(heavy), 4096):
            chosen = heavy[i : i + 4096]
            vectors = pairs[chosen] + pairs[chosen + 2]
            least = CLOSE * np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-9)
            for row, part in zip(*np.nonzero(vectors @ index.latent[parts].T >= least[:, None])):
                found.setdefault(int(index.owners[parts[part]]), []).append((int(starts[chosen[row]]), int(ends[chosen[row]])))
    return found


def leaks_in(text: str | None, index: LatentIndex) -> list[tuple[int, float]]:
    """(item_id, share of the item's words found in order) for every benchmark item that the text contains."""
    words = plain_words(text)
    if not words:
        return []
    leaks = []
    for item, spans in _candidates(index, index.lookup(words)).items():
        wanted, best = index.items[item], 0.0
        different = frozenset(wanted)
        for start, end in spans:
            passage = words[max(0, start - len(wanted)) : end + len(wanted)]
            # Words in common, in any order, are at least as many as those in order and far quicker to count.
            most = (len(different.intersection(passage)) + len(wanted) - len(different)) / len(wanted)
            if most < PARAPHRASED or most <= best:
                continue
            answered = len(index.answers[item].intersection(passage)) >= ANSWERED * len(index.answers[item])
            least = PARAPHRASED if answered else COPIED
            share = common_subsequence(wanted, passage) / len(wanted) if most >= least else 0.0
            if share >= least:
                best = max(best, share)
            if best == 1:
                break
        if best:
            leaks.append((index.item_ids[item], best))
    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = 5_000) -> DataFrame:
    """(doc_id, item_id, share) for every document that contains a benchmark item, whole or paraphrased.

    docs: doc_id long, text string; benchmark: item_id, text and perhaps
    answer. All texts are searched as wholes. The benchmark is a stated set of
    queries and is searched in blocks of ``items_at_once``, which bounds what
    each task holds. NULL and empty texts contain nothing; an empty benchmark
    gives an empty result.
    """
    schema = "doc_id long, item_id long, share double"
    result = docs.sparkSession.createDataFrame([], schema)
    ids = [r["item_id"] for r in benchmark.select("item_id").where("item_id IS NOT NULL").distinct().orderBy("item_id").collect()]
    for i in range(0, len(ids), items_at_once):
        block = ids[i : i + items_at_once]
        index = build_index(docs, benchmark.where(F.col("item_id").between(block[0], block[-1])).collect())
        if index is None:
            continue

        def search(batches: Iterator[pa.RecordBatch], index: LatentIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(batch.column("doc_id"), batch.column("text"))
                rows = [(doc_id.as_py(), *leak) for doc_id, text in texts for leak in leaks_in(text.as_py(), index)]
                columns = zip(*rows) if rows else ([], [], [])
                types = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "share"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result
