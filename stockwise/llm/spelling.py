"""Spelling variants: words that differ from a far more frequent one by a single letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. That is so exactly if their common prefix and their common suffix
together cover all but one letter of the longer one. Words are therefore kept
as matrices of code points, padded on the right to compare prefixes and on the
left to compare suffixes, and whole blocks of words are compared at once.

Comparing every word with every other isn't needed: of two near words, one half
is the same. Words meet only in groups with the same first or last half. A
group of more than TILE words is dealt to blocks, and every pair of blocks is a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.sources.tables import stage

#: Letters from A to z and those of the Latin-1 supplement.
WORD = "[A-Za-zÀ-ÿ]+"
#: Shortest word and smallest number of occurrences considered.
SHORTEST, RAREST = 7, 2
#: A near word is a word's form if it occurs at least this many times as often.
RATIO = 10
#: Words in a block of a large group.
TILE = 1024
#: Letters compared at once by a worker.
CELLS = 4 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): letter runs of all texts, with A-Z in lower case, that are long and frequent enough."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RAREST)


def _halves(word: Column) -> Column:
    """The groups of a word: with words of up to its own length, and with those up to one letter longer.

    Of the ``longest - 1`` letters that near words share, half stand in the common prefix or more than half in the common suffix."""
    found = []
    for extra in (0, 1):
        longest = F.length(word) + extra
        first = F.floor(longest / 2).cast("int")
        last = (F.floor((longest - 1) / 2) + 1).cast("int")
        found.append(F.struct(longest.alias("longest"), F.lit(True).alias("leading"), F.left(word, first).alias("half")))
        found.append(F.struct(longest.alias("longest"), F.lit(False).alias("leading"), F.right(word, last).alias("half")))
    return F.array(*found)


def tiles(words: DataFrame) -> DataFrame:
    """Every word once for each comparison that it takes part in: longest, leading, half, low, high, block, word, n.

    (low, high) are the two blocks compared; both are 0 in groups of one block."""
    group = ["longest", "leading", "half"]
    grouped = words.select(F.explode(_halves(F.col("word"))).alias("group"), "word", "n").select("group.*", "word", "n")
    large = grouped.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = grouped.join(large, group, "left").withColumn("block", F.when(blocks == 1, 0).otherwise(F.pmod(F.xxhash64("word"), blocks)).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        *group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n"
    )


def _agreeing(letters: np.ndarray, size: int, shift: int) -> np.ndarray:
    """Number of leading rows in which each of the first columns equals the column ``shift`` further on."""
    same = np.ones(size - shift, dtype=bool)
    agree = np.zeros(size - shift, dtype=np.int32)
    for row in letters:
        same &= row[: size - shift] == row[shift:size]
        if not same.any():
            break
        agree += same
    return agree


def near_pairs(words: list[str], groups: np.ndarray, blocks: np.ndarray, apart: np.ndarray, leading: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of near words within each group, where the longer one has ``longest`` letters.

    ``groups`` is ascending. Words of one block aren't compared where they must
    be ``apart``. A pair that shares its first half is left to the groups made
    by first halves.
    """
    sizes = np.bincount(groups)[groups]
    order = np.lexsort((groups, -sizes))  # large groups first
    groups, blocks, apart, leading, sizes = groups[order], blocks[order], apart[order], leading[order], sizes[order]
    lengths = np.array([len(words[i]) for i in order])
    padded = "".join(words[i].ljust(longest, "\0") for i in order).encode("latin-1")
    prefixes = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, longest).T)
    padded = "".join(words[i].rjust(longest, "\0") for i in order).encode("latin-1")
    suffixes = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, longest).T[::-1])
    one, other = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for shift in range(1, int(sizes[0])):
        size = int(np.searchsorted(-sizes, -shift, side="left"))  # words in groups of more than ``shift``
        prefix = _agreeing(prefixes, size, shift)
        near = prefix + _agreeing(suffixes, size, shift) >= longest - 1
        near &= groups[: size - shift] == groups[shift:size]
        at = np.flatnonzero(near)
        to = at + shift
        fits = (np.maximum(lengths[at], lengths[to]) == longest) & (leading[at] | (prefix[at] < longest // 2))
        fits &= ~apart[at] | (blocks[at] != blocks[to])
        one.append(order[at[fits]])
        other.append(order[to[fits]])
    return np.concatenate(one), np.concatenate(other)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, both ways round, among rows that arrive in order of their group."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        keys = [row[:5] for row in rows]
        groups = np.cumsum([0, *(a != b for a, b in zip(keys, keys[1:]))])
        words, n = [row[6] for row in rows], np.array([row[7] for row in rows])
        low, high, blocks = (np.array([row[i] for row in rows]) for i in (3, 4, 5))
        one, other = near_pairs(words, groups, blocks, low != high, np.array([row[1] for row in rows]), rows[0][0])
        names = pa.array(words)
        left, right = np.concatenate([one, other]), np.concatenate([other, one])
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(left)), names.take(pa.array(right)), pa.array(n[right])], names=["word", "near", "near_n"]
        )

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and (row[0] != rows[0][0] or (len(rows) * row[0] > CELLS and row[:5] != rows[-1][:5])):
                yield compared(rows)
                rows = []
            rows.append(row)
    if rows:
        yield compared(rows)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word that has one; each step doubles the distance."""
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(after, "root", "left_semi").isEmpty():
            return links
        links = stage(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all texts by spelling.

    docs: text string (NULL and empty texts have no words); other columns are
    ignored and repeated rows count each time. Returns word, form, root, n,
    n_near and form_n: ``form`` is the most frequent near word (of equals, the
    first in code-point order) if it occurs at least RATIO times as often, else
    NULL; ``root`` is the last word that forms lead to, the word itself without
    one. An empty table gives an empty result.
    """
    words = stage(count_words(docs), "words")
    order = ["longest", "leading", "half", "low", "high"]
    pairs = tiles(words).repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare, "word string, near string, near_n long")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= RATIO * F.col("n")
    forms = stage(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "near_words",
    )
    return forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
