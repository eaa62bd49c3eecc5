"""A hierarchical Pitman-Yor language model over words.

Every word seen in training is a context with a restaurant of its own: the
words that follow it are customers, and each table orders from the restaurant
above, which all contexts share. Its base is diffuse, so whatever it gives to
new tables is the probability of a word not seen in training. All such words are
one class: the model says how likely any of them is, not which.

The seating is sampled by Gibbs sweeps. In a sweep, the customers of one word in
one context are seated anew, given all other tables as the last sweep left them,
so pairs of words can be seated in parallel. A pair seen once has one table
whatever is drawn, so only the others are seated. Predictive probabilities are
averaged over the sweeps.

Counts and tables are rows keyed by context and word; nothing that grows with
the corpus is held by the driver or by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text import ascii_words
from stockwise.sources.tables import stage

STRENGTH = 1.0
SWEEPS = 4
#: Characters of text whose distinct words and pairs are counted or looked up together.
_CHUNK = 16_000_000
_END = b" "  # no word has a space
#: Stands for the context in rows that tell of a word alone; no word has this key.
_ALONE = 0


def _numbered(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The keys of the distinct words, every token and the one before it as places among them, and the texts' sizes.

    A key is a signed 64-bit hash. Each text ends with an end token, which is
    also the context of the next text's first word."""
    places: dict[bytes, int] = {_END: 0}
    flat = [np.zeros(1, dtype=np.int64)]
    for text in texts:
        flat.append(np.array([*(places.setdefault(w, len(places)) for w in ascii_words(text)), 0], dtype=np.int64))
    token = np.concatenate(flat)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, places), dtype=np.uint64, count=len(places)).astype(np.int64)
    return keys, token[1:], token[:-1], np.array([len(x) for x in flat[1:]], dtype=np.int64)


def _pair_counts(docs: DataFrame) -> DataFrame:
    """(context, word, n): how often each word follows each other one."""

    def rows(texts: list[str | None]) -> pd.DataFrame:
        keys, token, before, _ = _numbered(texts)
        pair, n = np.unique(before * len(keys) + token, return_counts=True)
        return pd.DataFrame({"context": keys[pair // len(keys)], "word": keys[pair % len(keys)], "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, characters = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(text)
                characters += len(text or "")
                if characters > _CHUNK:
                    yield rows(held)
                    held, characters = [], 0
        if held:
            yield rows(held)

    found = docs.select("text").mapInPandas(count, "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> float:
    """The usual estimate from how many counts are one and two."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _drawn(seeds: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for each seed and step: the same however the rows are dealt to tasks."""
    x = seeds.astype(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def seat(customers: np.ndarray, fresh: np.ndarray, step: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Number of tables after seating customers of one dish one after another.

    A customer opens a table with weight ``fresh`` + ``step`` for each table
    that the dish has, or joins one with weight customers - discount x tables.
    Late customers change these weights little and are seated together, about 3%
    of those seated at a time; the tables that they open are as many as
    expected, rounded up or down at random.
    """
    tables = np.ones(len(customers), dtype=np.int64)
    at = np.flatnonzero(customers > 1)
    seated = 1
    while len(at):
        together = np.minimum(1 + seated // 32, customers[at] - seated)
        new = fresh[at] + step[at] * tables[at]
        old = seated - discount * tables[at]
        tables[at] += np.floor(together * new / (new + old) + _drawn(seeds[at], seated)).astype(np.int64)
        seated += 1 + seated // 32
        at = at[customers[at] > seated]
    return tables


class PitmanYor:
    """The trained model: a table of words, a table of pairs, and a few numbers for each sweep."""

    def __init__(self, docs: DataFrame, seed: int = 11):
        """Train on docs (text string; a NULL text counts as empty). Without documents, every word is unseen."""
        pairs = stage(_pair_counts(docs), "pair_counts")
        once = F.count_if(F.col("n") == 1)
        words = pairs.groupBy("word").agg(F.sum("n").alias("count"), once.alias("once"))
        after = pairs.groupBy(F.col("context").alias("word")).agg(once.alias("once_after"))
        # Every token is also the context of the next one, so both have the same words and counts.
        words = stage(words.join(after, "word"), "word_counts")
        total, distinct, single = words.agg(F.sum("count"), F.count(F.lit(1)), F.sum("once")).first()
        self.total, self.distinct = total or 0, distinct
        self.discount, word_discount = _discount(pairs), _discount(words.select(F.col("count").alias("n")))

        repeated = stage(
            pairs.where("n > 1")
            .join(words.select("word", "once"), "word")
            .join(words.select(F.col("word").alias("context"), "once_after"), "context")
            .withColumn("tables_0", F.lit(1).cast("long")),
            "seating",
        )
        shared = []
        for sweep in range(SWEEPS + 1):
            tables = repeated.agg(F.sum(f"tables_{sweep}")).first()[0] or 0
            shared.append(STRENGTH + (single or 0) + tables)
            if sweep < SWEEPS:
                repeated = self._sweep(repeated, sweep, shared[-1], word_discount, seed + sweep)
        self.unseen = [(STRENGTH + word_discount * distinct) / s for s in shared[1:]]

        sweeps = range(1, SWEEPS + 1)
        of_word = repeated.groupBy("word").agg(*[F.sum(f"tables_{s}").alias(f"of_{s}") for s in sweeps])
        within = repeated.groupBy(F.col("context").alias("word")).agg(*[F.sum(f"tables_{s}").alias(f"in_{s}") for s in sweeps])
        tables_of = lambda s: F.col("once") + F.coalesce(f"of_{s}", F.lit(0))
        tables_in = lambda s: F.col("once_after") + F.coalesce(f"in_{s}", F.lit(0))
        known = words.join(of_word, "word", "left").join(within, "word", "left").select(
            F.lit(_ALONE).cast("long").alias("context"),
            "word",
            F.col("count").cast("double").alias("held"),
            F.array(*[(tables_of(s) - word_discount) / shared[s] for s in sweeps]).alias("alone"),
            F.array(*[(STRENGTH + self.discount * tables_in(s)) / (STRENGTH + F.col("count")) for s in sweeps]).alias("back_off"),
        )
        mean_tables = sum((F.col(f"tables_{s}") for s in sweeps), F.lit(0)) / SWEEPS
        held = repeated.select("context", "word", (F.col("n") - self.discount * mean_tables).alias("held"))
        held = held.unionByName(pairs.where("n = 1").select("context", "word", F.lit(1 - self.discount).alias("held")))
        #: (context, word, held): customers of a pair less the discount of its tables. Rows with context _ALONE
        #: tell of a word its count, its probability without context, and what its own restaurant passes on, by sweep.
        self.rows = held.unionByName(stage(known, "words"), allowMissingColumns=True)

    def _sweep(self, repeated: DataFrame, sweep: int, shared: float, word_discount: float, seed: int) -> DataFrame:
        """Seat the customers of every pair anew, given the tables of the last sweep."""
        last, discount = f"tables_{sweep}", self.discount
        alone = (F.col("once") + F.col("of_word") - word_discount) / shared
        weighed = (
            repeated.join(repeated.groupBy("word").agg(F.sum(last).alias("of_word")), "word")
            .join(repeated.groupBy("context").agg(F.sum(last).alias("within")), "context")
            .withColumn("fresh", (STRENGTH + discount * (F.col("once_after") + F.col("within") - F.col(last))) * alone)
            .withColumn("step", discount * alone)
            .withColumn("seed", F.xxhash64("context", "word", F.lit(seed)))
        )

        def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                n, fresh, step, seeds = (batch[c].to_numpy() for c in ("n", "fresh", "step", "seed"))
                yield batch[columns].assign(tables=seat(n, fresh, step, discount, seeds))

        columns = repeated.columns
        schema = ", ".join(f"{c} long" for c in [*columns, "tables"])
        found = weighed.select(*columns, "fresh", "step", "seed").mapInPandas(seated, schema)
        return stage(found.withColumnRenamed("tables", f"tables_{sweep + 1}"), "seating")

    def score(self, docs: DataFrame) -> DataFrame:
        """Log10 probability of every whole text of docs (doc_id long, text string; a NULL text counts as empty).

        Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
        training), train_tokens, base_score (of a unigram model with 0.1 added
        to each count) and score, one row for each row of docs. Texts are dealt
        into chunks, and each chunk looks up its distinct words and pairs.
        """
        characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        chunk = F.pmod(F.xxhash64("doc_id"), F.lit(characters // _CHUNK + 1)).cast("int").alias("chunk")
        dealt = docs.select(chunk, "doc_id", "text").repartition("chunk")
        total, distinct, unseen = self.total, self.distinct, np.array(self.unseen)

        def wanted(texts: pa.Table) -> pa.Table:
            keys, token, before, _ = _numbered(texts["text"].to_pylist())
            pair = np.unique(before * len(keys) + token)
            context = np.concatenate([keys[pair // len(keys)], np.full(len(keys), _ALONE)])
            number = np.full(len(context), texts["chunk"][0].as_py(), dtype=np.int32)
            return pa.table({"chunk": number, "context": context, "word": np.concatenate([keys[pair % len(keys)], keys])})

        def score(texts: pa.Table, model: pa.Table) -> pa.Table:
            keys, token, before, sizes = _numbered(texts["text"].to_pylist())
            size, order = len(keys), np.argsort(keys)
            context, word, held = (model[c].to_numpy() for c in ("context", "word", "held"))
            place = lambda found: order[np.searchsorted(keys, found, sorter=order)]
            single = context == _ALONE
            known = place(word[single])
            count, alone, back_off = np.zeros(size), np.tile(unseen, (size, 1)), np.ones((size, SWEEPS))
            count[known] = held[single]
            for values, column in ((alone, "alone"), (back_off, "back_off")):
                values[known] = model[column].combine_chunks().flatten().to_numpy().reshape(-1, SWEEPS)

            pair, at = np.unique(before * size + token, return_inverse=True)
            customers = np.zeros(len(pair))
            customers[np.searchsorted(pair, place(context[~single]) * size + place(word[~single]))] = held[~single]
            first, second = pair // size, pair % size
            chance = customers / (STRENGTH + count[first]) + (back_off[first] * alone[second]).mean(axis=1)
            base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
            starts = np.cumsum(sizes) - sizes
            columns = [
                texts["doc_id"],
                sizes,
                np.add.reduceat((count > 0)[token].astype(np.int64), starts),
                np.full(len(sizes), total),
                np.add.reduceat(base[token], starts),
                np.add.reduceat(np.log10(chance)[at], starts),
            ]
            return pa.table(dict(zip(("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"), columns)))

        asked = dealt.groupBy("chunk").applyInArrow(wanted, "chunk int, context long, word long")
        found = asked.join(self.rows, ["context", "word"])
        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(score, schema)
