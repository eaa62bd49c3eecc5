"""Toxic spans by a linear-chain conditional random field over words.

Labels exist for whole documents only. Words that occur in toxic documents in
several surroundings, and hardly anywhere else, label the tokens of a bounded
sample; the surroundings count, not the documents, since a copied passage
repeats all its words. The field is then fitted to those token labels: each
word has a weight from its form, beginnings and endings, so unseen forms of
toxic words are found too, and neighbours influence each other. A document's
score is the largest marginal probability of any of its words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text import bounded_sample
from stockwise.sources.tables import stage

TOKEN = re.compile(r"[^\W\d_]+")
#: Documents with a score from here on are toxic; tokens with such a marginal form the spans.
THRESHOLD = 0.7
_WEIGHTS = 1 << 17
_WINDOW = 24
#: Words whose weights a worker remembers before it starts afresh.
_REMEMBERED = 100_000
#: Texts and words that a worker handles at once.
_TEXTS_AT_ONCE, _TOKENS_AT_ONCE = 1000, 200_000
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _features(word: str) -> list[int]:
    """Hashed places of a word's form, its beginnings of 3 to 5 letters and its ending of 4, marked by kind."""
    parts = ("=" + word, "3" + word[:3], "4" + word[:4], "5" + word[:5], "$" + word[-4:])
    return [zlib.crc32(p.encode("utf-8", "replace")) % _WEIGHTS for p in parts]


@dataclass
class ToxicityModel:
    """Weights of hashed word features, and log factors of neighbouring labels (rows: label before; 1 is toxic)."""

    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "moves": self.moves, "known": {}}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log odds of each word alone."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [w for w in set(words) if w not in self.known]
        if new:
            self.known.update(zip(new, self.weights[np.array([_features(w) for w in new])].sum(axis=1).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words))

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Probability that each word is toxic, by one pass forward and one backward over all texts at once."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        alone = self.word_scores([w for i in order for w in texts[i]])
        odds = _chain_odds(np.exp(np.clip(alone, -30, 30)), np.exp(self.moves), starts, sizes)
        found: list[np.ndarray] = [np.empty(0)] * len(texts)
        for i, start, size in zip(order, starts, sizes):
            found[i] = (odds[start : start + size] / (1 + odds[start : start + size]))
        return found


def _chain_odds(alone: np.ndarray, moves: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Marginal odds of label 1 in chains laid end to end, longest first."""
    (m00, m01), (m10, m11) = moves
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # chains longer than each position
    forward, backward = alone.copy(), np.ones_like(alone)
    for t in range(1, longest):
        at = starts[: active[t]] + t
        before = forward[at - 1]
        forward[at] *= (m01 + m11 * before) / (m00 + m10 * before)
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        after = alone[at + 1] * backward[at + 1]
        backward[at] = (m10 + m11 * after) / (m00 + m01 * after)
    return np.clip(forward * backward, 0, 1e12)


def stretches(texts: DataFrame) -> DataFrame:
    """(toxic, doc_id, place, before, words, after): the texts in stretches of at most _WINDOW words, with the words around."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for toxic, doc_id, text in zip(batch["toxic"], batch["doc_id"], batch["text"]):
                words = TOKEN.findall(text.lower())
                around = ["", *words, ""]
                for i in range(0, len(words), _WINDOW):
                    piece = words[i : i + _WINDOW]
                    rows.append((toxic, doc_id, i, around[i], piece, around[i + len(piece) + 1]))
            yield pd.DataFrame(rows, columns=["toxic", "doc_id", "place", "before", "words", "after"])

    return texts.mapInPandas(cut, "toxic int, doc_id long, place int, before string, words array<string>, after string")


def toxic_words(pieces: DataFrame) -> list[str]:
    """Words whose share of the toxic texts is at least 20 times that of the clean ones, and too often there for chance.

    Occurrences count by the different words before and after them, at most once
    a text, so a passage copied into many texts is no evidence. How often is enough
    follows from a likelihood ratio, strict enough for the number of words
    tested; there is no smallest share of the texts.
    """
    sizes = {r["toxic"]: r["n"] for r in pieces.groupBy("toxic").agg(F.count_distinct("doc_id").alias("n")).collect()}
    if len(sizes) < 2:
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    by_text = pieces.select("toxic", "doc_id", F.explode("words").alias("word")).distinct()
    counts = stage(
        by_text.groupBy("word").agg(F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside")), "word_counts"
    )
    enough = math.log(100.0 * max(1, counts.count()))

    def telling(seen: Column) -> Column:
        outside, both = F.col("outside"), seen + F.col("outside")
        elsewhere = F.when(outside > 0, outside * F.log(outside / both / (1 - share))).otherwise(0)
        often = seen * sizes[0] >= 20 * outside * sizes[1]
        return (seen >= 4) & often & (seen * F.log(seen / both / share) + elsewhere >= enough)

    left = F.concat(F.array("before"), F.slice("words", 1, F.size("words") - 1))
    right = F.concat(F.slice("words", 2, F.size("words")), F.array("after"))
    places = F.arrays_zip(left.alias("left"), F.col("words").alias("word"), right.alias("right"))
    around = pieces.where("toxic = 1").select(F.explode(places).alias("place")).select("place.*")
    different = around.join(counts.where(telling(F.col("inside"))), "word").groupBy("word", "inside", "outside").agg(
        F.count_distinct("left").alias("lefts"), F.count_distinct("right").alias("rights")
    )
    return sorted(r["word"] for r in different.where(telling(F.least("inside", "lefts", "rights"))).select("word").collect())


def fit(chosen: list[list[str]], lexicon: set[str], steps: int = 80) -> ToxicityModel:
    """Fit the field to stretches of words, in which the words of ``lexicon`` are toxic."""
    chosen = sorted((p for p in chosen if p), key=len, reverse=True)
    marked = not lexicon.isdisjoint(w for p in chosen for w in p)
    model = ToxicityModel(np.zeros(_WEIGHTS), np.zeros((2, 2)))
    if not marked:
        model.weights -= 1.0  # nothing toxic to learn from: every word is clean
        return model
    flat = [w for p in chosen for w in p]
    sizes = np.array([len(p) for p in chosen])
    starts = np.cumsum(sizes) - sizes
    distinct = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    forms = np.array([_features(w) for w in distinct])
    places = np.fromiter((distinct[w] for w in flat), dtype=np.int64, count=len(flat))
    truth = np.array([w in lexicon for w in flat], dtype=float)
    inner = np.ones(len(flat), dtype=bool)
    inner[starts] = False  # words that have a neighbour before them
    right = np.flatnonzero(inner)
    speed = np.full(_WEIGHTS, 1e-8)
    move_speed = np.full((2, 2), 1e-8)
    for _ in range(steps):
        alone = np.exp(np.clip(model.weights[forms].sum(axis=1), -30, 30))[places]
        odds = _chain_odds(alone, np.exp(model.moves), starts, sizes)
        chance = odds / (1 + odds)
        by_word = np.bincount(places, truth - chance, minlength=len(distinct))
        slope = np.bincount(forms.ravel(), np.repeat(by_word, forms.shape[1]), minlength=_WEIGHTS) - 0.1 * model.weights
        speed += slope**2
        model.weights += 0.5 * slope / np.sqrt(speed)
        left, here = chance[right - 1], chance[right]
        was, now = truth[right - 1], truth[right]
        seen = np.array([[((1 - was) * (1 - now)).sum(), ((1 - was) * now).sum()], [(was * (1 - now)).sum(), (was * now).sum()]])
        expected = np.array([[((1 - left) * (1 - here)).sum(), ((1 - left) * here).sum()], [(left * (1 - here)).sum(), (left * here).sum()]])
        move_slope = seen - expected - model.moves
        move_speed += move_slope**2
        model.moves += 0.1 * move_slope / np.sqrt(move_speed)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 5000, characters: int = 8000, windows: int = 20_000) -> ToxicityModel:
    """Fit to the labelled documents (docs: doc_id, text; labels: doc_id, toxic 0 or 1).

    The sample is bounded: at most ``documents`` of each label, and of each a
    passage of at most ``characters``. Which documents is decided by the labels
    alone, so only these texts are read on. The driver gets the toxic words and
    ``windows`` stretches of _WINDOW words to fit to, half of them at most with
    toxic words. Without labels of both kinds every word counts as clean.
    """
    spark = docs.sparkSession
    sample = bounded_sample(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "toxic", documents)
    known = spark.createDataFrame([(r["doc_id"], int(r["toxic"])) for r in sample], "doc_id long, toxic int")
    texts = docs.where("text IS NOT NULL").selectExpr("doc_id", f"left(text, {characters}) AS text").join(F.broadcast(known), "doc_id")
    pieces = stage(stretches(texts), "stretches")
    lexicon = toxic_words(pieces)
    marked = F.arrays_overlap("words", F.lit(lexicon) if lexicon else F.array(F.lit(None).cast("string")))
    order = F.xxhash64("doc_id", "place")
    chosen = pieces.where(marked).orderBy(order).limit(windows // 2).select("words").collect()
    chosen += pieces.where(~F.coalesce(marked, F.lit(False))).orderBy(order).limit(windows - len(chosen)).select("words").collect()
    return fit([r["words"] for r in chosen], set(lexicon))


def _spans(text: str, chances: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of runs of toxic words."""
    lower = text.lower()
    found: list[tuple[int, int]] = []
    last = -2
    for i, match in enumerate(TOKEN.finditer(lower)):
        if chances[i] >= THRESHOLD:
            found[-1:] = [(found[-1][0], match.end())] if last == i - 1 else [*found[-1:], match.span()]
            last = i
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted, spans) for every whole text of docs (doc_id long, text string).

    spans are the offsets (start, end) of toxic passages in the lower-cased
    text. NULL texts and texts without letters have score 0 and no spans.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                scores, spans = [], []
                group: list[list[str]] = []
                waiting = 0
                for i, text in enumerate(texts):
                    group.append(TOKEN.findall(text.lower()))
                    waiting += len(group[-1])
                    if waiting < _TOKENS_AT_ONCE and i + 1 < len(texts):
                        continue
                    for place, chances in enumerate(model.marginals(group), i + 1 - len(group)):
                        scores.append(float(chances.max()) if len(chances) else 0.0)
                        toxic = _spans(texts[place], chances) if scores[-1] >= THRESHOLD else []
                        spans.append([{"start": start, "end": end} for start, end in toxic])
                    group, waiting = [], 0
                predicted = pa.array([int(score >= THRESHOLD) for score in scores], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores, pa.float64()), predicted, pa.array(spans, _SPANS)],
                    names=["doc_id", "score", "predicted", "spans"],
                )

    schema = "doc_id long, score double, predicted int, spans array<struct<start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
