"""Runs of words that repeat with a period, found by minimizers at several scales.

A run is a stretch of words in which each word equals the one a period before,
at least REPEATS periods and SHORTEST words long, that cannot be made longer.
Looking for it at every period would take time in proportion to the square of
the text, so each scale looks only for periods from P up to 2P:

* every stretch of P/4 words has a hash, and the places where it is smallest
  within P/4 places around are minimizers. Inside a run, they repeat at the
  distance of the period;
* of equal minimizers that follow each other within P/8 places only the first
  counts, so text that repeats at a shorter distance gives few of them;
* two equal minimizers P to 2P apart are a seed. The words between are compared
  outward from it, which confirms the period and gives the ends of the run.

A run of REPEATS periods always has such a pair: one period is left to look in
when both minimizers and their surroundings have to lie inside. Periods under
SMALLEST_SCALE are found by comparing the text with itself at each such lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Periods and words that a run has at least.
REPEATS, SHORTEST = 3, 24
#: Periods under this are found by direct comparison.
SMALLEST_SCALE = 16
#: Words that a worker searches at once; a longer text is searched whole.
BLOCK = 1 << 20
_ODD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def _lag_runs(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches with period ``lag``, also if that isn't their smallest."""
    breaks = np.flatnonzero(words[lag:] != words[:-lag])
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(words) - lag) + lag
    long = ends - starts >= max(SHORTEST, REPEATS * lag)
    return starts[long], ends[long]


def _smallest_around(values: np.ndarray, radius: int) -> np.ndarray:
    """The smallest value from ``radius`` places before to ``radius`` places after each place."""
    width = 2 * radius + 1
    padded = np.pad(values, radius, constant_values=np.iinfo(np.uint64).max)
    done = 1
    while done < width:
        step = min(done, width - done)
        padded = np.minimum(padded[:-step], padded[step:])
        done += step
    return padded


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances (``scale`` to twice that) of equal minimizers."""
    at = np.flatnonzero(hashes == _smallest_around(hashes, scale // 4))
    at = at[np.argsort(hashes[at], kind="stable")]
    value = hashes[at]
    near = (value[1:] == value[:-1]) & (at[1:] - at[:-1] <= scale // 8)
    at = at[np.append(True, ~near)]
    value = hashes[at]
    places, distances, step = [], [], 1
    while step < len(at):
        distance = at[step:] - at[:-step]
        close = (value[step:] == value[:-step]) & (distance < 2 * scale)
        if not close.any():
            break
        found = close & (distance >= scale)
        places.append(at[:-step][found])
        distances.append(distance[found])
        step += 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *distances])


def _reach(one: np.ndarray, other: np.ndarray) -> int:
    """Number of leading places at which two arrays agree, looked up in growing steps."""
    size, at, step = min(len(one), len(other)), 0, 64
    while at < size:
        end = min(at + step, size)
        differ = one[at:end] != other[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period; ``longest`` is the length of the longest text.

    ``words`` are integers, equal for equal words. Texts are told apart by a
    number between them that occurs once.
    """
    found: dict[tuple[int, int], int] = {}  # smallest period of each stretch
    for lag in range(1, min(SMALLEST_SCALE, longest // REPEATS + 1)):
        for start, end in zip(*(ends.tolist() for ends in _lag_runs(words, lag))):
            found.setdefault((start, end), lag)
    hashes = (words.astype(np.uint64) + np.uint64(1)) * _ODD
    hashes ^= hashes >> _SHIFT
    width, scale = 1, SMALLEST_SCALE
    while scale * REPEATS <= longest:
        while width < scale // 4:
            hashes = hashes[:-width] * _ODD + hashes[width:]
            hashes ^= hashes >> _SHIFT
            width *= 2
        places, periods = _seeds(hashes, scale)
        order = np.lexsort((places, periods))
        last_period = covered = 0
        for at, period in zip(places[order].tolist(), periods[order].tolist()):
            if period == last_period and at + period < covered:
                continue
            start = at - _reach(words[:at][::-1], words[: at + period][::-1])
            end = at + period + _reach(words[at:], words[at + period :])
            last_period, covered = period, end
            if end - start >= max(SHORTEST, REPEATS * period):
                found[start, end] = min(period, found.get((start, end), period))
        scale *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of each run, its words joined by one space."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(word for word, keep in zip(words, kept.tolist()) if keep)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _search(doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and collapsed text of some documents, whose words are searched as one sequence."""
    long = [i for i, words in enumerate(texts) if len(words) >= SHORTEST]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if long:
        joined = np.array([word for i in long for word in (*texts[i], None)], dtype=object)
        numbers, known = pd.factorize(joined)
        gaps = numbers < 0
        numbers[gaps] = len(known) + np.arange(gaps.sum())
        begins = np.cumsum([0, *(len(texts[i]) + 1 for i in long)])
        for start, length, period in find_runs(numbers, max(len(texts[i]) for i in long)):
            k = int(np.searchsorted(begins, start, side="right")) - 1
            runs[long[k]].append((start - int(begins[k]), length, period))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids, pa.int64()),
            pa.array([len(words) for words in texts], pa.int64()),
            pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], _RUNS),
            pa.array([_collapsed(words, found) for words, found in zip(texts, runs)], pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n_words", "runs", "collapsed"],
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids: list[int] = []
    texts: list[list[bytes]] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            words = (text.as_py() or b"").split()
            if texts and size + len(words) > BLOCK:
                yield _search(doc_ids, texts)
                doc_ids, texts, size = [], [], 0
            doc_ids.append(doc_id.as_py())
            texts.append(words)
            size += len(words)
    if texts:
        yield _search(doc_ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of every document, and its text with the repeats of each run left out.

    docs: doc_id long, text string; other columns are ignored. Words are
    separated by ASCII white space and compared exactly. Returns doc_id,
    n_words, runs (array of start, length, period in words, by start and
    period) and collapsed (the kept words joined by one space). A NULL or empty
    text has no words and no runs. Rows are judged each on their own, so
    repeated rows and ids are kept. An empty table gives an empty result.
    """
    texts = docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(_documents, schema)
