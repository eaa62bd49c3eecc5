"""Removal of long passages that stand elsewhere in the corpus, by prefix-free parsing and suffix sorting.

A passage of WINDOW bytes is repeated if the same bytes start earlier: in a
document with a smaller id, or further ahead in the same one. Sorting every
suffix of the corpus would find them but costs far more than the text itself,
so the corpus is first parsed into phrases and only their dictionary is sorted:

1. A rolling hash of GRAM bytes triggers the phrases: windows whose smallest
   hash stands at the same place form one phrase. A window's trigger depends on
   its own bytes alone, so equal windows are always parsed alike. A phrase is
   kept with the WINDOW - 1 bytes of the phrases after it, which is as deep as
   suffixes must be compared.
2. Equal phrases are one entry of the dictionary. All windows of its later
   occurrences are repeated.
3. Different entries can share a window only if they share a trigger. Those
   entries are sent, with their bytes, to where their trigger is dealt with. A
   suffix array, made by doubling the sorted depth, puts equal windows next to
   each other; all but the earliest are repeated.

A trigger with very many entries, such as the end of a passage that a third of
all documents share, is dealt to several tasks. Each sends on one row for each
different window, and these are compared once more. Blocks with few entries of
that trigger don't deal them, so these are sent on in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.sources.tables import stage

#: Length in bytes from which a repeated passage is removed.
WINDOW = 100
#: Length in bytes of the string whose hash triggers phrases.
GRAM = 24
#: Bytes of text that a worker parses or sorts at once.
BLOCK = 2 << 20
#: Different phrases of one trigger in a block from which the trigger is dealt to SHARDS tasks.
MANY, SHARDS = 16, 4096
_PLACE = np.uint64((1 << 24) - 1)
_ODD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every stretch of ``width`` values, by doubling stretches."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD + right
    return mixed ^ (mixed >> _SHIFT)


def _blocks(texts: Iterable[tuple[int, bytes]], most: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(doc_id, place in the document, bytes) in lists of about ``most`` bytes; longer texts in parts that overlap by WINDOW - 1."""
    block, size = [], 0
    for doc_id, text in texts:
        for at in range(0, len(text) - WINDOW + 1, most):
            part = text[at : at + most + WINDOW - 1]
            if block and size + len(part) > most:
                yield block
                block, size = [], 0
            block.append((doc_id, at, part))
            size += len(part)
    if block:
        yield block


def _parse(block: list[tuple[int, int, bytes]], many: int) -> pa.RecordBatch:
    """The phrases of a block: trigger, shard, phrase (two hashes), doc_id, start and windows.

    Of equal phrases only the earliest is sent on as such; the others are known
    to be repeated, have no trigger, and adjacent ones are joined to one row.
    """
    buffer = b"".join(part for _, _, part in block)
    sizes = np.array([len(part) for _, _, part in block])
    begins = np.cumsum(sizes) - sizes
    hashes = _over(_BYTE_VALUES[np.frombuffer(buffer, np.uint8)], GRAM, _mix)
    placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    trigger = (_over(placed, WINDOW - GRAM + 1, np.minimum) & _PLACE).astype(np.int64)

    windows = sizes - WINDOW + 1
    part = np.repeat(np.arange(len(block)), windows)
    at = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows - begins, windows)
    trigger = trigger[at]
    new = np.append(True, (trigger[1:] != trigger[:-1]) | (part[1:] != part[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(part)))
    low, part = at[first], part[first]
    gram = hashes[trigger[first]].astype(np.int64)
    digest = xxhash.xxh3_64_intdigest
    ends = low + count + WINDOW - 1
    phrase = np.fromiter((digest(buffer[a:b]) for a, b in zip(low.tolist(), ends.tolist())), np.uint64, len(low)).astype(np.int64)
    doc = np.array([d for d, _, _ in block], dtype=np.int64)[part]
    start = low - begins[part] + np.array([s for _, s, _ in block], dtype=np.int64)[part]

    order = np.lexsort((start, doc, phrase, gram))
    g, p = gram[order], phrase[order]
    head = np.append(True, (g[1:] != g[:-1]) | (p[1:] != p[:-1]))
    earliest = order[np.flatnonzero(head)][np.cumsum(head) - 1]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = (doc[earliest] != doc[order]) | (start[earliest] != start[order])
    kept = np.zeros(len(order), dtype=bool)
    kept[order[head]] = True

    grams, inverse, different = np.unique(gram[kept], return_inverse=True, return_counts=True)
    shard = np.where(different[inverse] > many, 1 + phrase[kept] % SHARDS, 0)
    crowded = grams[different > many]

    follows = np.append(False, repeated[1:] & repeated[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + count[:-1]))
    lead = np.flatnonzero(repeated & ~follows)
    joined = np.add.reduceat(np.where(repeated, count, 0), lead) if len(lead) else lead

    missing = len(lead)
    columns = {
        "gram": np.concatenate([gram[kept], crowded, phrase[lead] + start[lead]]),
        "shard": np.concatenate([shard, np.zeros(len(crowded), np.int64), np.full(missing, -1)]),
        "phrase": np.concatenate([phrase[kept], np.full(len(crowded), np.iinfo(np.int64).min), phrase[lead]]),
        "doc_id": np.concatenate([doc[kept], np.zeros(len(crowded), np.int64), doc[lead]]),
        "start": np.concatenate([start[kept], np.full(len(crowded), -1), start[lead]]),
        "windows": np.concatenate([count[kept], np.zeros(len(crowded), np.int64), joined]),
    }
    return pa.RecordBatch.from_pydict({k: v.astype(np.int64) for k, v in columns.items()})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            yield doc_id.as_py(), text.as_py() or b""


def _phrases(batches: Iterator[pa.RecordBatch], most: int, many: int) -> Iterator[pa.RecordBatch]:
    return (_parse(block, many) for block in _blocks(_documents(batches), most))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted phrases of every document."""
    for batch in batches:
        for doc_id, text, wanted in zip(batch.column("doc_id"), batch.column("text"), batch.column("wanted")):
            whole, rows = text.as_py(), pa.RecordBatch.from_struct_array(wanted.values)
            spans = zip(rows.column("start").to_pylist(), rows.column("windows").to_pylist())
            cut = pa.array([whole[a : a + n + WINDOW - 1] for a, n in spans], pa.binary())
            ids = pa.array([doc_id.as_py()] * len(cut), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("gram"), rows.column("shard"), ids, rows.column("start"), cut], names=["gram", "shard", "doc_id", "start", "bytes"]
            )


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of ranks."""
    return np.unique(first * np.uint64(int(second.max()) + 1) + second, return_inverse=True)[1].astype(np.uint64)


def suffix_ranks(text: bytes) -> np.ndarray:
    """Rank of the suffix at each place by its first WINDOW bytes; equal where these are equal. Shorter suffixes have none."""
    ranks, depth = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        if depth < 8:  # so few bytes are their own number
            ranks = (ranks[:-step] << np.uint64(8 * step)) | ranks[step:]
        else:
            ranks = _ranks(ranks[:-step], ranks[step:]) if depth > 8 else _ranks(*_dense(ranks, step))
        depth += step
    return ranks


def _dense(numbers: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    ranks = np.unique(numbers, return_inverse=True)[1].astype(np.uint64)
    return ranks[:-step], ranks[step:]


def _compare(rows: list[tuple], parted: set[tuple]) -> pa.RecordBatch:
    """Repeated windows among phrases (gram, shard, doc_id, start, bytes).

    Of triggers whose phrases are not all at hand (``parted``, or dealt to
    shards), the earliest of each set of equal windows is listed too, with its
    hash in two numbers.
    """
    text = b"".join(r[4] for r in rows)
    sizes = np.array([len(r[4]) for r in rows])
    windows = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(rows)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = within + (np.cumsum(sizes) - sizes)[row]
    rank = suffix_ranks(text)[at]
    doc = np.array([r[2] for r in rows], dtype=np.int64)[row]
    start = np.array([r[3] for r in rows], dtype=np.int64)[row] + within

    order = np.lexsort((start, doc, rank))
    head = np.append(True, rank[order][1:] != rank[order][:-1])
    earliest = order[np.flatnonzero(head)][np.cumsum(head) - 1]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = (doc[earliest] != doc[order]) | (start[earliest] != start[order])
    lead = np.flatnonzero(repeated & ~np.append(False, repeated[:-1] & (row[1:] == row[:-1])))
    length = np.add.reduceat(repeated.astype(np.int64), lead) if len(lead) else lead

    unsure = np.array([r[1] > 0 or r[:2] in parted for r in rows])
    asked = order[head][unsure[row[order[head]]]]
    digests = b"".join(xxhash.xxh3_128_digest(text[a : a + WINDOW]) for a in at[asked].tolist())
    halves = np.frombuffer(digests, dtype=">i8").astype(np.int64).reshape(-1, 2)
    known = [None] * len(lead)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": np.concatenate([doc[lead], doc[asked]]),
            "start": np.concatenate([start[lead], start[asked]]),
            "windows": np.concatenate([length, np.ones(len(asked), np.int64)]),
            "high": pa.array(known + halves[:, 0].tolist(), pa.int64()),
            "low": pa.array(known + halves[:, 1].tolist(), pa.int64()),
        }
    )


def _sort(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Compare phrases, which arrive in order of their trigger, in blocks."""
    rows: list[tuple] = []
    size, begun = 0, None  # begun: trigger whose first phrases were in the block before
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > most:
                last = rows[-1][:2]
                continued = last if row[:2] == last else None
                yield _compare(rows, {begun, continued})
                rows, size, begun = [], 0, continued
            rows.append(row)
            size += len(row[4])
    if rows:
        yield _compare(rows, {begun})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of every document outside its repeated windows, and the removed stretches."""
    for batch in batches:
        kept, removed, sizes = [], [], []
        for text, found in zip(batch.column("text"), batch.column("repeats")):
            whole = text.as_py() or b""
            spans: list[dict[str, int]] = []
            for start, windows in sorted((r["start"], r["windows"]) for r in found.as_py() or ()):
                end = start + windows + WINDOW - 1
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            cuts = [0, *(place for s in spans for place in (s["start"], s["end"])), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            removed.append(spans)
            sizes.append(len(whole))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_windows(texts: DataFrame, block: int = BLOCK, many: int = MANY) -> DataFrame:
    """(doc_id, start, windows): stretches of window starts that are repeated; together they hold each once or more.

    texts: doc_id long, text binary.
    """
    key = ["gram", "shard"]
    phrases = texts.mapInArrow(partial(_phrases, most=block, many=many), "gram long, shard long, phrase long, doc_id long, start long, windows long")
    entry = Window.partitionBy(*key, "phrase").orderBy("doc_id", "start")
    trigger = Window.partitionBy(*key)
    first = F.first(F.struct("doc_id", "start")).over(entry) == F.struct("doc_id", "start")
    shared = (F.col("shard") > 0) | (F.min("phrase").over(trigger) < F.max("phrase").over(trigger))
    # A trigger that another block dealt to shards has phrases there too, so what is left of it counts as one more shard.
    dealt = (F.col("shard") == 0) & (F.min("windows").over(trigger) == 0)
    judged = phrases.repartition(*key).withColumns(
        {"repeated": (F.col("shard") == -1) | ~first, "shared": shared, "shard": F.when(dealt, SHARDS + 1).otherwise(F.col("shard"))}
    )
    judged = stage(judged.where("windows > 0 AND (repeated OR shared)").drop("phrase"), "phrases")

    wanted = judged.where("NOT repeated").groupBy("doc_id").agg(F.collect_set(F.struct(*key, "start", "windows")).alias("wanted"))
    cut = texts.join(wanted, "doc_id").mapInArrow(_cut, "gram long, shard long, doc_id long, start long, bytes binary")
    together = cut.repartition(*key).sortWithinPartitions(*key)
    compared = stage(
        together.mapInArrow(partial(_sort, most=block), "doc_id long, start long, windows long, high long, low long"), "compared"
    )
    equal = Window.partitionBy("high", "low").orderBy("doc_id", "start")
    earliest = F.first(F.struct("doc_id", "start")).over(equal) == F.struct("doc_id", "start")
    met_again = compared.where("high IS NOT NULL").withColumn("earliest", earliest).where("NOT earliest")
    columns = ["doc_id", "start", "windows"]
    return judged.where("repeated").select(columns).unionByName(compared.where("high IS NULL").select(columns)).unionByName(met_again.select(columns))


def remove_repeats(docs: DataFrame, block: int = BLOCK, many: int = MANY) -> DataFrame:
    """Cut every passage of WINDOW or more bytes that starts earlier in the corpus too.

    docs: doc_id long, text string (UTF-8; NULL counts as empty); other columns
    are ignored. A byte goes if any repeated passage covers it; repeats are
    judged on the texts as given, never across documents. Returns doc_id,
    n_bytes, removed (array of start and end, in order) and kept (the remaining
    bytes, which a cut inside a character can leave broken). Rows that share a
    doc_id count as one document, so copies of a row all get the same result.
    An empty table gives an empty result. ``block`` and ``many`` bound the work
    of one step and never change the result.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    repeats = repeated_windows(texts, block, many).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(_remove, schema)
