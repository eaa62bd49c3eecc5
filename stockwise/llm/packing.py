"""Packing of documents into training sequences of a fixed length.

Sequences are planned on the number of pieces of each length, which is at most
``capacity`` numbers however many documents there are. From the longest length
down, a plan looks for one, two or three other lengths that fill the gap
exactly, as long as there are pieces of each, and uses that combination as
often as the counts allow. Lengths without exact partner go into the fullest
sequence with room (best fit). Every piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.encode import encoder
from stockwise.llm.token_store import id_lists
from stockwise.sources.tables import stage

_BATCH = 1000


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, summed: bool = False) -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut what is longer than ``capacity``.

    Returns doc_id, piece, start, length and ids, or if ``summed`` the unsigned
    CRC-32 of the ids in their place (ids_crc32), for a plan that doesn't carry
    them. All pieces of a cut document are full but its first. A NULL or empty
    text is one piece with the end id. Repeated rows are packed each.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                rows = []
                encoded = encoder(tokenizer_path).encode(batch.column("text").to_pylist())
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*rows))
                content = pa.array(map(zlib.crc32, columns[4]), pa.int64()) if summed else id_lists(columns[4])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), content],
                    names=["doc_id", "piece", "start", "length", "ids_crc32" if summed else "ids"],
                )

    content = "ids_crc32 long" if summed else "ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id long, piece int, start long, length long, {content}")


def _pair(count: np.ndarray, total: int) -> tuple[int, ...]:
    """Two available lengths with this sum, the longest possible first; () if there are none."""
    low = np.arange(1, total // 2 + 1)
    found = low[(count[low] > 0) & (count[total - low] > 0)]
    if len(found) and 2 * found[0] == total and count[found[0]] < 2:
        found = found[1:]
    return (total - int(found[0]), int(found[0])) if len(found) else ()


def _exact(count: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``; () if there are none."""
    if gap == 0 or count[gap] > 0:
        return (gap,) if gap else ()
    if pair := _pair(count, gap):
        return pair
    for longest in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if count[longest] > 0:
            count[longest] -= 1
            pair = _pair(count, gap - longest)
            count[longest] += 1
            if pair:
                return (longest, *pair)
    return ()


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often each combination of lengths forms a sequence: (times, lengths), all pieces used exactly once."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in lengths.items():
        count[length] = n
    plan: list[tuple[int, tuple[int, ...]]] = []
    rest: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while count[length] > 0:
            count[length] -= 1
            others = _exact(count, capacity - length)
            count[length] += 1
            if length < capacity and not others:
                rest[length] = int(count[length])
                count[length] = 0
                break
            used = (length, *others)
            times = min(int(count[x]) // used.count(x) for x in set(used))
            for x in used:
                count[x] -= times
            plan.append((times, used))
    return plan + _best_fit(rest, capacity)


def _best_fit(rest: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit from the longest length down, for all equal pieces at once. Open sequences are grouped by their room."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            gap = min((g for g in room if g >= length and room[g]), default=capacity)
            if gap == capacity:
                each = min(capacity // length, left)
                times = left // each
                room[capacity - each * length].append((times, (length,) * each))
                left -= times * each
                continue
            times, used = room[gap].pop()
            each = min(gap // length, left)
            filled = min(times, left // each)
            room[gap - each * length].append((filled, used + (length,) * each))
            if times > filled:
                room[gap].append((times - filled, used))
            left -= filled * each
    return [group for groups in room.values() for group in groups]


def place_pieces(pieces: DataFrame, capacity: int, buckets: int = 64) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length <= ``capacity`` and any other columns).

    Sequences are filled without gaps from offset 0. A full piece is a sequence
    of its own and takes a negative number where it stands. Pieces of any other
    length are ranked in ``buckets`` parts, so a length that most documents
    share is spread over many tasks. The table of places has at most a few rows for
    each length that a plan uses, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    alone = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    bucketed = pieces.where(F.col("length") < capacity).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = stage(bucketed.groupBy("length", "bucket").count(), "piece_counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places, used, sequence = [], defaultdict(int), 0
    for times, combination in plan_sequences(lengths, capacity):
        offset = 0
        for length in combination:
            places.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = spark.createDataFrame(places, "length long, low long, high long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = (
        bucketed.withColumn("nth", within - 1)
        .join(F.broadcast(before), ["length", "bucket"])
        .withColumn("rank", F.col("nth") + F.col("before"))
    )
    placed = ranked.join(F.broadcast(table), "length").where("rank >= low AND rank < high")
    shared = placed.select(*pieces.columns, (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")
    return shared.unionByName(alone)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, from placed pieces with their ids. A sequence has ``capacity`` pieces at most."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
