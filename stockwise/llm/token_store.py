"""Token ids of documents in ORC files, in ascending order of document.

Each document is one row: doc_id, shard (number of the file, ascending with
doc_id), first (ids before it in the shard), n_tokens and ids. ORC stores the
ids in stripes with integer run-length encoding, keeps the smallest and
largest doc_id for every stripe and every 10,000 rows, and a Bloom filter on
doc_id, so a read of one document or a range skips all other stripes, and a
full read is split by stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.encode import encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Documents encoded at once, which bounds a worker's memory.
_BATCH = 1000


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Encoded texts as one Arrow list column of integers."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text (doc_id long, text string) and write the store to ``path``, which must not exist.

    ``end_id`` follows every document; a NULL or empty text has only that.
    Repeated doc_ids are all kept, next to each other. An empty table gives a
    store without rows.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                ids = [x + end for x in encoder(tokenizer_path).encode(batch.column("text").to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                first = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(ids), shard, dtype=np.int32)), pa.array(first), pa.array(sizes), id_lists(ids)],
                    names=["doc_id", "shard", "first", "n_tokens", "ids"],
                )

    rows = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, shard int, first long, n_tokens long, ids array<int>")
    )
    rows.write.options(**ORC_OPTIONS).mode("errorifexists").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each: doc_id, start, n_tokens, ids.

    The places of the shards follow from one row (16 bytes) for each file of the store.
    """
    stored = spark.read.schema("doc_id long, shard int, first long, n_tokens long, ids array<int>").orc(path)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    places = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(places), "shard").select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ids_crc32, the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(crc, pa.int64())], names=[*(f.name for f in kept), "ids_crc32"]
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", ids_crc32 long"
    return rows.mapInArrow(sums, schema)
