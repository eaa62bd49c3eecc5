"""Near-duplicate documents by SimHash and meeting variants.

A fingerprint has 64 bits; documents are linked if theirs differ in at most
three. Two fingerprints that differ in two bits have a common variant one bit
away from each. For the third bit, the fingerprint is cut into four blocks of
16 bits: leave out the block that holds exactly one differing bit, and the
other 48 bits differ in two at most. So every fingerprint emits, for each
block left out, the other 48 bits and their 48 one-bit variants, and rows are
shuffled on these 196 keys. Fingerprints that meet under a key differ in at
most two bits outside the block, and are linked if the block agrees (a chain
through such rows keeps every link's effect without forming all pairs) or
differs in one bit. Three differing bits within one block are found among
fingerprints that agree on the other 48 bits.

Nothing here grows with the size of a group of copies: equal fingerprints are
merged first, a key with a given block value has at most 49 fingerprints, and
a block value has 16 neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.text import ascii_words
from stockwise.sources.tables import stage

BLOCK_BITS = 16
REST_BITS = 64 - BLOCK_BITS
MAX_DISTANCE = 3
_SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles, as a signed 64-bit integer.

    A text with fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _SLICE):
        octets = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits long) for every document; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]  # one text at a time saves memory
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def _bits(place: str) -> Column:
    """The fingerprint behind a row: ``place`` holds the block's value and which bit was flipped, ``key`` the rest."""
    flip = f"if({place} % 64 = 0, 0L, shiftleft(1L, {place} % 64 - 1))"
    turned = f"(shiftleft(cast({place} div 64 AS long), {REST_BITS}) | ((key & {(1 << REST_BITS) - 1}) ^ {flip}))"
    moved = f"({BLOCK_BITS} * cast(shiftrightunsigned(key, {REST_BITS}) AS int))"
    return F.expr(f"shiftrightunsigned({turned}, {moved}) | shiftleft({turned}, 64 - {moved})")


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits`` that connect all those within three bits of each other.

    A shuffled row is a key and one small number, from which the fingerprint is
    put together again if it meets another.
    """
    turned = f"shiftleft(bits, {BLOCK_BITS} * block) | shiftrightunsigned(bits, 64 - {BLOCK_BITS} * block)"
    flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << i for i in range(REST_BITS))]])
    rows = (
        distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(64 // BLOCK_BITS - 1))).alias("block"))
        .select("block", F.expr(turned).alias("turned"))
        .selectExpr(
            f"(turned & {(1 << REST_BITS) - 1}) | shiftleft(cast(block AS long), {REST_BITS}) AS own",
            f"cast(shiftrightunsigned(turned, {REST_BITS}) AS int) * 64 AS value",
        )
        .select("own", "value", F.posexplode(flips).alias("flipped", "flip"))
        .select(F.col("own").bitwiseXOR(F.col("flip")).alias("key"), (F.col("value") + F.col("flipped")).alias("place"))
    )
    by_key = Window.partitionBy("key").orderBy("place")
    met = stage(
        rows.withColumn("before", F.lag("place").over(by_key))
        .withColumn("after", F.lead("place").over(by_key))
        .where("before IS NOT NULL OR after IS NOT NULL")
        .select(
            "key",
            F.expr("cast(place div 64 AS long)").alias("value"),
            (F.col("place") % 64 == 0).alias("own"),
            _bits("place").alias("bits"),
            F.when(F.expr("before div 64 = place div 64"), _bits("before")).alias("before"),
        ),
        "colliding",
    )
    chains = met.where("before IS NOT NULL").select(F.col("bits").alias("a"), F.col("before").alias("b"))

    bit = F.explode(F.array(*[F.lit(1 << i).cast("long") for i in range(BLOCK_BITS)]))
    heads = met.where("before IS NULL").select("key", "value", "bits")
    turned = (
        heads.select("key", "value", F.col("bits").alias("a"), bit.alias("bit"))
        .where("value & bit = 0")
        .select("key", "a", (F.col("value") + F.col("bit")).alias("value"))
    )
    neighbours = turned.join(heads, ["key", "value"]).select("a", F.col("bits").alias("b"))

    exact = met.where("own").select("key", "value", "bits")
    shared = exact.join(exact.groupBy("key").count().where("count > 1").select("key"), "key")
    pairs_of_bits = [(1 << i) | (1 << j) for i in range(BLOCK_BITS) for j in range(i)]
    one = shared.withColumn("flip", bit).select("key", F.col("bits").alias("a"), F.expr("value ^ flip").alias("meet"))
    two = shared.withColumn("flip", F.explode(F.array(*[F.lit(x).cast("long") for x in pairs_of_bits]))).select(
        "key", F.col("bits").alias("b"), F.expr("value ^ flip").alias("meet")
    )
    within = one.join(two, ["key", "meet"]).select("a", "b")
    return (
        chains.unionByName(neighbours)
        .unionByName(within)
        .where(f"a <> b AND bit_count(a ^ b) <= {MAX_DISTANCE}")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (doc_id long, text string; other columns are ignored).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over links of at most three differing
    bits. NULL and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows come back as often as they came; an empty table gives
    an empty result.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    pairs = close_pairs(first.select("bits"))
    links = (
        pairs.join(first.select(F.col("bits").alias("a"), F.col("first_id").alias("id_a")), "a")
        .join(first.select(F.col("bits").alias("b"), F.col("first_id").alias("id_b")), "b")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    labelled = first.join(groups, "first_id", "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
