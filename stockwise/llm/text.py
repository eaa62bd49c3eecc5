"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def id_remainder(doc_id: Column, buckets: int) -> Column:
    """A stable pseudo-random number from 0 to ``buckets`` - 1 for each document: the CRC-32 of the id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def bounded_sample(rows: DataFrame, group: str, size: int) -> list[Row]:
    """At most ``size`` rows for each value of ``group``, chosen by a hash of doc_id; for fitting small models.

    One pass counts the groups, the next sends only about the rows wanted to
    the driver, so ``group`` must have few values.
    """
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    share = F.broadcast(counts.select(group, (F.lit(1.5 * size) / F.col("n") * (1 << 32)).alias("below")))
    drawn = F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFFFF))
    found = rows.join(share, group).withColumn("drawn", drawn).where("drawn < below").drop("below").collect()
    kept: dict[object, list[Row]] = {}
    for row in sorted(found, key=lambda r: (r["drawn"], r["doc_id"])):
        kept.setdefault(row[group], []).append(row)
    return [row for chosen in kept.values() for row in chosen[:size]]
