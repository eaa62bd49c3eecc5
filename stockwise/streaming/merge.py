"""Merge a micro-batch of changed rows into a week-partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.sources.tables import stage


def merge_by_key(changes: DataFrame, table_dir: str, key: Sequence[str], partition_col: str = "week_start_date") -> None:
    """Replace the rows of ``changes`` by key in the table at ``table_dir``.

    The table is partitioned by ``partition_col``.  Only partitions that the
    micro-batch touches are read, merged (changed rows win, untouched rows of
    those partitions stay) and rewritten with dynamic partition overwrite, so
    the cost of a batch follows its size, not the table's.  Replaying a batch
    gives the same table, because the merge replaces rather than adds.
    """
    spark = changes.sparkSession
    try:
        existing = spark.read.parquet(table_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        existing = None
    if existing is None:
        # First batch: nothing to merge with.
        _write_partitions(changes, table_dir, partition_col)
        return
    changes = changes.persist()
    try:
        touched = [r[0] for r in changes.select(partition_col).distinct().collect()]
        if not touched:
            return
        current = existing.filter(F.col(partition_col).isin(touched))
        kept = current.join(changes.select(*key), list(key), "left_anti").select(*changes.columns)
        # Staged because the touched partitions are read and replaced by the same write.
        _write_partitions(stage(kept.unionByName(changes), "stream-merge"), table_dir, partition_col)
    finally:
        changes.unpersist()


def _write_partitions(df: DataFrame, table_dir: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; AQE sizes the files."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_dir)
    )
