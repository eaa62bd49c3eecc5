"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    A ``row_number() = 1`` filter over the key: Spark plans a partial group
    limit before the shuffle, so repeated lines and later corrections are
    dropped map-side, and columns a query does not use are pruned from the
    scan.  Lines sharing ``order_col`` are copies of each other, so the kept
    row never depends on file order.
    """
    first = Window.partitionBy(*key).orderBy(F.col(order_col).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def guarded(col: str, ok: Column, message: str) -> Column:
    """Pass ``col`` through, failing the job if a row breaks ``ok``.

    Lets an analytic read a cleaned table lazily while still refusing the
    data a cleaning job would refuse, without a separate pass.
    """
    return F.when(F.coalesce(ok, F.lit(False)), F.col(col)).otherwise(F.raise_error(F.lit(message))).alias(col)
