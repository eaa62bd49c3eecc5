"""Where stockwise writes its tables, and how it writes them safely.

Output tables live under one root folder:

* ``spark.stockwise.output.dir`` if the session sets it, else
* ``<spark.checkpoint.dir>/stockwise``, the shared folder the cluster names.

Inside the root, each source folder gets its own namespace so that jobs over
different inputs never overwrite each other's tables.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.stockwise.output.dir"


class DataCheckError(RuntimeError):
    """A cleaning or loading check failed; no table was written."""


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) or spark.stockwise.output.dir")
    return root.rstrip("/")


def output_root(spark: SparkSession, source_dir: str) -> str:
    base = spark.conf.get(OUTPUT_CONF, None) or f"{checkpoint_root(spark)}/stockwise"
    src = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    name = os.path.basename(src.rstrip("/")) or "source"
    return f"{base.rstrip('/')}/{name}-{tag}"


def table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    return f"{output_root(spark, source_dir)}/{table}"


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared checkpoint area for an intermediate table."""
    return f"{checkpoint_root(spark)}/stockwise-stage/{uuid.uuid4().hex}/{name}"


def stage_to_path(df: DataFrame, name: str) -> str:
    """Write ``df`` once to a fresh folder of the shared checkpoint area."""
    path = stage_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the whole plan) and lets later checks read only the columns
    they need.
    """
    return df.sparkSession.read.parquet(stage_to_path(df, name))


def violations(df: DataFrame, checks: dict[str, object]) -> dict[str, int]:
    """Count rows failing each named check in a single aggregate pass.

    ``checks`` maps a name to a boolean Column that is true for a valid row; a
    NULL result counts as a failure.
    """
    row = df.agg(*[F.count_if(~F.coalesce(ok, F.lit(False))).alias(name) for name, ok in checks.items()]).first()
    return {name: int(row[name]) for name in checks}
