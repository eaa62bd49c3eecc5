"""Replace several tables at once, or none.

Every write of a table goes to a folder of its own. Which folders are current
is told by a small list, and a job publishes its tables by adding one new list:
until then, and whenever a write fails before it, readers see all the old
tables. The list is written under another name first and then renamed, which
is a single step on every storage that Spark writes to.

Folders of earlier versions stay, so a reader that began before a switch can
finish. Remove them by the storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockwise.sources.storage import file_system, read_text, write_text
from stockwise.sources.tables import output_root

_LISTS = "_current"


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the current list, and the folder of each published table."""
    files, folder = file_system(spark, f"{root}/{_LISTS}")
    if not files.exists(folder):
        return 0, {}
    names = sorted(s.getPath().getName() for s in files.listStatus(folder) if not s.getPath().getName().startswith("."))
    if not names:
        return 0, {}
    return int(names[-1].split("-")[0]), json.loads(read_text(spark, f"{root}/{_LISTS}/{names[-1]}"))


def write_version(df: DataFrame, source_dir: str, table: str) -> str:
    """Write ``df`` as a new version of ``table`` that readers don't see yet; returns its folder."""
    path = f"{output_root(df.sparkSession, source_dir)}/{table}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, source_dir: str, versions: dict[str, str]) -> dict[str, DataFrame]:
    """Make the folders from :func:`write_version` the current versions of their tables, all in one step.

    Tables that aren't named keep their version."""
    root = output_root(spark, source_dir)
    number, current = _latest(spark, root)
    current |= {table: path.removeprefix(f"{root}/") for table, path in versions.items()}
    name = f"{number + 1:012d}-{uuid.uuid4().hex}"
    hidden, listed = f"{root}/{_LISTS}/.{name}", f"{root}/{_LISTS}/{name}"
    write_text(spark, hidden, json.dumps(current))
    files, at = file_system(spark, hidden)
    if not files.rename(at, spark._jvm.org.apache.hadoop.fs.Path(listed)):
        raise OSError(f"cannot publish {sorted(versions)} in {root}")
    return {table: spark.read.parquet(path) for table, path in versions.items()}


def replace(df: DataFrame, source_dir: str, table: str) -> DataFrame:
    """Write and publish one table; readers of its earlier version aren't disturbed."""
    return publish(df.sparkSession, source_dir, {table: write_version(df, source_dir, table)})[table]


def published(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The current version of a table."""
    root = output_root(spark, source_dir)
    _, current = _latest(spark, root)
    if table not in current:
        raise FileNotFoundError(f"{table} has not been published in {root}")
    return spark.read.parquet(f"{root}/{current[table]}")
