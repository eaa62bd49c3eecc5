"""Load a delivery of headed CSV files into typed raw tables, without losing or changing a value.

Fields follow the usual CSV rules: quoted where they hold commas, quotes or
line breaks, a quote doubled inside quotes. An empty field is NULL and a quoted
empty one ("") is an empty text. White space belongs to the value. Timestamps
carry their offset or are in the session time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwise.sources.publish import publish, write_version
from stockwise.sources.raw import RAW_TABLES, raw_path
from stockwise.sources.schemas import RAW_SCHEMAS


def read_delivered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The lines of a headed CSV file or folder of files, on any storage.

    Reading stops at a line whose number of fields or types don't fit
    ``schema``, and at a file whose header names other columns. Files are read
    in parallel; a single file isn't split, because its fields may hold line breaks."""
    missing = uuid.uuid4().hex  # stands for an empty field while parsing, so that "" stays a text
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", missing)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


DELIVERED = {name: RAW_SCHEMAS[name] for name in RAW_TABLES}


def load_delivery(spark: SparkSession, delivery_dir: str, source_dir: str, schemas: dict[str, StructType] = DELIVERED) -> dict[str, DataFrame]:
    """Load ``<table>.csv`` of every table in ``delivery_dir`` and publish all as ``raw/<table>`` of ``source_dir``.

    Every line is parsed before anything is published, so a malformed one
    leaves all tables as they were."""
    versions = {}
    for name, schema in schemas.items():
        lines = read_delivered(spark, raw_path(delivery_dir, name, "csv"), schema)
        versions[f"raw/{name}"] = write_version(lines, source_dir, f"raw/{name}")
    loaded = publish(spark, source_dir, versions)
    return {name: loaded[f"raw/{name}"] for name in schemas}


def column_counts(name: str, table: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column, compared exactly: table_name, column_name, row_count, null_count, distinct_count."""
    counts = [F.struct(F.count(F.col(c)).alias("filled"), F.count_distinct(F.col(c)).alias("different")).alias(c) for c in table.columns]
    wide = table.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    return wide.unpivot(["_rows"], table.columns, "column_name", "counts").select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col("counts.filled")).alias("null_count"),
        F.col("counts.different").alias("distinct_count"),
    )
