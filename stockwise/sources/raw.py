"""Read the raw tables as delivered, with a fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from stockwise.sources.schemas import RAW_SCHEMAS
from stockwise.sources.storage import exists

#: Tables of the demand delivery. Orders come from purchasing, and only the jobs that read them need them.
RAW_TABLES = tuple(name for name in RAW_SCHEMAS if name != "replenishment_orders")


# Field values read as missing from CSV deliveries, besides the empty field.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "None", "nan", "NaN")


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def delivered_format(spark: SparkSession, source_dir: str, name: str) -> str:
    """"csv" if the folder holds the table as CSV only, on any storage, else "parquet"."""
    only_csv = not exists(spark, raw_path(source_dir, name)) and exists(spark, raw_path(source_dir, name, "csv"))
    return "csv" if only_csv else "parquet"


def delivered_schema(spark: SparkSession, source_dir: str, name: str) -> StructType:
    """Columns and types of a raw table as its files have them.

    CSV files have no types: known columns take the declared one, others are text."""
    if delivered_format(spark, source_dir, name) == "parquet":
        return spark.read.parquet(raw_path(source_dir, name)).schema
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    columns = spark.read.option("header", True).csv(raw_path(source_dir, name, "csv")).columns
    return StructType([StructField(c, declared.get(c, StringType()), True) for c in columns])


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Scan one raw table.  The explicit schema keeps types stable and lets
    Catalyst prune columns and push filters into the Parquet reader.

    ``fmt`` is "parquet" or "csv"; by default a folder is read as CSV when it
    holds ``<name>.csv`` and no ``<name>.parquet``."""
    fmt = fmt or delivered_format(spark, source_dir, name)
    if fmt == "csv":
        return read_raw_csv(spark, raw_path(source_dir, name, "csv"), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def read_raw_csv(spark: SparkSession, path: str, name: str, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read a headed CSV delivery of a raw table with its fixed schema.

    Every field is read as text first, so that any of ``null_tokens`` becomes
    NULL, then cast to the table's types; a value that does not parse stops the
    job (``FAILFAST``-style) instead of turning silently into NULL.  Timestamps
    should carry an offset; without one they are read in the session time zone.
    """
    schema = RAW_SCHEMAS[name]
    text = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .schema(StructType([StructField(f.name, StringType(), True) for f in schema.fields]))
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        raw = F.when(F.col(f.name).isin(*null_tokens) | F.col(f.name).isNull(), F.lit(None)).otherwise(F.col(f.name))
        if isinstance(f.dataType, StringType):
            cols.append(raw.alias(f.name))
            continue
        if isinstance(f.dataType, TimestampType):
            parsed = F.try_to_timestamp(raw)
        else:
            parsed = raw.try_cast(f.dataType)
        bad = raw.isNotNull() & parsed.isNull()
        cols.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"{name}.{f.name}: cannot parse "), raw))).otherwise(parsed).cast(f.dataType).alias(f.name)
        )
    return text.select(*cols)


def read_raw_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with the same fixed schema.

    ``source_dir`` may hold the table as a single ``name.parquet`` file or as
    a folder of that name that keeps receiving new Parquet files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = raw_path(source_dir, name)
    if "://" not in path and os.path.isfile(path):
        # A file stream watches a folder: watch the source folder for this one file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)
