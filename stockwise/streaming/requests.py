"""Streaming jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import LATE_AFTER_DAYS
from stockwise.functions import days_after, strip, utc_week_start
from stockwise.sources.raw import read_raw_stream
from stockwise.streaming.merge import merge_by_key


def land_request_log(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each request once to a Parquet table.

    Streaming de-duplication keeps every request_id seen so far in the state
    store (no lateness cut, since a re-sent line may come at any time); the
    file sink commits each micro-batch atomically with the checkpoint, so a
    restart neither loses nor repeats a request.  Runs until the input
    available now is processed, then returns the landed table.
    """
    lines = read_raw_stream(spark, source_dir, "rental_requests", max_files_per_trigger)
    query = (
        lines.dropDuplicates(["request_id"])
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def on_time_request_lines(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Stripped keys and week of each line, keeping only lines received before
    the week's Monday + ``late_after_days``; lines without a depot are dropped.

    The cut depends only on the line itself, never on arrival order."""
    keyed = lines.select(
        "request_id",
        strip("sku_id").alias("sku_id"),
        strip("location_id").alias("location_id"),
        utc_week_start("requested_at").alias("week_start_date"),
        "quantity",
        "received_at",
    )
    deadline = days_after("week_start_date", late_after_days)
    return keyed.filter(F.col("location_id").isNotNull() & (F.col("received_at") < deadline))


def stream_weekly_units(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly units and request lines per (sku, location, week) from the log.

    On-time lines are de-duplicated on request_id in the state store, then
    summed in a stateful aggregate.  Each micro-batch emits only the weeks'
    totals it changed (update mode) and merges them by key into the result
    table, partitioned by week; a replayed batch after a restart replaces the
    same rows again instead of adding to them."""
    lines = on_time_request_lines(read_raw_stream(spark, source_dir, "rental_requests", max_files_per_trigger))
    totals = (
        lines.dropDuplicates(["request_id"])
        .groupBy("sku_id", "location_id", "week_start_date")
        .agg(
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units"),
            F.count(F.lit(1)).alias("request_lines"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, table_dir, ("sku_id", "location_id", "week_start_date"))

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir).select("sku_id", "location_id", "week_start_date", "units", "request_lines")
