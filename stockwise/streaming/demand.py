"""Streaming upsert of cleaned weekly demand into the clean fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import PANEL_KEY
from stockwise.operators.cleaning import FACT_COLUMNS, add_calendar, normalize_demand_lines
from stockwise.sources.raw import read_raw_stream
from stockwise.streaming.merge import merge_by_key


def _valid() -> F.Column:
    u, c = F.col("units_requested"), F.col("production_count")
    return u.isNotNull() & (u >= 0) & c.isNotNull() & (c >= 0)


def upsert_demand_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean each demand line as it arrives and keep, per key, the line with
    the smallest line_no seen so far.

    Lines with a missing or negative count go to a quarantine table (an
    exactly-once file sink) and never become a stored row.  Valid lines feed
    a stateful ``min(struct(line_no, ...))`` per key, the upsert rule itself:
    an earlier line replaces the stored one, a later one changes nothing, and
    replaying a line is a no-op.  Each micro-batch emits the keys whose stored
    line changed (update mode) and merges them into the clean fact,
    partitioned by week, rewriting only the weeks it touched."""
    lines = normalize_demand_lines(read_raw_stream(spark, source_dir, "demand_weekly", max_files_per_trigger))

    bad = lines.filter(~F.coalesce(_valid(), F.lit(False)))
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )

    good = lines.filter(_valid())
    others = [c for c in good.columns if c not in PANEL_KEY and c != "line_no"]
    best = good.groupBy(*PANEL_KEY).agg(F.min(F.struct("line_no", *others)).alias("best"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*PANEL_KEY, *[F.col(f"best.{c}").alias(c) for c in others])
        merge_by_key(add_calendar(rows).select(*FACT_COLUMNS), table_dir, PANEL_KEY)

    upsert = (
        best.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/upsert")
        .trigger(availableNow=True)
        .start()
    )
    quarantine.awaitTermination()
    upsert.awaitTermination()
    return spark.read.parquet(table_dir).select(*FACT_COLUMNS)
