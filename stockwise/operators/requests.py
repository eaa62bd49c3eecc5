"""Request-log analytics: lateness per week and distinct SKUs per depot-week.

Each request_id counts once.  De-duplication shuffles on request_id, which
spreads evenly even when one depot or SKU holds a large share of lines; the
per-week aggregates that follow combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import LATE_AFTER_DAYS
from stockwise.functions import days_after, strip, utc_week_start


def late_request_report(requests: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    # Copies of a request agree on every column: a hash DISTINCT de-duplicates.
    lines = requests.select(
        "request_id", utc_week_start("requested_at").alias("week_start_date"), "received_at", "quantity"
    ).distinct()
    deadline = days_after("week_start_date", late_after_days)
    late = F.col("received_at") >= deadline
    out = lines.groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(late).alias("late_requests"),
        F.coalesce(F.sum(F.when(late, F.coalesce(F.col("quantity"), F.lit(0)))), F.lit(0)).cast("long").alias("late_units"),
    )
    return out.withColumn("late_share", F.col("late_requests") / F.col("requests")).orderBy("week_start_date")


def approx_distinct_skus_requested(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact request lines and HyperLogLog++ distinct SKUs per (depot, week).

    The sketch merges map-side, so a busy depot-week never needs its SKU set
    in one task; ``rsd`` 0.01 keeps the error well inside 5%."""
    lines = requests.select(
        "request_id",
        strip("sku_id").alias("sku_id"),
        strip("location_id").alias("location_id"),
        utc_week_start("requested_at").alias("week_start_date"),
    ).filter(F.col("location_id").isNotNull())
    once = lines.distinct()
    return once.groupBy("location_id", "week_start_date").agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.approx_count_distinct("sku_id", rsd).alias("distinct_skus"),
    )


def approx_demand_quantiles(fact: DataFrame, equipment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per category (Greenwald-Khanna sketches merged
    map-side) with the exact row count; relative rank error is 1/accuracy."""
    rows = fact.select("sku_id", "units_requested").join(equipment.select("sku_id", "equipment_category"), "sku_id")
    q = F.percentile_approx(F.col("units_requested").cast("double"), [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("equipment_category").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select(
        "equipment_category", "n_rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def channel_mix(requests: DataFrame) -> DataFrame:
    """Request lines and units per depot and channel.

    Channels are compared stripped and lower-cased (``Web`` and `` web `` are
    the web channel); a missing channel is reported as ``unknown``.  Each
    request_id counts once; lines without a depot are dropped."""
    lines = requests.select(
        "request_id",
        strip("location_id").alias("location_id"),
        F.coalesce(F.lower(strip("channel")), F.lit("unknown")).alias("channel"),
        "quantity",
    ).filter(F.col("location_id").isNotNull())
    once = lines.distinct()
    out = once.groupBy("location_id", "channel").agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units"),
    )
    total = Window.partitionBy("location_id")
    return out.withColumn("line_share", F.col("request_lines") / F.sum("request_lines").over(total)).orderBy(
        "location_id", "channel"
    )
