"""What single depots should stock and order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import SERIES_KEY
from stockwise.functions import round_half_even, strip
from stockwise.operators.inventory import z_score


def first_counts(snapshot: DataFrame) -> DataFrame:
    """Every pair of the raw snapshot with its first count of 0 or more, NULL if it has none."""
    counted = F.when(F.col("on_hand_qty") >= 0, F.col("line_no"))
    return (
        snapshot.select(*[strip(c).alias(c) for c in SERIES_KEY], "on_hand_qty", "line_no")
        .groupBy(*SERIES_KEY)
        .agg(F.min_by("on_hand_qty", counted).alias("on_hand_qty"))
    )


def assortment_review(panel: DataFrame, snapshot: DataFrame, equipment: DataFrame, recent_from: dt.date) -> DataFrame:
    """Pairs that are requested but not stocked, and pairs that are stocked but not requested.

    Requests count as recent from the week ``recent_from`` on. ``idle_value`` is
    what the units on hand cost.
    """
    units, week = F.col("units_requested"), F.col("week_start_date")
    asked = panel.groupBy(*SERIES_KEY).agg(
        F.coalesce(F.sum(F.when(week >= F.lit(recent_from), units)), F.lit(0)).alias("recent_units"),
        F.max(F.when((week >= F.lit(recent_from)) & (units > 0), True)).alias("wanted"),
        F.max(F.when(units > 0, week)).alias("last_request_week"),
    )
    stocked = first_counts(snapshot).withColumn("stocked", F.lit(True))
    finding = F.when(F.col("wanted") & F.col("stocked").isNull(), "Not Stocked").when(F.col("wanted").isNull() & F.col("stocked"), "Idle")
    return (
        asked.join(stocked, list(SERIES_KEY), "left")
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
        .join(equipment.select("sku_id", "unit_cost"), "sku_id", "left")
        .select(
            *SERIES_KEY, "finding", "recent_units", "last_request_week", "on_hand_qty", (F.col("on_hand_qty") * F.col("unit_cost")).alias("idle_value")
        )
    )


def deliveries(orders: DataFrame) -> DataFrame:
    """Per pair: mean days that its deliveries took, and the units still on order.

    Every order line counts once, however often it was sent. Arrivals dated
    before the order say nothing about the duration."""
    line = F.struct(*[strip(c).alias(c) for c in SERIES_KEY], "ordered_on", "received_on", "units_ordered")
    lines = orders.groupBy("order_line_id").agg(F.min(line).alias("line")).select("line.*")
    days = F.datediff("received_on", "ordered_on")
    open_units = F.when(F.col("received_on").isNull() & (F.col("units_ordered") > 0), F.col("units_ordered"))
    return lines.groupBy(*SERIES_KEY).agg(
        F.avg(F.when(days >= 0, days)).alias("delivery_days"), F.coalesce(F.sum(open_units), F.lit(0)).alias("on_order_qty")
    )


def replenishment_plan(snapshot: DataFrame, orders: DataFrame, equipment: DataFrame, rates: DataFrame, errors: DataFrame) -> DataFrame:
    """What each depot must order now.

    rates: expected weekly demand per pair; errors: standard forecast error per
    category. The lead time is that of the pair's own deliveries, or the
    catalogue's where it has none. Pairs without a valid count are left out; a
    missing rate, error or lead time gives NULL.
    """
    weeks = F.col("lead_time_days") / 7
    point = F.col("avg_weekly_forecast_demand") * weeks + z_score() * F.col("std_error") * F.sqrt(weeks)
    short = round_half_even(F.col("reorder_point") - F.col("on_hand_qty") - F.col("on_order_qty"), 0)
    return (
        first_counts(snapshot)
        .where("on_hand_qty IS NOT NULL")
        .join(deliveries(orders), list(SERIES_KEY), "left")
        .join(equipment.select("sku_id", "equipment_category", F.col("lead_time_days").alias("usual_days")), "sku_id", "left")
        .join(rates, list(SERIES_KEY), "left")
        .join(errors.select("equipment_category", "std_error"), "equipment_category", "left")
        .select(
            *SERIES_KEY,
            "on_hand_qty",
            F.coalesce("on_order_qty", F.lit(0)).alias("on_order_qty"),
            F.coalesce("delivery_days", F.col("usual_days").cast("double")).alias("lead_time_days"),
            "avg_weekly_forecast_demand",
            "std_error",
        )
        .withColumn("reorder_point", point)
        .withColumn("order_qty", F.when(short.isNotNull(), F.greatest(short, F.lit(0.0))).cast("long"))
        .drop("avg_weekly_forecast_demand", "std_error")
    )
