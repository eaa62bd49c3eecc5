"""Does the safety stock deliver the promised service level, and what does each level cost?"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import SERIES_KEY

SERVICE_LEVELS = (0.90, 0.95, 0.99)


def forecast_spread(forecasts: DataFrame, equipment: DataFrame, cutoff: Column) -> DataFrame:
    """Sample standard deviation of the moving average's error before ``cutoff``, per category."""
    error = F.col("units_requested") - F.col("ma4_forecast")
    known = forecasts.filter((F.col("week_start_date") < cutoff) & error.isNotNull())
    return known.join(equipment.select("sku_id", "equipment_category"), "sku_id").groupBy("equipment_category").agg(F.stddev_samp(error).alias("spread"))


def lead_time_trials(holdout: DataFrame, stock: DataFrame, equipment: DataFrame) -> DataFrame:
    """One row per stocked pair and holdout week whose whole lead time, that week included, lies in the holdout.

    ``lead_weeks`` differs by SKU, so no window frame of fixed size fits: each
    row carries the units from its week to the end, a list no longer than the
    holdout, and sums the first ``lead_weeks`` of them."""
    costs = equipment.select("sku_id", "equipment_category", "unit_cost", F.ceil(F.col("lead_time_days") / 7).cast("int").alias("lead_weeks"))
    pairs = stock.select(*SERIES_KEY).join(costs, "sku_id")
    to_the_end = Window.partitionBy(*SERIES_KEY).orderBy("week_start_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    series = holdout.withColumn("units_ahead", F.collect_list("units_requested").over(to_the_end))
    trials = series.join(pairs, list(SERIES_KEY)).filter(F.col("lead_weeks") <= F.size("units_ahead"))
    demand = F.aggregate(F.slice("units_ahead", 1, F.col("lead_weeks")), F.lit(0).cast("long"), lambda total, units: total + units)
    return trials.select(
        *SERIES_KEY, "week_start_date", "equipment_category", "unit_cost", "lead_weeks", "ma4_forecast", demand.alias("lead_time_units")
    )


def service_level_backtest(trials: DataFrame, spread: DataFrame, cutoff: Column, levels=SERVICE_LEVELS) -> DataFrame:
    """Per category and service level: trials, the share in which forecast plus
    safety stock covered the lead time, and the value of that safety stock.

    Every pair with trials has one in the first holdout week, which counts its stock once."""
    asked = F.array(*[F.struct(F.lit(level).alias("service_level"), F.lit(NormalDist().inv_cdf(level)).alias("z")) for level in levels])
    rows = trials.join(F.broadcast(spread), "equipment_category", "left").withColumn("asked", F.explode(asked))
    safety = F.col("asked.z") * F.col("spread") * F.sqrt("lead_weeks")
    covered = F.col("lead_time_units") <= F.col("ma4_forecast") * F.col("lead_weeks") + safety
    return rows.groupBy("equipment_category", F.col("asked.service_level").alias("service_level")).agg(
        F.count(F.lit(1)).alias("trials"),
        (F.count_if(covered) / F.count(F.lit(1))).alias("covered_share"),
        F.sum(F.when(F.col("week_start_date") == cutoff, safety * F.col("unit_cost"))).alias("safety_stock_value"),
    )
