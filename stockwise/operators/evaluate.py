"""Forecast evaluation over the holdout.

``e = actual - forecast``: a positive error is an under-forecast.  Each
metric is one aggregate (partial sums per partition, one tiny final merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import HOLDOUT_WEEKS
from stockwise.functions import safe_divide
from stockwise.operators.features import add_baselines, cutoff_week

MODEL_LABELS = {
    "naive_forecast": "Naive (last week)",
    "ma4_forecast": "4-week Moving Average",
    "rf_forecast": "Random Forest",
}


def baseline_forecasts(panel: DataFrame) -> DataFrame:
    return add_baselines(panel).select(
        "sku_id", "location_id", "week_start_date", "units_requested", "naive_forecast", "ma4_forecast"
    )


def holdout(forecasts: DataFrame, panel: DataFrame | None = None, holdout_weeks: int = HOLDOUT_WEEKS, cutoff=None) -> DataFrame:
    """Rows of a forecast table on or after the cutoff of the panel they come from."""
    if cutoff is None:
        cutoff = cutoff_week(panel if panel is not None else forecasts, holdout_weeks)
    return forecasts.filter(F.col("week_start_date") >= cutoff)


def scored(h: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    """Holdout rows with a forecast ``f`` and error ``e``; rows without f dropped."""
    return h.filter(F.col(forecast_col).isNotNull()).withColumns(
        {"f": F.col(forecast_col), "e": F.col("units_requested") - F.col(forecast_col)}
    )


def _metric_aggs():
    return [
        F.count(F.lit(1)).alias("n_observations"),
        F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        safe_divide(F.sum(F.abs("e")), F.sum(F.abs("units_requested"))).alias("wape"),
    ]


def forecast_metrics(h: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    return scored(h, forecast_col).agg(*_metric_aggs())


def model_comparison(h: DataFrame, forecast_cols=("naive_forecast", "ma4_forecast")) -> DataFrame:
    """Metrics per model over the same rows: rows lacking a baseline are dropped first."""
    rows = h.filter(F.col("naive_forecast").isNotNull() & F.col("ma4_forecast").isNotNull())
    long = rows.select(
        "units_requested", *[F.col(c).cast("double").alias(MODEL_LABELS.get(c, c)) for c in forecast_cols]
    ).unpivot("units_requested", [MODEL_LABELS.get(c, c) for c in forecast_cols], "model", "f")
    long = long.withColumn("e", F.col("units_requested") - F.col("f"))
    return long.groupBy("model").agg(*_metric_aggs()).select("model", "n_observations", "mae", "rmse", "wape")


def error_by_category(h: DataFrame, equipment: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    """Pooled error per category, worst WAPE first; std_error sets safety stock."""
    rows = scored(h, forecast_col).join(equipment.select("sku_id", "equipment_category"), "sku_id")
    return (
        rows.groupBy("equipment_category")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.avg("e").alias("mean_error"),
            F.stddev_samp("e").alias("std_error"),
            F.avg(F.abs("e")).alias("mae"),
            safe_divide(F.sum(F.abs("e")), F.sum(F.abs("units_requested"))).alias("wape"),
        )
        .orderBy(F.desc_nulls_last("wape"), "equipment_category")
    )


def residual_summary(h: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    return scored(h, forecast_col).agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.avg("e").alias("mean_residual"),
        F.stddev_samp("e").alias("std_residual"),
    )


def residual_histogram(h: DataFrame, bins: int = 40, forecast_col: str = "ma4_forecast") -> DataFrame:
    """Equal-width bins from the smallest to the largest residual; the last bin
    is closed; with a single distinct residual, bin 1 holds every row."""
    s = scored(h, forecast_col)
    lo = s.agg(F.min("e")).scalar()
    hi = s.agg(F.max("e")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("e") - lo) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = s.groupBy(idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("row_count"))
    spine = s.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin_index"))
    i = F.col("bin_index")
    lower = F.when(hi == lo, lo).otherwise(lo + (i - 1) * width)
    upper = F.when(hi == lo, lo).otherwise(lo + i * width)
    return (
        F.broadcast(spine)
        .join(counts, "bin_index", "left")
        .select("bin_index", lower.alias("bin_lower"), upper.alias("bin_upper"), F.coalesce("row_count", F.lit(0)).alias("row_count"))
    )


def actual_vs_predicted(h: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    s = scored(h, forecast_col)
    axis = s.agg(F.greatest(F.max("f"), F.max(F.col("units_requested").cast("double")))).scalar()
    return s.select(
        "sku_id", "location_id", "week_start_date", F.col("f").alias("forecast"),
        F.col("units_requested").alias("actual"), axis.alias("axis_max"),
    )


def prediction_coverage(h: DataFrame, equipment: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    s = scored(h, forecast_col)
    cats = s.select("sku_id").distinct().join(equipment.select("sku_id", "equipment_category"), "sku_id")
    n_cats = cats.agg(F.count_distinct("equipment_category")).scalar()
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("week_start_date").alias("weeks"),
        F.count_distinct("sku_id").alias("skus"),
    ).select("rows", "weeks", "skus", n_cats.alias("categories"))


def average_forecast_demand(h: DataFrame, forecast_col: str = "ma4_forecast") -> DataFrame:
    return scored(h, forecast_col).groupBy("sku_id", "location_id").agg(F.avg("f").alias("avg_weekly_forecast_demand"))


def error_by_week(h: DataFrame, forecast_cols=("naive_forecast", "ma4_forecast")) -> DataFrame:
    """MAE and WAPE of each forecast per holdout week, on rows where every
    listed forecast exists: does accuracy hold up across the holdout?"""
    rows = h
    for c in forecast_cols:
        rows = rows.filter(F.col(c).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_observations"), F.sum(F.abs("units_requested")).alias("_actual")]
    for c in forecast_cols:
        err = F.abs(F.col("units_requested") - F.col(c))
        aggs += [F.avg(err).alias(f"{c}_mae"), F.sum(err).alias(f"_{c}_abs")]
    out = rows.groupBy("week_start_date").agg(*aggs)
    cols = ["week_start_date", "n_observations"]
    for c in forecast_cols:
        out = out.withColumn(f"{c}_wape", safe_divide(F.col(f"_{c}_abs"), F.col("_actual")))
        cols += [f"{c}_mae", f"{c}_wape"]
    return out.select(*cols).orderBy("week_start_date")
