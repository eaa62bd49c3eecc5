"""Exploratory aggregates: the tables behind the distribution, trend,
seasonality, category, volatility and production charts.

Input rows are the clean fact inner-joined to the catalogue on sku_id, so
unknown SKUs drop out (a semi join: the catalogue holds one row per SKU).
Each chart first aggregates the fact per SKU and chart key (week, month,
bin, production type), so the catalogue join sees one row per SKU and key
rather than one per SKU, depot and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PRODUCTION_TYPES, TREND_WEEKS
from stockwise.functions import safe_divide


def known_sku_rows(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    return fact.join(equipment.select("sku_id"), "sku_id", "left_semi")


def known_sku_totals(fact: DataFrame, equipment: DataFrame, *keys) -> DataFrame:
    """Units and rows per (sku_id, keys) for SKUs of the catalogue."""
    per_key = fact.groupBy("sku_id", *keys).agg(
        F.sum("units_requested").alias("units"), F.count(F.lit(1)).alias("rows")
    )
    return per_key.join(equipment.select("sku_id"), "sku_id", "left_semi")


def demand_histogram(fact: DataFrame, equipment: DataFrame, bins: int = 29, width: int = 2) -> DataFrame:
    """Bins [w*i, w*i + w); the last bin is closed at its top edge and larger
    values are not counted.  Empty bins are listed with 0."""
    top = bins * width
    u = F.col("units_requested")
    idx = F.when((u >= 0) & (u <= top), F.least(F.floor(u / width), F.lit(bins - 1))).cast("int")
    binned = fact.select("sku_id", idx.alias("bin_index"), "units_requested").filter(F.col("bin_index").isNotNull())
    counts = known_sku_totals(binned, equipment, "bin_index").groupBy("bin_index").agg(F.sum("rows").alias("row_count"))
    spine = fact.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin_index"))
    return (
        F.broadcast(spine)
        .join(counts, "bin_index", "left")
        .select(
            "bin_index",
            (F.col("bin_index") * width).cast("double").alias("bin_lower"),
            (F.col("bin_index") * width + width).cast("double").alias("bin_upper"),
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        )
        .orderBy("bin_index")
    )


def demand_shares(fact: DataFrame, equipment: DataFrame, high: int = 20) -> DataFrame:
    per_sku = fact.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("units_requested") == 0).alias("zero"),
        F.count_if(F.col("units_requested") > high).alias("high"),
    ).join(equipment.select("sku_id"), "sku_id", "left_semi")
    n = F.sum("n")
    return per_sku.agg(
        (F.lit(100.0) * F.sum("zero") / n).alias("zero_pct"),
        (F.lit(100.0) * F.sum("high") / n).alias("over_20_pct"),
    )


def weekly_totals(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    return (
        known_sku_totals(fact, equipment, "week_start_date")
        .groupBy("week_start_date")
        .agg(F.sum("units").alias("weekly_demand"))
    )


def weekly_trend(fact: DataFrame, equipment: DataFrame, window: int = TREND_WEEKS) -> DataFrame:
    """Company-wide weekly totals with a trailing mean; the window runs over one
    row per week, so its single partition stays small."""
    w = Window.orderBy("week_start_date").rowsBetween(-(window - 1), 0)
    return weekly_totals(fact, equipment).select(
        "week_start_date", "weekly_demand", F.avg("weekly_demand").over(w).alias("rolling_8wk_avg")
    ).orderBy("week_start_date")


def yearly_weekly_average(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    return (
        weekly_totals(fact, equipment)
        .groupBy(F.year("week_start_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("weeks"), F.avg("weekly_demand").alias("avg_weekly_total"))
        .orderBy("year")
    )


def monthly_seasonality(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    months = fact.withColumn("month", F.month("week_start_date"))
    return (
        known_sku_totals(months, equipment, "month")
        .groupBy("month")
        .agg(F.sum("rows").alias("rows"), (F.sum("units") / F.sum("rows")).alias("avg_demand"))
        .orderBy("month")
    )


def peak_trough_month(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    """Highest and lowest monthly mean; the earliest month wins a tie."""
    m = monthly_seasonality(fact, equipment)
    return m.agg(
        F.max_by("month", F.struct(F.col("avg_demand"), -F.col("month"))).alias("peak_month"),
        F.min_by("month", F.struct(F.col("avg_demand"), F.col("month"))).alias("trough_month"),
    )


def category_location_totals(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    """Totals by category and by location id in one grouping-sets pass."""
    pair = fact.groupBy("sku_id", "location_id").agg(F.sum("units_requested").alias("units"))
    rows = pair.join(equipment.select("sku_id", "equipment_category"), "sku_id")
    grouped = rows.groupingSets([["equipment_category"], ["location_id"]], "equipment_category", "location_id").agg(
        F.sum("units").alias("total_demand"), F.grouping_id().alias("gid")
    )
    out = grouped.select(
        F.when(F.col("gid") == 1, F.lit("category")).otherwise(F.lit("location")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("equipment_category")).otherwise(F.col("location_id")).alias("value"),
        F.col("total_demand").cast("long").alias("total_demand"),
    )
    return out.orderBy("dimension", F.desc("total_demand"), "value")


def sku_volatility_sample(fact: DataFrame, equipment: DataFrame, n: int = 10) -> DataFrame:
    stats = fact.groupBy("sku_id").agg(F.avg("units_requested").alias("mean"), F.stddev_samp("units_requested").alias("std"))
    rows = stats.join(equipment.select("sku_id", "equipment_name"), "sku_id").withColumn(
        "cv", safe_divide(F.col("std"), F.col("mean"))
    )
    return rows.orderBy(F.desc_nulls_last("cv"), "sku_id").limit(n).select("sku_id", "mean", "std", "cv", "equipment_name")


PIVOT_COLUMNS = ("feature_film", "television", "commercial", "documentary", "music_video")


def category_production_pivot(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    """Mean demand by category x production type, active weeks only, with a
    fixed column per allowed type (NULL where a category has none).  Sums and
    row counts per (sku, type) meet the catalogue, then merge per category."""
    per_type = fact.filter(F.col("is_production_active")).groupBy("sku_id", "production_type").agg(
        F.sum("units_requested").alias("units"), F.count(F.lit(1)).alias("rows")
    )
    rows = per_type.join(equipment.select("sku_id", "equipment_category"), "sku_id")
    wide = rows.groupBy("equipment_category").pivot("production_type", list(PRODUCTION_TYPES)).agg(
        (F.sum("units") / F.sum("rows")).alias("avg")
    )
    return wide.select(
        "equipment_category", *[F.col(f"`{t}`").alias(c) for t, c in zip(PRODUCTION_TYPES, PIVOT_COLUMNS)]
    ).orderBy("equipment_category")
