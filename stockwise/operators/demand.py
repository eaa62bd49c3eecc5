"""Demand analytics over the clean fact.

Averages are per panel row (one SKU, location and week), zero weeks
included.  The fact is aggregated down to the grouping grain before it
meets a dimension, so joins see one row per SKU or pair, not one per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import round_half_up, safe_divide


def _per_sku(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sku_id").agg(
        F.sum("units_requested").alias("total_demand"),
        F.count(F.lit(1)).alias("rows"),
        F.max("units_requested").alias("max_weekly_demand"),
    )


def top_skus_by_demand(fact: DataFrame, equipment: DataFrame, n: int = 10) -> DataFrame:
    rows = _per_sku(fact).join(equipment.select("sku_id", "equipment_name", "equipment_category"), "sku_id")
    return (
        rows.orderBy(F.desc("total_demand"), "sku_id")
        .limit(n)
        .select(
            "sku_id", "equipment_name", "equipment_category", "total_demand",
            round_half_up(F.col("total_demand") / F.col("rows")).alias("avg_weekly_demand"), "max_weekly_demand",
        )
    )


def category_totals(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    per_sku = fact.groupBy("sku_id").agg(F.sum("units_requested").alias("total_demand"))
    return (
        per_sku.join(equipment.select("sku_id", "equipment_category"), "sku_id")
        .groupBy("equipment_category")
        .agg(F.sum("total_demand").alias("total_demand"))
    )


def category_demand_rank(fact: DataFrame, equipment: DataFrame) -> DataFrame:
    """Rank with gaps after ties.  The rank window has no partition, but runs
    on one row per category."""
    totals = category_totals(fact, equipment)
    return totals.withColumn("demand_rank", F.rank().over(Window.orderBy(F.desc("total_demand")))).orderBy(
        "demand_rank", "equipment_category"
    )


def location_demand(fact: DataFrame, locations: DataFrame) -> DataFrame:
    pair = fact.groupBy("location_id", "sku_id").agg(
        F.sum("units_requested").alias("units"), F.count(F.lit(1)).alias("rows")
    )
    per_name = pair.join(locations, "location_id").groupBy("location_name").agg(
        F.sum("units").alias("total_demand"),
        F.sum("rows").alias("rows"),
        F.count_distinct("sku_id").alias("distinct_skus_rented"),
    )
    return per_name.select(
        "location_name", "total_demand", round_half_up(F.col("total_demand") / F.col("rows")).alias("avg_weekly_demand"),
        "distinct_skus_rented",
    ).orderBy(F.desc("total_demand"), "location_name")


def sku_volatility_pop(fact: DataFrame, equipment: DataFrame, n: int = 10) -> DataFrame:
    """Coefficient of variation with the population std, all values rounded;
    ranked on the rounded value, NULLs last, ties by sku_id."""
    stats = fact.groupBy("sku_id").agg(F.avg("units_requested").alias("m"), F.stddev_pop("units_requested").alias("s"))
    rows = stats.join(equipment.select("sku_id", "equipment_name"), "sku_id").select(
        "sku_id", "equipment_name",
        round_half_up("m").alias("mean_weekly_demand"),
        round_half_up("s").alias("stddev_weekly_demand"),
        round_half_up(safe_divide(F.col("s"), F.col("m"))).alias("coefficient_of_variation"),
    )
    return rows.orderBy(F.desc_nulls_last("coefficient_of_variation"), "sku_id").limit(n)


def production_type_effect(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("production_type").agg(
        F.count(F.lit(1)).alias("weeks_observed"),
        F.sum("units_requested").alias("total_demand"),
        round_half_up(F.avg("units_requested")).alias("avg_weekly_demand"),
    )
    return out.orderBy(F.desc("avg_weekly_demand"), "production_type")


def production_size_effect(fact: DataFrame) -> DataFrame:
    s = F.col("production_size")
    reading = (
        F.when(s == "Large", F.lit("High equipment need"))
        .when(s == "Medium", F.lit("Moderate equipment need"))
        .when(s == "Small", F.lit("Low equipment need"))
        .otherwise(F.lit("No active production"))
    )
    out = fact.groupBy("production_size").agg(round_half_up(F.avg("units_requested")).alias("avg_weekly_demand"))
    return out.select("production_size", "avg_weekly_demand", reading.alias("interpretation")).orderBy(
        F.desc("avg_weekly_demand"), "production_size"
    )


def top_sku(fact: DataFrame):
    """The SKU with the largest total demand (ties to the smallest id), as a scalar."""
    totals = fact.groupBy("sku_id").agg(F.sum("units_requested").alias("t"))
    return totals.orderBy(F.desc("t"), "sku_id").limit(1).select("sku_id").scalar()


def top_sku_rolling_trend(fact: DataFrame, weeks: int = 15, window: int = 4) -> DataFrame:
    """Weekly totals of the top SKU with a trailing mean over this and up to
    ``window - 1`` earlier weeks; the first ``weeks`` weeks."""
    sku = top_sku(fact)
    weekly = fact.filter(F.col("sku_id") == sku).groupBy("week_start_date").agg(
        F.sum("units_requested").alias("weekly_demand")
    )
    w = Window.orderBy("week_start_date").rowsBetween(-(window - 1), 0)
    first = weekly.orderBy("week_start_date").limit(weeks)
    return first.select(
        "week_start_date", "weekly_demand", round_half_up(F.avg("weekly_demand").over(w)).alias("rolling_4wk_avg")
    ).orderBy("week_start_date")


def top_category_locations(fact: DataFrame, equipment: DataFrame, locations: DataFrame, n: int = 5) -> DataFrame:
    pair = fact.groupBy("sku_id", "location_id").agg(F.sum("units_requested").alias("units"))
    rows = pair.join(equipment.select("sku_id", "equipment_category"), "sku_id").join(locations, "location_id")
    return (
        rows.groupBy("equipment_category", "location_name")
        .agg(F.sum("units").alias("total_demand"))
        .orderBy(F.desc("total_demand"), "equipment_category", "location_name")
        .limit(n)
    )


def source_reconciliation(fact: DataFrame, panel: DataFrame) -> DataFrame:
    """Weekly demand from the delivered fact against the request log's panel,
    per (sku, location): totals from each source and their difference.

    The two are separate sources, so they are not expected to agree; large
    gaps point at missing deliveries or unlogged requests.  Pairs present in
    only one source are kept, with 0 for the other."""
    f = fact.groupBy("sku_id", "location_id").agg(
        F.sum("units_requested").alias("fact_units"), F.count(F.lit(1)).alias("fact_weeks")
    )
    p = panel.groupBy("sku_id", "location_id").agg(F.sum("units_requested").alias("request_units"))
    both = f.join(p, ["sku_id", "location_id"], "full_outer")
    fu = F.coalesce(F.col("fact_units"), F.lit(0)).cast("long")
    ru = F.coalesce(F.col("request_units"), F.lit(0)).cast("long")
    return both.select(
        "sku_id", "location_id", fu.alias("fact_units"), ru.alias("request_units"),
        (fu - ru).alias("difference"), F.coalesce(F.col("fact_weeks"), F.lit(0)).alias("fact_weeks"),
    )
