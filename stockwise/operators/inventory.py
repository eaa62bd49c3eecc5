"""Inventory policy: recent demand, cover, safety stock, reorder point,
risk tier and reorder quantity.

Policy (service level -> z by the inverse normal CDF):

    lead_time_weeks  = lead_time_days / 7
    lead_time_demand = rate * lead_time_weeks
    safety_stock     = z * std_error[category] * sqrt(lead_time_weeks)
    reorder_point    = lead_time_demand + safety_stock
    weeks_of_cover   = on_hand / rate            (NULL when the rate is 0)
    risk_status      = Critical if on_hand < safety_stock,
                       Reorder Now if on_hand < reorder_point, else OK
    reorder_qty      = round_half_even(max(reorder_point - on_hand, 0))

Tiers and quantities are decided on unrounded values; a missing input gives
a NULL tier and quantity rather than a silent "OK".
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import SERVICE_LEVEL
from stockwise.functions import round_half_even, round_half_up, safe_divide

TIERS = ("Critical", "Reorder Now", "OK")


def z_score(service_level: float = SERVICE_LEVEL) -> float:
    return NormalDist().inv_cdf(service_level)


def tier_rank():
    s = F.col("risk_status")
    return F.when(s == "Critical", 0).when(s == "Reorder Now", 1).when(s == "OK", 2).otherwise(3)


def recent_cover(stock: DataFrame, equipment: DataFrame, locations: DataFrame, recent: DataFrame) -> DataFrame:
    """Stocked pairs with names, lead time and recent demand (inner joins)."""
    return (
        stock.join(recent, ["sku_id", "location_id"])
        .join(equipment.select("sku_id", "equipment_name", "equipment_category", "lead_time_days"), "sku_id")
        .join(locations, "location_id")
    )


def lowest_weeks_of_cover(stock, equipment, locations, recent, n: int = 15) -> DataFrame:
    rows = recent_cover(stock, equipment, locations, recent)
    cover = round_half_up(safe_divide(F.col("on_hand_qty"), F.col("recent_avg_weekly_demand")))
    return (
        rows.select(
            "sku_id", "equipment_name", "location_name", "on_hand_qty",
            round_half_up("recent_avg_weekly_demand").alias("recent_avg_weekly_demand"),
            cover.alias("weeks_of_cover"),
        )
        .orderBy(F.asc_nulls_first("weeks_of_cover"), "sku_id", "location_name")
        .limit(n)
    )


def quick_risk_flag(stock, equipment, locations, recent, n: int = 15) -> DataFrame:
    rows = recent_cover(stock, equipment, locations, recent)
    est = F.col("recent_avg_weekly_demand") * F.col("lead_time_days") / F.lit(7.0)
    out = rows.select(
        "sku_id", "equipment_name", "equipment_category", "lead_time_days", "location_name", "on_hand_qty",
        "recent_avg_weekly_demand", est.alias("lead_time_demand_estimate"),
    ).withColumn(
        "quick_risk_flag",
        F.when(F.col("on_hand_qty") < F.col("lead_time_demand_estimate"), F.lit("Potential Risk")).otherwise(F.lit("Likely OK")),
    )
    return out.orderBy(
        F.asc_nulls_last(F.col("on_hand_qty") - F.col("lead_time_demand_estimate")), "sku_id", "location_name"
    ).limit(n)


RECOMMENDATION_COLUMNS = (
    "sku_id", "location_id", "on_hand_qty", "equipment_name", "equipment_category", "lead_time_days",
    "avg_weekly_forecast_demand", "std_error", "lead_time_weeks", "lead_time_demand", "safety_stock",
    "reorder_point", "weeks_of_cover", "risk_status", "reorder_qty_recommended",
)


def inventory_recommendations(
    stock: DataFrame,
    equipment: DataFrame,
    avg_forecast: DataFrame,
    category_error: DataFrame,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """One row per stocked pair: snapshot left-joined to equipment, demand rate
    and category error, then the policy above."""
    z = F.lit(z_score(service_level))
    rows = (
        stock.join(equipment.select("sku_id", "equipment_name", "equipment_category", "lead_time_days"), "sku_id", "left")
        .join(avg_forecast, ["sku_id", "location_id"], "left")
        .join(category_error.select("equipment_category", "std_error"), "equipment_category", "left")
    )
    rate, std, on_hand = F.col("avg_weekly_forecast_demand"), F.col("std_error"), F.col("on_hand_qty")
    ltw = F.col("lead_time_days") / F.lit(7.0)
    policy = rows.withColumns({"lead_time_weeks": ltw})
    policy = policy.withColumns(
        {
            "lead_time_demand": rate * F.col("lead_time_weeks"),
            "safety_stock": z * std * F.sqrt(F.col("lead_time_weeks")),
        }
    )
    policy = policy.withColumns(
        {
            "reorder_point": F.col("lead_time_demand") + F.col("safety_stock"),
            "weeks_of_cover": F.when(rate != 0, safe_divide(on_hand, rate)),
        }
    )
    complete = rate.isNotNull() & std.isNotNull() & F.col("lead_time_days").isNotNull() & on_hand.isNotNull()
    status = (
        F.when(~complete, F.lit(None).cast("string"))
        .when(on_hand < F.col("safety_stock"), F.lit("Critical"))
        .when(on_hand < F.col("reorder_point"), F.lit("Reorder Now"))
        .otherwise(F.lit("OK"))
    )
    qty = F.when(complete, F.rint(F.greatest(F.col("reorder_point") - on_hand, F.lit(0.0))).cast("long"))
    policy = policy.withColumns({"risk_status": status, "reorder_qty_recommended": qty})
    rounded = {c: round_half_even(c) for c in ("lead_time_weeks", "lead_time_demand", "safety_stock", "reorder_point", "weeks_of_cover")}
    return policy.withColumns(rounded).select(*RECOMMENDATION_COLUMNS)


def risk_by_category(recs: DataFrame) -> DataFrame:
    rows = recs.filter(F.col("risk_status").isNotNull() & F.col("equipment_category").isNotNull())
    out = rows.groupBy("equipment_category").agg(
        F.count_if(F.col("risk_status") == "OK").alias("ok"),
        F.count_if(F.col("risk_status") == "Reorder Now").alias("reorder_now"),
        F.count_if(F.col("risk_status") == "Critical").alias("critical"),
    )
    return out.orderBy(F.col("ok") + F.col("reorder_now") + F.col("critical"), "equipment_category")


def reorder_priority(recs: DataFrame, n: int = 10) -> DataFrame:
    return (
        recs.orderBy(tier_rank(), F.desc_nulls_last("reorder_qty_recommended"), "sku_id", "location_id")
        .limit(n)
        .select(
            "sku_id", "equipment_name", "location_id", "on_hand_qty", "avg_weekly_forecast_demand",
            "lead_time_demand", "safety_stock", "reorder_point", "risk_status", "reorder_qty_recommended",
        )
    )
