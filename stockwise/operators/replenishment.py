"""What to buy and what to move between depots, from the reorder recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.operators.inventory import tier_rank


def order_lines(recs: DataFrame, equipment: DataFrame) -> DataFrame:
    """One line per SKU and depot with something to buy, with supplier, name and cost from the catalogue."""
    catalogue = equipment.select("sku_id", "supplier", "equipment_name", "unit_cost")
    return (
        recs.where("reorder_qty_recommended > 0")
        .select("sku_id", "location_id", "risk_status", F.col("reorder_qty_recommended").alias("units"))
        .join(catalogue, "sku_id")
    )


def purchase_orders(lines: DataFrame) -> DataFrame:
    """One row per SKU to buy. A missing supplier stays NULL."""
    per_sku = lines.groupBy("supplier", "sku_id", "equipment_name", "unit_cost").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("depots"),
        F.count_if(F.col("risk_status") == "Critical").alias("critical_depots"),
    )
    cost = (F.col("units") * F.col("unit_cost")).alias("order_cost")
    return per_sku.select("supplier", "sku_id", "equipment_name", "units", "depots", "critical_depots", "unit_cost", cost)


def supplier_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("units").alias("units"), F.sum("order_cost").alias("cost")
    )


def transfer_plan(recs: DataFrame) -> DataFrame:
    """Transfers that cover shortages of a SKU with what other depots have above their reorder point.

    Shortages of a SKU are laid end to end on one line, Critical depots first,
    and surpluses on another. Cutting both lines at every end gives stretches
    with one receiver and one sender each: the transfers. So no depot pairs are
    formed, and a SKU needs fewer transfers than it has depots taking part.
    """
    known = recs.where("risk_status IS NOT NULL")
    by_sku = Window.partitionBy("sku_id")
    surplus = F.floor(F.col("on_hand_qty") - F.col("reorder_point")).cast("long")

    def ends(side: str, units, *order) -> DataFrame:
        rows = known.withColumn("units", units).where("units > 0")
        end = F.sum("units").over(by_sku.orderBy(*order, "location_id").rowsBetween(Window.unboundedPreceding, 0))
        return rows.select("sku_id", end.alias("end"), F.col("location_id").alias(side))

    cuts = ends("to_location_id", F.col("reorder_qty_recommended"), tier_rank()).unionByName(
        ends("from_location_id", surplus), allowMissingColumns=True
    )
    backwards = by_sku.orderBy(F.desc("end"), "to_location_id")
    so_far = backwards.rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.lead("end").over(backwards), F.lit(0))
    return cuts.select(
        "sku_id",
        F.last("from_location_id", ignorenulls=True).over(so_far).alias("from_location_id"),
        F.last("to_location_id", ignorenulls=True).over(so_far).alias("to_location_id"),
        (F.col("end") - start).alias("units"),
    ).where("units > 0 AND from_location_id IS NOT NULL AND to_location_id IS NOT NULL")
