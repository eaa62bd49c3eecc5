"""Cleaning: strip text, fill labels, add calendar columns, keep the first
line per key and enforce value ranges.

Each ``clean_*`` function is lazy.  With ``guard=True`` the range rules are
compiled into the plan (the job fails on a bad kept row); the writing jobs
in :mod:`stockwise.plans.jobs` use ``guard=False``, stage the result and
check it before replacing any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.config import NO_PRODUCTION, PANEL_KEY, SERIES_KEY
from stockwise.functions import iso_week, strip
from stockwise.operators.common import guarded, keep_first


def _positive(c: str) -> Column:
    return F.col(c) > 0


def _non_negative(c: str) -> Column:
    return F.col(c) >= 0


def equipment_rules() -> dict[str, Column]:
    return {"unit_cost > 0": _positive("unit_cost"), "lead_time_days > 0": _positive("lead_time_days")}


def demand_rules() -> dict[str, Column]:
    return {
        "units_requested >= 0": _non_negative("units_requested"),
        "production_count >= 0": _non_negative("production_count"),
    }


def stock_rules() -> dict[str, Column]:
    return {"on_hand_qty > 0": _positive("on_hand_qty")}


def _apply_guards(df: DataFrame, rules: dict[str, Column], what: str) -> DataFrame:
    cols = {}
    for name, ok in rules.items():
        col = name.split(" ")[0]
        cols[col] = guarded(col, ok, f"{what}: a kept row breaks {name}")
    return df.withColumns(cols)


def clean_equipment(raw: DataFrame, guard: bool = True) -> DataFrame:
    """Equipment dimension: one row per stripped sku_id, first line wins."""
    stripped = raw.select(
        strip("sku_id").alias("sku_id"),
        strip("equipment_name").alias("equipment_name"),
        strip("equipment_category").alias("equipment_category"),
        "unit_cost",
        strip("supplier").alias("supplier"),
        "lead_time_days",
        "popularity_factor",
        "line_no",
    )
    out = keep_first(stripped, ["sku_id"]).select(
        "sku_id", "equipment_name", "equipment_category", "unit_cost", "supplier", "lead_time_days", "popularity_factor"
    )
    return _apply_guards(out, equipment_rules(), "equipment catalogue") if guard else out


def clean_locations(raw: DataFrame) -> DataFrame:
    """Location dimension: one row per stripped location_id, first line wins."""
    stripped = raw.select(strip("location_id").alias("location_id"), strip("location_name").alias("location_name"), "line_no")
    return keep_first(stripped, ["location_id"]).select("location_id", "location_name")


def add_calendar(df: DataFrame, date_col: str = "week_start_date") -> DataFrame:
    """Activity flag plus calendar year, quarter, month and ISO week number.

    Calendar year and ISO week are kept side by side on purpose: 2024-12-30
    is year 2024, week 1, so never group on (year, week_of_year).
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "is_production_active": F.col("production_count") > 0,
            "year": F.year(d),
            "quarter": F.quarter(d),
            "month": F.month(d),
            "week_of_year": iso_week(d),
        }
    )


FACT_COLUMNS = (
    "sku_id", "location_id", "week_start_date", "production_type", "production_size", "production_count",
    "season", "units_requested", "is_production_active", "year", "quarter", "month", "week_of_year",
)


def normalize_demand_lines(raw: DataFrame) -> DataFrame:
    """Row-local part of demand cleaning: strip keys and labels, fill missing
    production labels.  Keeps line_no for the keep-first step."""
    return raw.select(
        strip("sku_id").alias("sku_id"),
        strip("location_id").alias("location_id"),
        "week_start_date",
        strip(F.coalesce(F.col("production_type"), F.lit(NO_PRODUCTION))).alias("production_type"),
        strip(F.coalesce(F.col("production_size"), F.lit(NO_PRODUCTION))).alias("production_size"),
        "production_count",
        strip("season").alias("season"),
        "units_requested",
        "line_no",
    )


def clean_demand(raw: DataFrame, guard: bool = True) -> DataFrame:
    """Clean weekly demand fact: first line per (sku, location, week)."""
    kept = keep_first(normalize_demand_lines(raw), list(PANEL_KEY))
    if guard:
        kept = _apply_guards(kept, demand_rules(), "weekly demand")
    return add_calendar(kept).select(*FACT_COLUMNS)


def clean_stock(raw: DataFrame, guard: bool = True) -> DataFrame:
    """Stock snapshot: first count per (sku, location); later recounts ignored."""
    stripped = raw.select(strip("sku_id").alias("sku_id"), strip("location_id").alias("location_id"), "on_hand_qty", "line_no")
    out = keep_first(stripped, list(SERIES_KEY)).select("sku_id", "location_id", "on_hand_qty")
    return _apply_guards(out, stock_rules(), "stock snapshot") if guard else out
