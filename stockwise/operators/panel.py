"""Dense weekly panel: every catalogue SKU at every location every week.

Lags and rolling features count rows, so they are right only on a panel
without gaps.  The panel is the product of SKUs, depots and weeks:

1. the request log is de-duplicated on request_id and summed per
   (sku, location, week), with a map-side partial aggregate so a hot SKU or
   depot never lands whole in one task;
2. every SKU is paired with every depot, because the grid is that product;
3. only the (sku, location) pairs are shuffled; each pair's weeks are
   generated after the shuffle, and the weekly sums are shuffled with the same
   hash partitioning, so grid rows and sums meet in one aggregate without a
   further exchange.  Every series has exactly one row per week, so this
   partitioning is uniform, and the series windows that follow reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.config import COVER_WEEKS, NO_PRODUCTION, RECENT_DAYS, SERIES_KEY
from stockwise.functions import round_half_even, season_of, strip, utc_week_start
from stockwise.operators.cleaning import add_calendar

PANEL_COLUMNS = (
    "sku_id", "location_id", "week_start_date", "production_type", "production_size", "production_count",
    "season", "units_requested", "is_production_active", "year", "quarter", "month", "week_of_year",
)


def request_lines(requests: DataFrame) -> DataFrame:
    """Request log with stripped keys and the Monday-start UTC week, one row per request_id.

    Re-sent lines are exact copies, so any copy serves."""
    lines = requests.select(
        "request_id",
        strip("sku_id").alias("sku_id"),
        strip("location_id").alias("location_id"),
        utc_week_start("requested_at").alias("week_start_date"),
        "quantity",
    )
    # Copies agree on every column, so a hash DISTINCT over the projected
    # columns de-duplicates request_ids (with a map-side partial step).
    return lines.distinct()


def weekly_request_units(requests: DataFrame) -> DataFrame:
    """Units per (sku, location, week); NULL quantity adds 0."""
    lines = request_lines(requests).filter(F.col("location_id").isNotNull())
    return lines.groupBy("sku_id", "location_id", "week_start_date").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units_requested")
    )


def production_context(calendar: DataFrame) -> DataFrame:
    """Location-week context with stripped labels; one row per (location, week)."""
    stripped = calendar.select(
        strip("location_id").alias("location_id"),
        "week_start_date",
        F.struct(
            F.col("production_count"),
            strip("production_type").alias("production_type"),
            strip("production_size").alias("production_size"),
        ).alias("ctx"),
    )
    return stripped.groupBy("location_id", "week_start_date").agg(F.min("ctx").alias("ctx")).select(
        "location_id", "week_start_date", "ctx.*"
    )


def week_bounds(calendar: DataFrame):
    """First Monday on or after the earliest calendar week, and the latest week.

    Two dates, computed in one small aggregate and returned to the driver, so
    later plans carry them as literals."""
    row = calendar.agg(
        F.next_day(F.date_sub(F.min("week_start_date"), 1), "Mon").alias("first"), F.max("week_start_date").alias("last")
    ).first()
    return row["first"], row["last"]


def panel_weeks(first, last) -> list:
    """Every Monday from ``first`` to ``last`` (at most a few hundred dates)."""
    import datetime as dt

    if first is None or last is None:
        return []
    return [first + dt.timedelta(weeks=k) for k in range((last - first).days // 7 + 1)]


def dense_panel(equipment: DataFrame, locations: DataFrame, calendar: DataFrame, requests: DataFrame, bounds=None) -> DataFrame:
    """One row per catalogue SKU x location x calendar week with units from the
    request log (0 when none) and the location-week production context.

    ``bounds`` is the (first, last) week pair of :func:`week_bounds`."""
    first, last = bounds if bounds is not None else week_bounds(calendar)
    if first is None:
        raise ValueError("the production calendar is empty: the panel has no weeks")
    first, last = F.lit(first), F.lit(last)
    weeks = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    parts = int(equipment.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Only (sku, location) pairs cross the network; each pair's weeks are
    # generated after the shuffle, which keeps the pair's partitioning.
    skus = equipment.select(strip("sku_id").alias("sku_id")).distinct()
    depots = locations.select(strip("location_id").alias("location_id")).distinct()
    pairs = skus.crossJoin(depots).repartition(parts, *SERIES_KEY)  # the grid is this product
    grid = pairs.select(
        "sku_id", "location_id", F.explode(weeks).alias("week_start_date"),
        F.lit(0).cast("long").alias("units_requested"), F.lit(True).alias("in_grid"),
    )
    demand = (
        weekly_request_units(requests)
        .filter((F.col("week_start_date") >= first) & (F.col("week_start_date") <= last))
        .select("sku_id", "location_id", "week_start_date", "units_requested", F.lit(False).alias("in_grid"))
        .repartition(parts, *SERIES_KEY)
    )

    # Both sides share the same hash partitioning, so the union keeps it and
    # neither the sum below nor the series windows downstream shuffle again.
    dense = (
        grid.unionByName(demand)
        .groupBy("sku_id", "location_id", "week_start_date")
        .agg(F.sum("units_requested").alias("units_requested"), F.max("in_grid").alias("in_grid"))
        .filter(F.col("in_grid"))
        .drop("in_grid")
    )

    ctx = production_context(calendar)
    with_ctx = dense.join(ctx, ["location_id", "week_start_date"], "left").select(
        "sku_id",
        "location_id",
        "week_start_date",
        F.coalesce(F.col("production_type"), F.lit(NO_PRODUCTION)).alias("production_type"),
        F.coalesce(F.col("production_size"), F.lit(NO_PRODUCTION)).alias("production_size"),
        F.coalesce(F.col("production_count"), F.lit(0)).cast("long").alias("production_count"),
        season_of("week_start_date").alias("season"),
        F.col("units_requested").cast("long").alias("units_requested"),
    )
    return add_calendar(with_ctx).select(*PANEL_COLUMNS)


def recent_average(df: DataFrame, days: int = RECENT_DAYS, latest: Column | None = None) -> DataFrame:
    """Mean units per (sku, location) over weeks strictly after latest - ``days``.

    Give ``latest``, the last week of ``df``, where it is known without computing ``df`` for it."""
    latest = df.agg(F.max("week_start_date")).scalar() if latest is None else latest
    recent = df.filter(F.col("week_start_date") > F.date_sub(latest, days))
    return recent.groupBy(*SERIES_KEY).agg(F.avg("units_requested").alias("recent_avg_weekly_demand"))


def stock_target_levels(
    panel: DataFrame, factor: float = 1.0, days: int = RECENT_DAYS, cover_weeks: int = COVER_WEEKS, latest: Column | None = None
) -> DataFrame:
    """Target stock: max(1, round_half_even(recent mean x cover weeks x factor))."""
    recent = recent_average(panel, days, latest)
    raw = round_half_even(F.col("recent_avg_weekly_demand") * F.lit(float(cover_weeks)) * F.lit(float(factor)), 0)
    return recent.select(
        *SERIES_KEY, "recent_avg_weekly_demand", F.greatest(F.lit(1.0), raw).cast("long").alias("target_on_hand")
    )
