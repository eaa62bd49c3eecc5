"""Time split, one-step-ahead baselines and model features.

All series windows share one specification, partitioned by (sku_id,
location_id) and ordered by week, so Spark sorts each series once and
evaluates every lag and rolling frame in the same pass.  Windows run over
the whole panel before the split, as a backtest does: holdout rows see
earlier holdout actuals, never the same or a later week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import HOLDOUT_WEEKS, LAGS, MA_WINDOW, SERIES_KEY


class SplitError(RuntimeError):
    """The panel cannot be split in time as asked."""


def series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("week_start_date")


def cutoff_week(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS):
    """The ``holdout_weeks``-th latest distinct week of the panel, as a scalar
    subquery.  The distinct weeks are aggregated first, so only one row per
    week reaches the single-partition top-k."""
    weeks = panel.select("week_start_date").distinct()
    top = weeks.orderBy(F.desc("week_start_date")).limit(holdout_weeks)
    return top.agg(
        F.when(F.count(F.lit(1)) >= holdout_weeks, F.min("week_start_date")).otherwise(
            F.raise_error(F.lit(f"time split needs at least {holdout_weeks} distinct weeks"))
        ).cast("date")
    ).scalar()


def with_split(panel: DataFrame, cutoff) -> DataFrame:
    return panel.withColumn("split", F.when(F.col("week_start_date") < cutoff, F.lit("train")).otherwise(F.lit("test")))


def time_split_summary(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS, cutoff=None) -> DataFrame:
    cutoff = cutoff if cutoff is not None else cutoff_week(panel, holdout_weeks)
    w = F.col("week_start_date")
    return panel.agg(F.count_if(w < cutoff).alias("train_rows"), F.count_if(w >= cutoff).alias("test_rows")).select(
        cutoff.alias("cutoff_date"), "train_rows", "test_rows"
    )


def split_leakage_check(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS, cutoff=None) -> DataFrame:
    """Weeks and rows per side; fails when a train week is not before every test week."""
    cutoff = cutoff if cutoff is not None else cutoff_week(panel, holdout_weeks)
    sides = with_split(panel, cutoff).groupBy("split").agg(
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
        F.count_distinct("week_start_date").alias("distinct_weeks"),
        F.count(F.lit(1)).alias("rows"),
    )
    test_first = sides.filter(F.col("split") == "test").agg(F.min("first_week")).scalar()
    ok = (F.col("split") != "train") | test_first.isNull() | (F.col("last_week") < test_first)
    return sides.select(
        "split",
        F.when(ok, F.col("first_week")).otherwise(F.raise_error(F.lit("train and holdout weeks overlap"))).cast("date").alias("first_week"),
        "last_week",
        "distinct_weeks",
        "rows",
    )


def _full_frame(agg: Column, n: int) -> Column:
    """``agg`` over the ``n`` previous rows, NULL unless all ``n`` exist."""
    frame = series_window().rowsBetween(-n, -1)
    return F.when(F.count("units_requested").over(frame) == n, agg.over(frame))


def naive_forecast() -> Column:
    return F.lag("units_requested", 1).over(series_window()).cast("double")


def moving_average_forecast(n: int = MA_WINDOW) -> Column:
    return _full_frame(F.avg("units_requested"), n)


def rolling_std(n: int = MA_WINDOW) -> Column:
    return _full_frame(F.stddev_samp("units_requested"), n)


def add_baselines(panel: DataFrame, ma_window: int = MA_WINDOW) -> DataFrame:
    return panel.withColumns(
        {"naive_forecast": naive_forecast(), f"ma{ma_window}_forecast": moving_average_forecast(ma_window)}
    )


def add_lag_features(panel: DataFrame, lags=LAGS, std_window: int = MA_WINDOW) -> DataFrame:
    cols = {f"lag_{k}": F.lag("units_requested", k).over(series_window()) for k in lags}
    cols[f"rolling_{std_window}wk_std"] = rolling_std(std_window)
    return panel.withColumns(cols)


def sku_train_average(panel: DataFrame, cutoff) -> DataFrame:
    """Mean units per SKU over training weeks, all locations pooled."""
    return (
        panel.filter(F.col("week_start_date") < cutoff)
        .groupBy("sku_id")
        .agg(F.avg("units_requested").alias("sku_train_avg_demand"))
    )


ONE_HOT_COLUMNS = ("equipment_category", "location_id", "production_type", "production_size")


def one_hot_levels(df: DataFrame, columns=ONE_HOT_COLUMNS) -> dict[str, list[str]]:
    """Sorted distinct levels of each categorical column.

    The lists name the columns of a wide table, so they come to the driver:
    give this the dimension tables, not the panel.  The forest doesn't need
    them (see :func:`stockwise.operators.model.encode_features`)."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(row[c] or []) for c in columns}


def indicator_names(levels: dict[str, list[str]]) -> dict[tuple[str, str], str]:
    """``column_level`` per (column, level).  Spark resolves column names
    without regard to case, so a level differing from another only in case
    (``Grip`` and ``grip``) gets a numbered suffix."""
    names: dict[tuple[str, str], str] = {}
    seen: set[str] = set()
    for c, values in levels.items():
        for v in values:
            name, k = f"{c}_{v}", 2
            while name.lower() in seen:
                name, k = f"{c}_{v}_{k}", k + 1
            seen.add(name.lower())
            names[(c, v)] = name
    return names


def add_one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """One 0/1 column per level; no level is dropped."""
    names = indicator_names(levels)
    return df.withColumns({names[(c, v)]: (F.col(c) == F.lit(v)).cast("int") for (c, v) in names})


BASE_FEATURES = (
    "lag_1", "lag_2", "lag_3", "lag_4", "rolling_4wk_std", "naive_forecast", "ma4_forecast",
    "sku_train_avg_demand", "month", "quarter", "week_of_year", "is_production_active",
)


def feature_rows(panel: DataFrame, equipment: DataFrame, cutoff) -> DataFrame:
    """Panel rows with baselines, lags, rolling std, SKU train mean, category,
    calendar parts, activity flag and the ``split`` side."""
    series = add_lag_features(add_baselines(panel))
    cats = equipment.select("sku_id", "equipment_category")
    joined = (
        series.join(cats, "sku_id", "left")
        .join(sku_train_average(panel, cutoff), "sku_id", "left")
        .withColumn("is_production_active", F.col("is_production_active").cast("int"))
    )
    return with_split(joined, cutoff)


def feature_table(rows: DataFrame, levels: dict[str, list[str]]):
    """:func:`feature_rows` with one indicator column per level; rows missing a
    feature are dropped.  Returns (frame, feature column names)."""
    features = list(BASE_FEATURES) + list(indicator_names(levels).values())
    return add_one_hot(rows, levels).dropna(subset=features), features
