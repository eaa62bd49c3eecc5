"""Lazy access to the raw and cleaned tables of one source folder."""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.cleaning import (
    clean_demand,
    clean_equipment,
    clean_locations,
    clean_stock,
    demand_rules,
    equipment_rules,
    stock_rules,
)
from stockwise.config import HOLDOUT_WEEKS
from stockwise.operators import evaluate as ev
from stockwise.operators.features import ONE_HOT_COLUMNS, SplitError, one_hot_levels
from stockwise.operators.panel import dense_panel, panel_weeks, week_bounds
from stockwise.sources.tables import DataCheckError, stage_to_path, violations
from stockwise.sources.raw import RAW_TABLES, read_raw

CHECKED_RAW = ("equipment_catalog", "rental_locations", "demand_weekly", "stock_snapshot")


class Inputs:
    """Raw tables, clean tables (E, L, F, S) and the dense panel P, built lazily.

    A clean frame is only handed out if the cleaning job would accept the table:
    all its rows are checked once per session and state of the raw table, so an
    analytic fails on refused data whichever rows and columns it reads.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def raw_tables(self, names=RAW_TABLES) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in names}

    def _accepted(self, name: str, clean, rules: dict) -> DataFrame:
        rows = clean(self.raw(name), guard=False)
        key = (self.spark.sparkContext.applicationId, fingerprint(self.spark, self.source_dir, [name]))
        if key not in _BROKEN_RULES:
            _BROKEN_RULES[key] = {rule: n for rule, n in violations(rows, rules).items() if n}
        if _BROKEN_RULES[key]:
            raise DataCheckError(f"{name} is refused, rows failing checks: {_BROKEN_RULES[key]}")
        return rows

    @cached_property
    def equipment(self) -> DataFrame:
        return self._accepted("equipment_catalog", clean_equipment, equipment_rules())

    @cached_property
    def locations(self) -> DataFrame:
        return clean_locations(self.raw("rental_locations"))

    @cached_property
    def fact(self) -> DataFrame:
        return self._accepted("demand_weekly", clean_demand, demand_rules())

    @cached_property
    def stock(self) -> DataFrame:
        return self._accepted("stock_snapshot", clean_stock, stock_rules())

    @cached_property
    def panel(self) -> DataFrame:
        return dense_panel(
            self.raw("equipment_catalog"),
            self.raw("rental_locations"),
            self.raw("production_calendar"),
            self.raw("rental_requests"),
            self.week_bounds,
        )

    @cached_property
    def week_bounds(self):
        """First and last panel week (two dates from one small aggregate)."""
        return week_bounds(self.raw("production_calendar"))

    @cached_property
    def cutoff(self):
        """First holdout week: the 10th latest distinct week of the panel.

        Every series of the dense panel holds every calendar week, so the
        panel's distinct weeks are the calendar grid and the cutoff is a
        date computed without touching the panel."""
        weeks = panel_weeks(*self.week_bounds)
        if len(weeks) < HOLDOUT_WEEKS:
            raise SplitError(f"time split needs at least {HOLDOUT_WEEKS} distinct weeks, the panel has {len(weeks)}")
        return F.lit(weeks[-HOLDOUT_WEEKS])

    @cached_property
    def levels(self) -> dict[str, list[str]]:
        """Levels of the panel's categorical columns.  Depots and production
        labels are the same for every SKU, so they are read off the panel of a
        single one."""
        one_sku, no_requests = self.raw("equipment_catalog").limit(1), self.raw("rental_requests").limit(0)
        contexts = dense_panel(one_sku, self.raw("rental_locations"), self.raw("production_calendar"), no_requests, self.week_bounds)
        category, *context = ONE_HOT_COLUMNS
        return one_hot_levels(self.equipment, [category]) | one_hot_levels(contexts, context)

    @cached_property
    def holdout(self) -> DataFrame:
        """Baseline forecasts of the holdout weeks, staged once and shared by
        the metrics, the demand rate and the category error.

        Jobs of the same session over unchanged inputs share one staged
        copy (see :func:`shared_stage`)."""
        return shared_stage(
            self, "holdout", lambda: ev.holdout(ev.baseline_forecasts(self.panel), cutoff=self.cutoff)
        )


_BROKEN_RULES: dict[tuple, dict[str, int]] = {}
_SHARED: dict[tuple, str] = {}
_SHARED_LOCK = threading.Lock()


def fingerprint(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> tuple:
    """Path, size and modification time of every file of the named raw tables, on any storage that Spark reads."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    marks = []
    for name in names:
        for fmt in ("parquet", "csv"):
            path = jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}.{fmt}")
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                continue
            folders = [path]
            while folders:
                for status in fs.listStatus(folders.pop()):
                    if status.isDirectory():
                        folders.append(status.getPath())
                    else:
                        marks.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    if not marks:
        raise FileNotFoundError(f"no raw tables in {source_dir}")
    return tuple(sorted(marks))


def shared_stage(inputs: "Inputs", name: str, build) -> DataFrame:
    """Stage ``build()`` once per session and unchanged inputs, then reuse it."""
    spark = inputs.spark
    key = (spark.sparkContext.applicationId, name, fingerprint(spark, inputs.source_dir))
    with _SHARED_LOCK:
        if key not in _SHARED:
            _SHARED[key] = stage_to_path(build(), name)
        path = _SHARED[key]
    return spark.read.parquet(path)
