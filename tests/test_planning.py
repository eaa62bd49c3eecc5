"""Orders, transfers and upcoming demand, on small rows made up for the tests and on the small tables."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import replenishment
from stockwise.operators.panel import panel_weeks
from stockwise.plans import planning
from stockwise.plans.inputs import Inputs
from stockwise.sources.tables import stage

RECS = "sku_id string, location_id string, on_hand_qty long, reorder_point double, risk_status string, reorder_qty_recommended long"


def test_orders_lines_and_totals_agree(spark):
    recs = spark.createDataFrame(
        [("a", "L1", 0, 5.0, "Critical", 5), ("a", "L2", 1, 3.0, "Reorder Now", 2), ("b", "L1", 0, 4.0, "Critical", 4),
         ("c", "L1", 9, 4.0, "OK", 0), ("d", "L1", 9, None, None, None), ("gone", "L1", 0, 4.0, "Critical", 4)], RECS,
    )
    catalogue = "sku_id string, supplier string, equipment_name string, unit_cost double"
    equipment = spark.createDataFrame([("a", "S", "A", 2.5), ("b", None, "B", 10.0), ("c", "S", "C", 1.0)], catalogue)
    orders = replenishment.purchase_orders(replenishment.order_lines(recs, equipment))
    assert {tuple(r) for r in orders.collect()} == {("S", "a", "A", 7, 2, 1, 2.5, 17.5), (None, "b", "B", 4, 1, 1, 10.0, 40.0)}
    assert {tuple(r) for r in replenishment.supplier_totals(orders).collect()} == {("S", 1, 7, 17.5), (None, 1, 4, 40.0)}


def test_transfers_keep_their_laws(spark):
    rng = random.Random(4)
    rows = []
    for sku in range(60):
        for depot in range(rng.randint(1, 9)):
            stock, point = rng.randint(0, 12), rng.choice([3.0, 4.6, 6.0])
            short = max(0, round(point - stock))
            status = rng.choice(["Critical", "Reorder Now"]) if stock < point else "OK"
            rows.append((f"s{sku}", f"L{depot}", stock, point, status, short))
    plan = replenishment.transfer_plan(spark.createDataFrame([*rows, ("s0", "L99", 50, None, None, None)], RECS)).collect()
    assert plan and all(r.units >= 1 for r in plan)
    for sku in {r[0] for r in rows}:
        short = {r[1]: r[5] for r in rows if r[0] == sku and r[5]}
        spare = {r[1]: int(r[2] - r[3]) for r in rows if r[0] == sku and r[2] - r[3] >= 1}
        status = {r[1]: r[4] for r in rows if r[0] == sku}
        sent, received = Counter(), Counter()
        moves = [r for r in plan if r.sku_id == sku]
        for r in moves:
            sent[r.from_location_id] += r.units
            received[r.to_location_id] += r.units
        assert sum(sent.values()) == min(sum(short.values()), sum(spare.values()))
        assert all(n <= spare[d] for d, n in sent.items()) and all(n <= short[d] for d, n in received.items())
        if any(status[d] == "Reorder Now" for d in received):
            assert all(received[d] == n for d, n in short.items() if status[d] == "Critical")
        assert not moves or len(moves) < len(sent) + len(received)


def _panel(spark, skus, depots, weeks):
    """A made-up panel with a production every third week."""
    rng = random.Random(7)
    rows = []
    for w in range(weeks):
        for d in range(depots):
            busy = (w + d) % 3 == 0
            context = (2, "Commercial", "Small") if busy else (0, "No Active Production", "No Active Production")
            rows += [(f"s{k}", f"L{d}", dt.date(2024, 1, 1) + dt.timedelta(weeks=w), rng.randrange(4) + 3 * busy, *context) for k in range(skus)]
    columns = "sku_id string, location_id string, week_start_date date, units_requested long, production_count long, production_type string, production_size string"
    return spark.createDataFrame(rows, columns)


def test_stocked_pairs_have_all_weeks(spark, sf0001, scratch):
    found = planning.stocked_pair_panel(spark, sf0001)
    weeks = found.groupBy("sku_id", "location_id").count()
    stocked = Inputs(spark, sf0001).raw("stock_snapshot").select(F.trim("sku_id"), F.trim("location_id")).distinct().count()
    assert 0 < weeks.count() <= stocked
    assert [r[0] for r in weeks.select("count").distinct().collect()] == [len(panel_weeks(*Inputs(spark, sf0001).week_bounds))]
