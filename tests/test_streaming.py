"""Streaming jobs across several micro-batches and restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from stockwise.operators.cleaning import clean_demand
from stockwise.sources.raw import raw_path, read_raw
from stockwise.streaming.demand import upsert_demand_stream
from stockwise.streaming.requests import land_request_log, stream_weekly_units
from stockwise.operators.panel import weekly_request_units


def split_table(source_dir: str, name: str, parts: int, reverse: bool = False) -> str:
    """Copy a raw table into a folder of ``parts`` files, optionally in reverse order."""
    root = tempfile.mkdtemp(prefix="stockwise-stream-src-")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    table = pq.read_table(raw_path(source_dir, name))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return root


def test_demand_upsert_matches_batch_cleaning_across_restarts(spark, sf0001):
    src = split_table(sf0001, "demand_weekly", 4, reverse=True)
    out = tempfile.mkdtemp(prefix="stockwise-stream-out-")
    args = (spark, src, f"{out}/fact", f"{out}/quarantine", f"{out}/ckpt")
    upsert_demand_stream(*args, max_files_per_trigger=1)
    # A restart over the same input, and a replay of one file, change nothing.
    again = upsert_demand_stream(*args, max_files_per_trigger=1)
    expected = clean_demand(read_raw(spark, sf0001, "demand_weekly"))
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_request_log_lands_each_request_once(spark, sf0001):
    src = split_table(sf0001, "rental_requests", 3)
    out = tempfile.mkdtemp(prefix="stockwise-stream-out-")
    landed = land_request_log(spark, src, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    landed = land_request_log(spark, src, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    raw = read_raw(spark, sf0001, "rental_requests")
    assert landed.count() == raw.select("request_id").distinct().count()
    assert landed.groupBy("request_id").count().filter("count > 1").count() == 0


def test_weekly_units_do_not_depend_on_arrival_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stockwise-stream-out-")
    fwd = stream_weekly_units(spark, split_table(sf0001, "rental_requests", 3), f"{out}/a", f"{out}/ca", 1)
    rev = stream_weekly_units(spark, split_table(sf0001, "rental_requests", 3, reverse=True), f"{out}/b", f"{out}/cb", 1)
    assert fwd.exceptAll(rev).count() == 0 and rev.exceptAll(fwd).count() == 0
    # Without the lateness cut the totals are the batch weekly units; the cut only removes.
    batch = weekly_request_units(read_raw(spark, sf0001, "rental_requests"))
    joined = fwd.join(batch, ["sku_id", "location_id", "week_start_date"])
    assert joined.filter("units > units_requested").count() == 0


def _split_into(source_dir: str, name: str, parts: int) -> tuple[str, list]:
    """Slices of a raw table and an empty stream folder to feed them into."""
    root = tempfile.mkdtemp(prefix="stockwise-stream-src-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(raw_path(source_dir, name))
    step = -(-table.num_rows // parts)
    return root, [table.slice(i * step, step) for i in range(parts)]


def _deliver(root: str, name: str, slices, start: int) -> None:
    for i, piece in enumerate(slices, start):
        pq.write_table(piece, os.path.join(root, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_upsert_resumes_after_stop_with_new_files(spark, sf0001):
    root, slices = _split_into(sf0001, "demand_weekly", 4)
    out = tempfile.mkdtemp(prefix="stockwise-stream-out-")
    args = (spark, root, f"{out}/fact", f"{out}/quarantine", f"{out}/ckpt")
    _deliver(root, "demand_weekly", slices[:2], 0)
    upsert_demand_stream(*args, max_files_per_trigger=1)
    _deliver(root, "demand_weekly", slices[2:], 2)
    final = upsert_demand_stream(*args, max_files_per_trigger=1)
    expected = clean_demand(read_raw(spark, sf0001, "demand_weekly"))
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_weekly_units_resume_without_double_counting(spark, sf0001):
    root, slices = _split_into(sf0001, "rental_requests", 3)
    out = tempfile.mkdtemp(prefix="stockwise-stream-out-")
    _deliver(root, "rental_requests", slices[:1], 0)
    stream_weekly_units(spark, root, f"{out}/w", f"{out}/c", 1)
    _deliver(root, "rental_requests", slices[1:], 1)
    resumed = stream_weekly_units(spark, root, f"{out}/w", f"{out}/c", 1)
    once = stream_weekly_units(spark, split_table(sf0001, "rental_requests", 3), f"{out}/w2", f"{out}/c2", None)
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0
