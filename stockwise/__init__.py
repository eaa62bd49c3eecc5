"""stockwise: demand forecasting and inventory analytics on Spark.

From weekly demand history, a request log, an equipment catalogue, a
production calendar and a stock snapshot, stockwise validates and cleans
the data, builds a dense weekly panel per SKU and location, analyses
demand, backtests naive, moving-average and random-forest forecasts, and
turns forecast error into safety stock, reorder points, stock-out risk
tiers and dashboard tables.  Every step is a Spark DataFrame / SQL / MLlib
plan, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
