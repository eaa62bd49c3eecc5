"""Jobs: each function takes (spark, source_dir) and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Jobs that write tables put them under :func:`stockwise.sources.tables.output_root`.
"""
