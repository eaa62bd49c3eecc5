"""Structured Streaming jobs: land the request log exactly once, keep weekly
request units up to date, and upsert cleaned demand lines by key.

Each job reads its raw table as a file stream with a fixed schema, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted at any point without losing or double-counting lines.
"""
