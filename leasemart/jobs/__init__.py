"""Batch jobs that write data: snapshots, mart loads and refreshes, change merges, and imports.

Jobs that accept `output_dir` write their tables to a `TableStore` at that path. If it is omitted, they use a new
directory under `spark.checkpoint.dir`.
"""
