"""Batch jobs that load, merge, refresh and publish tables.

Jobs treat `data_dir` as read-only and write under `output_dir`. Reruns with the same `output_dir`
are idempotent, even after an interruption. If `output_dir` is omitted, a job writes to a new
directory under `spark.checkpoint.dir`.
"""
