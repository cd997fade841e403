"""Structured Streaming jobs that incrementally update stored tables.

Each job streams the files of one input in `data_dir` and writes its tables and checkpoint under
`output_dir`. When restarted with the same `output_dir`, it resumes from the checkpoint. By default
it processes all available data and returns the stored result; see `TriggerConfig`.

Late rows are not dropped by default, so results don't depend on arrival order, batch boundaries
or restarts.
"""
