"""Structured Streaming jobs that incrementally process a running crawl.

Each job reads its table as a file stream, processes all available data and returns the persisted result.
Rerun it with the same ``out_dir`` to resume from the checkpoint. Results do not depend on batch boundaries,
arrival order or restarts: late rows are always included, unless the job is given a ``lateness`` threshold.
"""
