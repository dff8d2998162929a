"""Structured Streaming jobs that incrementally update output tables.

Each job processes the data added to ``data_dir`` since its last run with the same ``out_dir`` and returns
the output table. With ``every="5 minutes"`` it keeps running and triggers at that interval instead.
"""
