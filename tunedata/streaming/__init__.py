"""Structured Streaming jobs that keep tables current as rows arrive.

Each ``start_*`` function reads new Parquet files from a source folder, keeps
its progress and state in a checkpoint below ``out_dir`` and returns the
running query. With the default ``available_now`` trigger a run processes
what has arrived and stops; the next run resumes from the checkpoint without
reprocessing committed input. The matching ``*_table`` function reads the
current result.
"""
