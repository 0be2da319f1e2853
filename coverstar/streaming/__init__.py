"""Streaming jobs that update results incrementally as files, rows, claims and payments arrive.

Each job takes streaming DataFrames and returns a writer, so the caller chooses the source and trigger:

    take_in_claims(claims, store).trigger(processingTime="5 minutes").start()

The `stream_*` functions replay historical data from a data directory through a job and return its
stored output. Pass a `store_dir` to backfill a job's tables before it goes live.
"""
