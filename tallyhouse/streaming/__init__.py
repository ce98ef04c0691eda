"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each run processes the files that arrived since the last run with the same output directory, then stops. No
job uses a watermark: these tables are books of record, so late data must never be dropped.
"""
