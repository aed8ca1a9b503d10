"""Structured Streaming jobs that ingest files from landing directories.

Each `start_...` function returns its running queries. Progress is checkpointed in the lake, so a restarted job
resumes where it stopped, without losing or duplicating input.
"""
