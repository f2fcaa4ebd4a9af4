"""Structured Streaming jobs that incrementally update a table as files arrive.

Each job checkpoints to the workspace and resumes without data loss or duplicates. By default a job processes all
available data and stops; given a trigger ``interval`` such as ``"1 minute"``, it keeps running.
"""
