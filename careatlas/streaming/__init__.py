"""Structured Streaming jobs that update tables incrementally.

Each job has a ``start_...`` function and a ``load_...`` function that reads its output table. The checkpoint is
stored next to the table in the output directory, so restarting a job on the same directory resumes where it stopped.
"""
