"""Batch jobs that read inputs and persist outputs.

Every job writes under a single output directory and replaces each output atomically (see ``VersionedFolder``).
Jobs are therefore idempotent and safe to rerun after an interruption.
"""
