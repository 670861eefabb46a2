"""Batch jobs that load a snapshot, build the models and run checks, separately or end to end."""
