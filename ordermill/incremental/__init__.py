"""Incremental jobs on the delta feed that write only changes and resume where they left off."""
