"""Continuous versions of the jobs: file-backed topics in, checkpointed sinks out."""
